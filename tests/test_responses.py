"""Test validation of individual responses. All payloads are synthetic, and most are deliberately malformed."""

import json

import pytest

from boxmart.ingest.feeds import BOX_SCORES, GAME_LISTS, Feed
from boxmart.ingest.responses import Responses
from tests.builders import (
    AWAY,
    GAME,
    away_side,
    home_side,
    make_line,
    make_nested_payload,
    response,
    sides,
    make_tabular_payload,
)
from tests.tables import index_by_key

UNREADABLE = ("unreadable", None, None)
BAD_VALUES = ("bad_values", None, None)


def accepted(row_count: int) -> tuple:
    return "accepted", None, row_count


def missing_fields_error(fields: str) -> tuple:
    return "missing_fields", fields, None


@pytest.fixture
def judged(folder_of):
    def validate_responses(feed: Feed, bodies: list) -> Responses:
        landing_rows = [
            response(fetch_id, body, game_id=GAME)
            for fetch_id, body in enumerate(bodies)
        ]
        return Responses.of(
            folder_of(**{feed.landing.name: landing_rows}).read(feed.landing), feed
        )

    return validate_responses


@pytest.fixture
def check(judged):
    def assert_validation_results(feed: Feed, cases: dict[str, tuple]) -> None:
        results = index_by_key(
            judged(feed, [body for body, _ in cases.values()]).verdicts(), "fetch_id"
        )
        actual = {
            name: (
                results[fetch_id]["status"],
                results[fetch_id]["missing"],
                results[fetch_id]["kept_rows"],
            )
            for fetch_id, name in enumerate(cases)
        }
        assert actual == {name: expected for name, (_, expected) in cases.items()}

    return assert_validation_results


def _game_list_json(*rows: dict) -> str:
    return json.dumps(make_tabular_payload(GAME_LISTS, list(rows)), default=str)


def test_game_list_validation(check):
    valid_body = _game_list_json(*sides())
    result_set = make_tabular_payload(GAME_LISTS, sides())["resultSets"][0]
    cases = {
        "sound": (valid_body, accepted(2)),
        "padded": (f"\n {valid_body}\t", accepted(2)),
        "no records": (_game_list_json(), accepted(0)),
        "odd later result sets": (
            {"resultSets": [result_set, 5, {"headers": 1}]},
            accepted(2),
        ),
        "null": (None, UNREADABLE),
        "empty": ("", UNREADABLE),
        "html": ("<html>Busy</html>", UNREADABLE),
        "cut off": (valid_body[:-1], UNREADABLE),
        "trailing text": (valid_body + " ok", UNREADABLE),
        "trailing text that opens an array": (valid_body + '], "x": [1', UNREADABLE),
        "text that closes more than it opens": (valid_body + ", {}]}", UNREADABLE),
        "an object as text": (
            _game_list_json(home_side(team_name={"x": 1})),
            BAD_VALUES,
        ),
        "an array as optional text": (_game_list_json(home_side(wl=["W"])), BAD_VALUES),
        "text that looks like an object": (
            _game_list_json(home_side(team_name='{"x":1}')),
            accepted(1),
        ),
        "a control character before a number": (
            _game_list_json(home_side(pts="\x011")),
            BAD_VALUES,
        ),
        "two documents": (f"{valid_body},{valid_body}", UNREADABLE),
        "in an array": (f"[{valid_body}]", UNREADABLE),
        "single quotes": (valid_body.replace('"', "'"), UNREADABLE),
        "another shape": ({"message": "later"}, UNREADABLE),
        "no result set": ({"resultSets": []}, UNREADABLE),
        "result set not in an array": ({"resultSets": result_set}, UNREADABLE),
        "no row set": (
            {"resultSets": [{"headers": result_set["headers"]}]},
            UNREADABLE,
        ),
        "short record": (
            {"resultSets": [result_set | {"rowSet": [[GAME]]}]},
            UNREADABLE,
        ),
        "null record": ({"resultSets": [result_set | {"rowSet": [None]}]}, UNREADABLE),
        "renamed": (
            valid_body.replace('"WL"', '"wl"').replace('"AST"', "null"),
            missing_fields_error("AST,WL"),
        ),
        "renamed without records": (
            _game_list_json().replace('"PTS"', '"POINTS"'),
            missing_fields_error("PTS"),
        ),
        "null in a required column": (
            _game_list_json(home_side(matchup=" ")),
            BAD_VALUES,
        ),
        "text in an optional number": (
            _game_list_json(home_side(pts="n/a")),
            BAD_VALUES,
        ),
        "no date": (_game_list_json(home_side(game_date="2026-02-30")), BAD_VALUES),
        "null in an optional column": (
            _game_list_json(home_side(pts=None, wl="", ast="\t")),
            accepted(1),
        ),
        "bad but out of scope": (
            _game_list_json(home_side("0012500001", team_id=None), away_side()),
            accepted(1),
        ),
        "bad but superseded": (
            _game_list_json(home_side(pts="n/a"), home_side(team_id=" 1")),
            accepted(1),
        ),
    }
    check(GAME_LISTS, cases)


def test_box_score_validation(check):
    valid_body = json.dumps(
        make_nested_payload([make_line(11), make_line(21, team_id=AWAY)])
    )
    row_without_plus_minus = {
        name: value for name, value in make_line(12).items() if name != "plus_minus"
    }
    cases = {
        "sound": (valid_body, accepted(2)),
        "no players": (make_nested_payload([]), accepted(0)),
        "no players and no game id": (
            json.dumps(make_nested_payload([])).replace("gameId", "id"),
            accepted(0),
        ),
        "no away team": (valid_body.replace("awayTeam", "visitors"), UNREADABLE),
        "players are no list": (
            json.dumps(make_nested_payload([])).replace("[]", "{}"),
            UNREADABLE,
        ),
        "a player is no object": (
            valid_body.replace('"players": [', '"players": [7, ', 1),
            UNREADABLE,
        ),
        "renamed": (
            valid_body.replace("foulsPersonal", "pf").replace("comment", "x"),
            missing_fields_error("comment,foulsPersonal"),
        ),
        "renamed above": (
            valid_body.replace("gameId", "id").replace("teamId", "id"),
            missing_fields_error("gameId,teamId"),
        ),
        "only on a team without players": (
            json.dumps(make_nested_payload([make_line()])).replace("teamId", "id", 1),
            missing_fields_error("teamId"),
        ),
        "null everywhere is not missing": (
            make_nested_payload([make_line(plus_minus=None)]),
            accepted(1),
        ),
        "optional and absent from one": (
            make_nested_payload([row_without_plus_minus, make_line()]),
            accepted(2),
        ),
        "required and absent from one": (
            valid_body.replace("steals", "stl", 1),
            BAD_VALUES,
        ),
        "trailing text that opens an array": (valid_body + '], "x": [1', UNREADABLE),
        "an object as text": (
            make_nested_payload([make_line(first_name={"x": 1})]),
            BAD_VALUES,
        ),
        "an array as text": (
            make_nested_payload([make_line(minutes=["26:41"])]),
            BAD_VALUES,
        ),
        "text that looks like an array": (
            make_nested_payload([make_line(comment="[rest]")]),
            accepted(1),
        ),
        "a control character after a number": (
            make_nested_payload([make_line(pts="1\x01")]),
            BAD_VALUES,
        ),
        "a fraction": (make_nested_payload([make_line(pts=2.5)]), BAD_VALUES),
        "too large": (make_nested_payload([make_line(pts=2**31)]), BAD_VALUES),
    }
    check(BOX_SCORES, cases)


def test_values_are_mapped_by_header_and_cleaned(judged):
    payload = make_tabular_payload(
        GAME_LISTS, [home_side(team_name="\xa0Hometon Herons\n", pts=" 110", ast=0)]
    )
    result_set = payload["resultSets"][0]
    for values, unmapped in (
        (result_set["headers"], "FG_PCT"),
        (result_set["rowSet"][0], 0.0),
    ):
        values[:] = [unmapped, *reversed(values)]

    (record,) = (
        judged(GAME_LISTS, [payload])
        .newest_records()
        .drop("fetch_id")
        .toArrow()
        .to_pylist()
    )
    assert record == home_side()


def test_preserves_json_like_strings(judged):
    comment = '["{out}", "[rest]"]'
    assert (
        judged(BOX_SCORES, [make_nested_payload([make_line(comment=comment)])])
        .records()
        .first()
        .comment
        == comment
    )


def test_deduplication_keeps_entire_last_record_with_home_ordered_first(judged):
    player_rows = [
        make_line(11, team_id=AWAY, pts=99, first_name=None),
        make_line(11, pts=10),
    ]
    (record,) = (
        judged(BOX_SCORES, [make_nested_payload(player_rows)]).records().collect()
    )
    assert (record.team_id, record.team_tricode, record.pts, record.first_name) == (
        AWAY,
        "AWY",
        99,
        None,
    )


def test_rejection_lists_invalid_fields_and_preserves_body(judged):
    body = json.dumps(
        make_nested_payload([make_line(11, pts="n/a"), make_line(12, ast=None)])
    )
    (result,) = judged(BOX_SCORES, [body]).verdicts().collect()
    assert (result.reason, result.body) == (
        "null or ill-typed value in assists,points",
        body,
    )
