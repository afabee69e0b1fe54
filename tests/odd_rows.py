"""Edge-case rows for the input tables. All data is synthetic and deliberately corrupted."""

from datetime import date, timedelta

from boxmart.ingest.feeds import GAME_LISTS
from tests.builders import (
    AWAY,
    GAME_DATE,
    GAME,
    HOME,
    MORNING,
    SEASON,
    away_side,
    box_score,
    game_list,
    home_side,
    make_line,
    make_nested_payload,
    response,
    roster,
    sides,
    make_rosters,
    standings,
    make_tabular_payload,
)

MAX_INT32 = 2**31 - 1
# A long game history for one player: nine games per day, with higher IDs on earlier dates.
GAME_DATES = {
    f"00225{100 + i:05d}": GAME_DATE - timedelta(days=i // 9) for i in range(45)
}


def _sides() -> list[dict]:
    third_team = {
        "team_id": 3,
        "team_abbreviation": "TRD",
        "team_name": "hometon herons",
    }
    null_stat_rows = [
        side
        for day in range(12)
        for side in sides(
            f"00425{day:05d}",
            game_date=GAME_DATE + timedelta(days=day // 2),
            fga=None,
            wl=None,
        )
    ]
    return [
        *sides(),
        *sides("0022500002", matchup="HOM vs. AWY"),
        *sides("0022500003", matchup="AWY @ HOM @ ELSEWHERE"),
        *sides("0022500004", matchup="AWY @ @ HOM"),
        *sides("0022500005", matchup="\xa0HOM vs. AWY\t"),
        *sides("0022500006", matchup="HOM vs. AWY vs. TRD", season_id="22025\n"),
        *sides("0022500007", matchup="HOM vsX AWY"),
        *sides("0022500008", season_id="22099", game_date=date(2100, 1, 1), min=0),
        *sides("0022500009", season_id="2٢٠٢٥", fga=0, fta=0, oreb=9, tov=0, wl="w"),
        *sides(
            "0022500010",
            game_date=date(2019, 9, 30),
            pts=MAX_INT32,
            fga=MAX_INT32,
            fta=MAX_INT32,
        ),
        *sides("0022500011", pts=None, min=-5, fg3a=None),
        *sides("0992500012"),
        *sides("00"),
        home_side("0022500013"),
        home_side("0022500014", pts=-1, fga=32, fta=0, oreb=0, tov=0),
        away_side(
            "0022500014",
            pts=0,
            fga=32,
            fta=0,
            oreb=0,
            tov=0,
            game_date=date(2026, 10, 1),
        ),
        *sides("0022500015"),
        away_side(
            "0022500015", **third_team, fga=70, ingested_at=MORNING + timedelta(days=30)
        ),
        *null_stat_rows,
        *(
            side
            for game_id, game_date in GAME_DATES.items()
            for side in sides(game_id, game_date=game_date)
        ),
    ]


def _lines() -> list[dict]:
    raw_minutes = [
        "00:00",
        "24",
        "19.52",
        "118:45",
        "-1:30",
        "-0:30",
        "--",
        "",
        "5:",
        "5:7\n",
        "1:999",
        "1" * 10,
    ]
    return [
        *make_rosters(),
        *(
            make_line(100 + i, "0022500002", minutes=minutes)
            for i, minutes in enumerate(raw_minutes)
        ),
        make_line(
            11,
            "0022500003",
            pts=-1,
            fga=16,
            fgm=-1,
            position=" G\xa0",
            plus_minus=float("nan"),
        ),
        make_line(
            12, "0022500003", pts=MAX_INT32, fgm=MAX_INT32, fga=MAX_INT32, fta=MAX_INT32
        ),
        make_line(13, "0022500003", minutes=None, comment="\t　", position=" "),
        make_line(-(2**63), "0022500003", team_id=404, comment="Sore knee"),
        make_line(14, "0022500008", first_name=None, family_name=None),
        make_line(
            15, "0022500008", first_name=" \tÆgir", family_name="李 ", team_id=AWAY
        ),
        *make_rosters("0022500009", size=4),
        *make_rosters("0022500015", size=6, ingested_at=MORNING + timedelta(hours=72)),
        *make_rosters(
            "0022500013",
            size=1,
            ingested_at=MORNING + timedelta(hours=72, microseconds=1),
        ),
        *make_rosters("0022599999", size=1),
        *(
            make_line(11, f"00425{day:05d}", team_id=AWAY if day in (4, 5) else HOME)
            for day in range(12)
        ),
        *(
            make_line(17, game_id, pts=i % 7, fga=i % 4, team_id=1 + i // 4 % 2)
            for i, game_id in enumerate(GAME_DATES)
        ),
    ]


def _game_lists() -> list[dict]:
    bad_header_payload = make_tabular_payload(GAME_LISTS, sides())
    bad_header_payload["resultSets"][0]["headers"][-2:] = ["pf", None]
    duplicate_response = game_list(
        -1, [*sides("0022500020"), home_side("0022500020", pts=" 99\xa0", wl="")]
    )
    return [
        duplicate_response,
        duplicate_response,
        game_list(
            -2,
            [
                *sides(matchup="HOM - AWY"),
                home_side("0012500001", team_id=None),
                home_side(None),
            ],
        ),
        game_list(
            -3,
            [*sides("0022500021"), *sides("0022500003", min=265)],
            game_date=GAME_DATE,
        ),
        game_list(-4, sides("0022500021", pts=1), game_date=GAME_DATE),
        game_list(-5, sides("0022500022", pts="n/a"), game_date=date(2026, 2, 3)),
        game_list(-6, [], game_date=date(2026, 2, 4)),
        response(-7, bad_header_payload, season=None),
        game_list(
            -8, sides("0022500023", team_name={"x": 1}), game_date=date(2026, 2, 5)
        ),
        game_list(-9, sides("0022500023", pts="\x011"), game_date=date(2026, 2, 5)),
        response(
            -10, duplicate_response["body"] + '], "x": [1', game_date=date(2026, 2, 5)
        ),
        game_list(
            -11, sides("0022500024", team_name="[text]"), game_date=date(2026, 2, 6)
        ),
    ]


def _box_scores() -> list[dict]:
    return [
        box_score(
            -1,
            [
                make_line(11, minutes=" ", comment="Rest"),
                make_line(12, pts="7"),
                make_line(12, team_id=AWAY),
            ],
        ),
        box_score(-2, make_rosters(size=2), "0022500020"),
        box_score(-3, [], "0022500021"),
        box_score(-4, [make_line(11, pts="many"), make_line(11, pts=3)], "0022500003"),
        box_score(-5, [make_line(11, pts=2.5)], "0022500002"),
        response(
            -6, make_nested_payload([make_line(16)], "0022500011"), game_id="0022500020"
        ),
        box_score(-8, [make_line(11, comment=["Rest"])], "0022500002"),
    ]


def tables() -> dict[str, list[dict]]:
    metadata = {"ingested_at": MORNING}
    return {
        "stg_games": _sides(),
        "stg_player_box": _lines(),
        "stg_teams": [
            {
                "team_id": HOME,
                "season": "2024-25",
                "team_name": "Herons",
                "conference": "East",
                **metadata,
            },
            {"team_id": HOME, "season": "2026-27", "division": "Coast", **metadata},
            {
                "team_id": AWAY,
                "season": SEASON,
                "conference": "East",
                "division": "Coast",
                **metadata,
            },
            {"team_id": 405, "season": SEASON, **metadata},
        ],
        "stg_players": [
            {
                "player_id": 11,
                "team_id": AWAY,
                "season": SEASON,
                "position": "C",
                **metadata,
            },
            {"player_id": 11, "team_id": HOME, "season": SEASON, **metadata},
            {
                "player_id": 12,
                "team_id": -(2**63),
                "season": SEASON,
                "position": "g",
                **metadata,
            },
            {
                "player_id": 12,
                "team_id": HOME,
                "season": SEASON,
                "position": "F",
                **metadata,
            },
        ],
        "game_list_payloads": _game_lists(),
        "box_score_payloads": [*_box_scores(), response(-7, "", game_id=GAME)],
        "standings_payloads": [
            standings(-1, [{"team_id": "1", "division": "A"}, {"team_id": HOME}])
        ],
        "roster_payloads": [
            roster(-1, HOME, [11, 11, 12], jersey_num="00", age="31.5"),
            roster(-2, 406, [13]),
        ],
    }
