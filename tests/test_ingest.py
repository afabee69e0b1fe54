import re
from datetime import date, timedelta

from boxmart.functions.seasons import yesterday
from boxmart.ingest import jobs, loads
from boxmart.ingest.feeds import GAME_LISTS
from boxmart.ingest.queries import quarantined_responses
from boxmart.schemas import (
    BOX_SCORE_PAYLOADS,
    FAILED_GAMES,
    GAME_LIST_PAYLOADS,
    QUARANTINE,
    STG_GAMES,
    STG_PLAYER_BOX,
    STG_PLAYERS,
)
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store
from tests.builders import (
    AWAY,
    GAME_DATE,
    GAME,
    HOME,
    SEASON,
    box_score,
    game_list,
    make_line,
    response,
    roster,
    sides,
    standings,
)
from tests.tables import (
    append_parquet_file,
    index_by_key,
    list_data_files,
    collect_rows,
    run_sql_spec,
)

OTHER_GAME = "0022500002"


def _collect_outcomes(result: jobs.IngestResult) -> dict:
    return {
        row[-3]: (row.outcome, row.rows_written) for row in result.outcomes.collect()
    }


def test_full_load_is_idempotent(spark, dirty_dir, new_store):
    landing = Folder(spark, dirty_dir)
    staging = new_store(landing)
    loads.load(landing, staging)
    files_before = list_data_files(staging.root)
    loads.load(landing, staging)
    assert (staging.version, list_data_files(staging.root)) == (1, files_before)


def test_catch_up_parses_each_list_once_and_late_data_does_not_overwrite_newer_rows(
    folder_of, new_store, written_plans
):
    game_lists = [game_list(2, sides(pts=2), hour=2)]
    landing = folder_of(
        game_list_payloads=game_lists, box_score_payloads=[box_score(1, [make_line()])]
    )
    staging = new_store()
    run_date = GAME_DATE + timedelta(days=1)
    jobs.catch_up(landing, staging, run_date)
    files_before = list_data_files(staging.root)

    # Corrupt the payload of the already loaded game list so the test fails if it is parsed again.
    landing = folder_of(
        game_list_payloads=[response(2, "<html>", hour=2, season=SEASON)]
    )
    rerun = jobs.catch_up(landing, staging, run_date)
    assert (_collect_outcomes(rerun), rerun.listings, rerun.rejected_listings) == (
        {GAME: ("skipped", 0)},
        1,
        0,
    )
    assert (staging.version, list_data_files(staging.root)) == (1, files_before)

    append_parquet_file(
        landing.path,
        GAME_LIST_PAYLOADS,
        [game_list(1, [*sides(pts=1), *sides(OTHER_GAME, pts=1)], hour=1)],
    )
    assert _collect_outcomes(jobs.catch_up(landing, staging, run_date)) == {
        GAME: ("skipped", 0),
        OTHER_GAME: ("failed", 0),
    }
    staged_df = (
        staging.read(GAME_LISTS.stored).select("game_id", "pts", "loaded_in").distinct()
    )
    assert sorted(map(tuple, staged_df.collect())) == [(GAME, 2, 1), (OTHER_GAME, 1, 2)]
    assert any(
        re.search(r"fetched_at#\d+ >= 2026-01-16 00:00", plan) for plan in written_plans
    )


def test_failed_games_are_tracked_in_staging_until_loaded(folder_of, new_store):
    game_ids = [f"00225{i:05d}" for i in range(150)]
    landing = folder_of(
        game_list_payloads=[
            game_list(1, [side for game_id in game_ids for side in sides(game_id)])
        ]
    )
    staging = new_store()
    assert jobs.backfill(landing, staging, [SEASON]).exit_code() == 1
    append_parquet_file(
        landing.path, BOX_SCORE_PAYLOADS, [box_score(1, [make_line()], game_ids[0])]
    )
    jobs.backfill(landing, staging, [SEASON])
    assert (
        sorted(row.game_id for row in staging.read(FAILED_GAMES).collect())
        == game_ids[1:]
    )


def test_backfill_commits_season_in_batches(spark, folder_of, new_store):
    game_ids = [f"00225{i:05d}" for i in range(8)]
    landing = folder_of(
        game_list_payloads=[
            game_list(1, [side for game_id in game_ids for side in sides(game_id)])
        ],
        box_score_payloads=[
            box_score(i, [make_line(11), make_line(12)], game_id)
            for i, game_id in enumerate(game_ids)
        ],
    )
    staging = new_store()
    assert _collect_outcomes(
        jobs.backfill(landing, staging, [SEASON], commits=2)
    ) == dict.fromkeys(game_ids, ("loaded", 2))
    first_batch_counts = (
        Store(spark, staging.root, version=1)
        .read(STG_PLAYER_BOX)
        .groupBy("game_id")
        .count()
        .collect()
    )
    assert 0 < len(first_batch_counts) < 8 and {
        row["count"] for row in first_batch_counts
    } == {2}
    assert staging.read(STG_PLAYER_BOX).count() == 16


def test_quarantine_matches_rejected_responses(spark, dirty_dir):
    quarantined = index_by_key(
        quarantined_responses(spark, dirty_dir), "source", "fetch_id"
    )
    validation_results = index_by_key(
        run_sql_spec("payload_validation", dirty_dir), "source", "fetch_id"
    )
    rejected = {
        key: row["status"]
        for key, row in validation_results.items()
        if row["status"] != "accepted"
    }
    assert {key: row["status"] for key, row in quarantined.items()} == rejected
    assert all(row["reason"] for row in quarantined.values())


def test_load_dates_upserts_box_scores_and_isolates_failed_game(folder_of, new_store):
    game_rows = [*sides(), *sides(OTHER_GAME), *sides("0012500001")]
    landing = folder_of(
        stg_player_box=[
            make_line(11, pts=1),
            make_line(12, pts=2),
            make_line(11, OTHER_GAME, pts=3),
        ],
        game_list_payloads=[
            game_list(1, game_rows, game_date=yesterday()),
            game_list(2, sides("0022500003"), game_date=GAME_DATE),
        ],
        box_score_payloads=[
            box_score(1, [make_line(11, pts=9)]),
            response(2, "<html>", game_id=OTHER_GAME),
        ],
    )
    staging = new_store(landing)
    result = jobs.load_dates(landing, staging)

    assert _collect_outcomes(result) == {GAME: ("loaded", 1), OTHER_GAME: ("failed", 0)}
    assert result.out_of_scope == 2
    assert sorted(row.pts for row in staging.read(STG_PLAYER_BOX).collect()) == [
        2,
        3,
        9,
    ]
    assert [row.fetch_id for row in staging.read(QUARANTINE).collect()] == [2]


def test_load_dates_succeeds_for_date_without_games(folder_of, new_store):
    landing = folder_of(game_list_payloads=[game_list(1, [], game_date=GAME_DATE)])
    staging = new_store()
    assert (
        jobs.load_dates(landing, staging, [GAME_DATE, date(2026, 7, 4)]).exit_code()
        == 0
    )
    assert staging.read(STG_GAMES).isEmpty()


def test_load_dates_fails_on_malformed_game_list(folder_of, new_store):
    landing = folder_of(game_list_payloads=[response(1, "<html>", game_date=GAME_DATE)])
    assert jobs.load_dates(landing, new_store(), [GAME_DATE]).exit_code() == 1


def test_later_runs_load_missing_games_and_skip_loaded_ones(folder_of, new_store):
    landing = folder_of(
        game_list_payloads=[game_list(1, [*sides(), *sides(OTHER_GAME)])],
        box_score_payloads=[
            box_score(1, [make_line(pts=1)], hour=15.999),
            box_score(2, [make_line(pts=2)], OTHER_GAME, hour=16),
            box_score(3, [make_line(pts=99)], hour=17),
        ],
    )
    staging = new_store()
    first_run = jobs.catch_up(landing, staging, GAME_DATE + timedelta(days=1))
    second_run = jobs.backfill(landing, staging, ["2025-26"])

    assert _collect_outcomes(first_run) == {
        GAME: ("loaded", 1),
        OTHER_GAME: ("failed", 0),
    }
    assert _collect_outcomes(second_run) == {
        GAME: ("skipped", 0),
        OTHER_GAME: ("loaded", 1),
    }
    assert sorted(row.pts for row in staging.read(STG_PLAYER_BOX).collect()) == [1, 2]


def test_rosters_are_loaded_only_for_teams_in_season_standings(folder_of, new_store):
    landing = folder_of(
        standings_payloads=[
            standings(1, [{"team_id": HOME}, {"team_id": AWAY}]),
            standings(2, [{"team_id": 3}], season="2024-25"),
        ],
        roster_payloads=[
            roster(1, HOME, [11, 12]),
            roster(2, 3, [31]),
            roster(3, 3, [31], season="2024-25"),
        ],
    )
    staging = new_store()
    result = jobs.load_standings_and_rosters(landing, staging)

    assert _collect_outcomes(result) == {HOME: ("loaded", 2), AWAY: ("failed", 0)}
    assert sorted(
        row["player_id"] for row in collect_rows(staging.read(STG_PLAYERS))
    ) == [11, 12]
