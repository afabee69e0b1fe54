"""Test streaming jobs with out-of-order rows, multiple micro-batches, a restart and a replayed batch."""

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from boxmart.ingest.feeds import BOX_SCORES, GAME_LISTS
from boxmart.ingest.loads import load
from boxmart.schemas import (
    BOX_SCORE_PAYLOADS,
    GAME_LIST_PAYLOADS,
    PLAYER_FACTS,
    QUARANTINE,
    STG_GAMES,
    STG_PLAYER_BOX,
    TEAM_FACTS,
)
from boxmart.sources.folder import BATCH_BYTES_SETTING, Folder
from boxmart.sources.store import Store
from boxmart.streaming import facts, loads, monitors
from tests.builders import (
    GAME_DATE,
    GAME,
    HOME,
    MORNING,
    box_score,
    make_line,
    response,
    sides,
)
from tests.tables import (
    append_parquet_file,
    assert_same_rows,
    index_by_key,
    read_rows,
    run_sql_spec,
)

GAME_AND_BOX_TABLES = [STG_GAMES, STG_PLAYER_BOX]
# SQL spec name -> (job factory, source tables, target table).
JOBS = {
    "stream_load_games": (
        partial(loads.staging_load, feed=GAME_LISTS),
        [GAME_LIST_PAYLOADS],
        STG_GAMES,
    ),
    "stream_load_box_scores": (
        partial(loads.staging_load, feed=BOX_SCORES),
        [BOX_SCORE_PAYLOADS],
        STG_PLAYER_BOX,
    ),
    "stream_player_totals": (
        loads.player_totals,
        [BOX_SCORE_PAYLOADS],
        loads.PLAYER_TOTALS,
    ),
    "stream_team_facts": (facts.team_facts, [STG_GAMES], TEAM_FACTS),
    "stream_player_facts": (facts.player_facts, GAME_AND_BOX_TABLES, PLAYER_FACTS),
    "stream_team_form": (facts.team_form, [STG_GAMES], facts.TEAM_FORM),
    "stream_payload_health": (
        monitors.source_health,
        [BOX_SCORE_PAYLOADS],
        monitors.SOURCE_HEALTH,
    ),
    "stream_overdue_box_scores": (
        monitors.overdue_box_scores,
        GAME_AND_BOX_TABLES,
        monitors.WATCHED_GAMES,
    ),
}


class CrashAfterCommit(Store):
    """Simulate a crash after a micro-batch is committed to the store but before Spark checkpoints it."""

    def commit(self, *changes, marks=None):
        super().commit(*changes, marks=marks)
        if marks:
            raise ConnectionError("lost")


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_order_batching_and_restarts(
    spark, dirty_dir, tmp_path, name
):
    make_job, source_tables, target_table = JOBS[name]
    source = Folder(spark, str(tmp_path / "in"), 1)
    root = str(tmp_path / "store")
    seed = Folder(spark, dirty_dir)
    rows_by_table = {table: read_rows(dirty_dir, table) for table in source_tables}
    for rows in rows_by_table.values():
        random.Random(3).shuffle(rows)

    for table, rows in rows_by_table.items():
        append_parquet_file(source.path, table, rows[0::3])
    with pytest.raises(StreamingQueryException, match="lost"):
        make_job(source, CrashAfterCommit(spark, root, seed)).drain()

    for table, rows in rows_by_table.items():
        append_parquet_file(source.path, table, rows[1::3])
        append_parquet_file(source.path, table, rows[2::3] + rows[:9])
    store = make_job(source, Store(spark, root, seed)).drain()

    expected = run_sql_spec(name, dirty_dir)
    result_df = (
        monitors.get_alerts(store)
        if target_table is monitors.WATCHED_GAMES
        else store.read(target_table)
    )
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert make_job(source, Store(spark, root)).drain().version == store.version


def test_source_health_deduplicates_before_parsing_without_extra_shuffle(
    folder_of, new_store
):
    payloads = [box_score(1, [make_line(11), make_line(12), make_line(11)])] * 3
    job = monitors.source_health(folder_of(box_score_payloads=payloads), new_store())
    query = job.start()
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "RoundRobin" not in plan and plan.index("Generate") < plan.index(
        "StreamingDeduplicate"
    )
    assert [
        (row.responses, row.lines)
        for row in job.store.read(monitors.SOURCE_HEALTH).collect()
    ] == [(1, 2)]


def test_late_arriving_stale_box_score_does_not_overwrite_correction(
    spark, tmp_path, folder_of, new_store
):
    landing = Folder(spark, str(tmp_path))
    staging = new_store(folder_of(stg_player_box=[make_line(11, pts=1)]))
    correction = box_score(1, [make_line(11, minutes=""), make_line(12, pts=7)], hour=5)
    for batch in (
        [correction, response(2, None, game_id=GAME)],
        [box_score(3, [make_line(11), make_line(12, pts=6)])],
    ):
        append_parquet_file(tmp_path, BOX_SCORE_PAYLOADS, batch)
        loads.player_totals(landing, staging).drain()

    assert [
        (row.player_id, row.games, row.pts)
        for row in staging.read(loads.PLAYER_TOTALS).collect()
    ] == [(12, 1, 7)]
    assert [
        (row.fetch_id, row.status) for row in staging.read(QUARANTINE).collect()
    ] == [(2, "unreadable")]


def test_player_totals_include_batch_load_between_runs(folder_of, new_store):
    landing = folder_of(
        stg_player_box=[
            make_line(11, pts=1),
            make_line(12, pts=2),
            make_line(13, pts=3),
        ]
    )
    staging = new_store(landing)
    loads.player_totals(landing, staging).drain()
    append_parquet_file(
        landing.path,
        BOX_SCORE_PAYLOADS,
        [
            box_score(
                1,
                [make_line(11, minutes=""), make_line(12, pts=7), make_line(14, pts=4)],
            )
        ],
    )
    load(landing, staging, [BOX_SCORES])
    staging.compact()

    totals_df = loads.player_totals(landing, staging).drain().read(loads.PLAYER_TOTALS)
    assert {row.player_id: row.pts for row in totals_df.collect()} == {
        12: 7,
        13: 3,
        14: 4,
    }


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, tmp_path, settings, new_store
):
    settings(BATCH_BYTES_SETTING, 1)
    for game_id in (GAME, "0022500002"):
        append_parquet_file(tmp_path, STG_GAMES, sides(game_id))
    store = facts.team_facts(Folder(spark, str(tmp_path)), new_store()).drain()
    assert (store.version, store.read(TEAM_FACTS).count()) == (2, 4)


def test_team_form_uses_older_games_when_correction_removes_latest(
    spark, tmp_path, new_store
):
    store = new_store()
    game_ids = [f"002250000{i}" for i in range(3)]
    team_rows = [
        row
        for day, game_id in enumerate(game_ids)
        for row in sides(game_id, game_date=GAME_DATE + timedelta(days=day))
    ]
    for batch in (
        team_rows,
        sides(game_ids[2], matchup="void", ingested_at=MORNING + timedelta(days=9)),
    ):
        append_parquet_file(tmp_path, STG_GAMES, batch)
        facts.team_form(Folder(spark, str(tmp_path)), store, window=2).drain()

    form = index_by_key(store.read(facts.TEAM_FORM), "team_id")[HOME]
    assert (form["games"], form["wins"], form["last_game_id"], form["roll_net"]) == (
        2,
        2,
        game_ids[1],
        5.36,
    )


def test_overdue_alert_fires_as_event_time_advances_and_clears_on_timely_record(
    spark, folder_of, new_store
):
    source = folder_of(stg_games=sides())
    store = new_store()

    def ingest_and_get_alerts(*player_rows: dict) -> list[str]:
        append_parquet_file(source.path, STG_PLAYER_BOX, list(player_rows))
        return [
            row.alert
            for row in monitors.get_alerts(
                monitors.overdue_box_scores(source, store).drain()
            ).collect()
        ]

    assert ingest_and_get_alerts() == []
    assert ingest_and_get_alerts(
        make_line(11, "0012500009", ingested_at=MORNING + timedelta(hours=73))
    ) == ["missing"]
    assert (
        ingest_and_get_alerts(make_line(11, ingested_at=MORNING + timedelta(hours=72)))
        == []
    )
