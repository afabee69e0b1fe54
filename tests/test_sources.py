import os
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit

from boxmart.operators import joins
from boxmart.schemas import ROSTER_PAYLOADS, STG_GAMES, Table
from boxmart.sources.folder import Folder
from boxmart.sources.landing import land, read_response_files
from boxmart.sources.scratch import materialise
from boxmart.sources.store import Append, Merge, Replace, Store
from tests.builders import HOME, sides
from tests.tables import list_data_files, get_physical_plan, read_rows

NOTES = Table("notes", "id bigint, note string", key=("id",))
OTHERS = Table("others", NOTES.ddl, NOTES.key)


@pytest.fixture
def notes(spark):
    def make_notes_df(start: int, end: int, note_expr: str, num_partitions: int = 1):
        return spark.range(start, end, numPartitions=num_partitions).selectExpr(
            "id", f"{note_expr} AS note"
        )

    return make_notes_df


def _read_sorted_rows(store: Store, table: Table = NOTES) -> list[tuple]:
    return sorted(map(tuple, store.read(table).collect()))


def test_merge_upserts_without_rewriting_files(spark, tmp_path, notes):
    store = Store(spark, str(tmp_path / "with space & 100%"))
    store.commit(Replace(NOTES, notes(0, 4, "if(id < 2, 'a', 'b')", num_partitions=2)))
    store.commit(Append(NOTES, notes(4, 5, "'c'")))
    files_before = set(store.read(NOTES).inputFiles())
    for key in (3, 3, 9):
        updates_df = notes(key, key + 1, "NULL")
        store.commit(Merge(NOTES, updates_df, updates_df.select("id")))

    assert _read_sorted_rows(store) == [
        (0, "a"),
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "c"),
        (9, None),
    ]
    assert len(files_before) == 3 and files_before <= set(
        store.read(NOTES).inputFiles()
    )


def test_superseded_and_lookup_keys_are_broadcast_only_as_fixed_size_filter(
    new_store, notes
):
    store = new_store()
    store.commit(Replace(NOTES, notes(0, 9, "'old'")))
    store.commit(Merge(NOTES, notes(0, 3, "'new'")))
    plan = get_physical_plan(store.find(NOTES, notes(2, 5, "''").select("id")))
    broadcast_joins = re.findall("BroadcastHashJoin.*", plan)
    assert broadcast_joins and all("_word" in join for join in broadcast_joins)


def test_saturated_bloom_filter_does_not_change_results(monkeypatch, new_store, notes):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    store = new_store()
    store.commit(Replace(NOTES, notes(0, 400, "'old'")))
    store.commit(Merge(NOTES, notes(0, 200, "'new'")))
    rows = store.find(
        NOTES, notes(100, 300, "''").selectExpr("int(id) AS id")
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (key, "new" if key < 200 else "old") for key in range(100, 300)
    ]


def test_merge_and_compaction_touch_only_affected_season_partition(
    spark, settings, new_store, written_plans
):
    settings("spark.sql.shuffle.partitions", 32)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores = Table("scores", "game_id string, pts int", key=("game_id",))
    store = new_store()
    games_df = spark.range(3200).selectExpr(
        "format_string('002%d%05d', 23 + id % 3, id) AS game_id", "0 AS pts"
    )
    store.commit(Replace(scores, games_df.repartition(11)))
    files_before = set(store.read(scores).inputFiles())
    assert len(files_before) >= 32

    store.commit(
        Merge(
            scores, games_df.filter("game_id = '0022400001'").withColumn("pts", lit(7))
        )
    )
    assert re.search(r"PartitionFilters: \[.*part#\d+ = 24", written_plans[-1])
    assert len(list_data_files(store.root)) == len(files_before) + 2

    store.compact()
    assert files_before & set(store.read(scores).inputFiles()) == {
        path for path in files_before if "part=24" not in path
    }
    assert tuple(store.read(scores).agg(count("*"), F.sum("pts")).first()) == (3200, 7)
    file_ranges_df = (
        store.read(scores, ["24"])
        .groupBy(input_file_name())
        .agg(F.min("game_id"), F.max("game_id"))
    )
    assert all(
        prev[2] < curr[1] for prev, curr in pairwise(sorted(file_ranges_df.collect()))
    )


def test_noop_commit_creates_no_version_or_files(new_store, notes):
    store = new_store()
    store.commit(Replace(NOTES, notes(0, 2, "'a'")))
    files_before = list_data_files(store.root)
    store.commit(Merge(NOTES, notes(0, 0, "'b'"), stale=notes(7, 9, "''").select("id")))
    assert (store.version, list_data_files(store.root)) == (1, files_before)


def test_compaction_preserves_rows_and_reduces_file_count(spark, new_store, notes):
    store = new_store()
    store.commit(Append(NOTES, notes(2, 4, "'b'", num_partitions=2)))
    store.commit(Append(NOTES, notes(0, 1, "'a'")))
    reopened = Store(spark, store.root)
    reopened.compact()

    assert _read_sorted_rows(reopened) == _read_sorted_rows(store)
    assert len(reopened.read(NOTES).inputFiles()) == 1


def test_failed_commit_leaves_all_tables_unchanged(spark, new_store, notes):
    store = new_store()
    store.commit(Replace(NOTES, notes(0, 1, "'kept'")))
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            Replace(NOTES, notes(0, 1, "'lost'")),
            Replace(OTHERS, notes(0, 1, "raise_error('disk full')")),
        )

    for snapshot in (store, Store(spark, store.root)):
        assert _read_sorted_rows(snapshot) == [(0, "kept")]
        assert list(snapshot.tables) == ["notes"]


def test_snapshot_isolation_and_time_travel(spark, new_store, notes):
    store = new_store()
    store.commit(Replace(NOTES, notes(0, 1, "'first'")), marks={"step": 1})
    snapshot_df = store.read(NOTES)
    store.commit(Replace(NOTES, notes(0, 1, "'second'")))

    assert snapshot_df.first().note == "first"
    assert _read_sorted_rows(Store(spark, store.root, version=1)) == [(0, "first")]
    assert Store(spark, store.root).marks == {"step": 1}


def test_concurrent_commit_is_rejected(spark, new_store, notes):
    first_writer = new_store()
    second_writer = Store(spark, first_writer.root)
    first_writer.commit(Replace(NOTES, notes(0, 1, "'first'")))
    with pytest.raises(FileExistsError):
        second_writer.commit(Replace(NOTES, notes(0, 1, "'second'")))
    assert _read_sorted_rows(Store(spark, first_writer.root)) == [(0, "first")]


def test_seed_data_is_read_in_place_and_never_modified(folder_of, new_store):
    seed = folder_of(stg_games=sides())
    store = new_store(seed)
    updates_df = (
        seed.read(STG_GAMES).filter(f"team_id = {HOME}").replace(110, 111, "pts")
    )
    store.commit(Merge(STG_GAMES, updates_df, updates_df.select(*STG_GAMES.key)))

    assert sorted(row.pts for row in store.read(STG_GAMES).collect()) == [105, 111]
    assert read_rows(seed.path, STG_GAMES) == sides()


def test_materialise_writes_to_checkpoint_dir(spark):
    (output_file,) = materialise(spark.range(1, numPartitions=1), "probe").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in output_file


def test_response_files_are_read_with_request_params_from_path(spark, tmp_path: Path):
    partition_dir = tmp_path / "team_id=7" / "season=2025-26"
    partition_dir.mkdir(parents=True)
    (partition_dir / "first.json").write_text('{\n  "resultSets": []\n}')
    (partition_dir / "second.json").write_text("<html>")

    rows = (
        read_response_files(spark, str(tmp_path), ROSTER_PAYLOADS)
        .orderBy("body")
        .collect()
    )
    assert [(row.team_id, row.season, row.body[:2]) for row in rows] == [
        (7, "2025-26", "<h"),
        (7, "2025-26", "{\n"),
    ]
    assert rows[0].fetch_id != rows[1].fetch_id
    assert (
        rows
        == read_response_files(spark, str(tmp_path), ROSTER_PAYLOADS)
        .orderBy("body")
        .collect()
    )


def test_landing_writes_one_sorted_file_per_day(spark, tmp_path: Path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    responses_dir = tmp_path / "fetched"
    landing = Folder(spark, str(tmp_path / "landing"))
    responses_dir.mkdir()
    for i in range(24):
        (responses_dir / f"{i}.json").write_text("{}")
        os.utime(responses_dir / f"{i}.json", (0, 86_400 * (i % 3 + 1) - i - 1))
    land(landing, ROSTER_PAYLOADS, str(responses_dir))

    landing_df = landing.read(ROSTER_PAYLOADS).selectExpr(
        "_metadata.file_name AS file", "unix_seconds(fetched_at) AS at"
    )
    rows = landing_df.collect()
    assert len(rows) == 24 and len({(row.file, row.at // 86_400) for row in rows}) == 3
    assert sorted(rows, key=lambda row: row.file) == sorted(rows)
