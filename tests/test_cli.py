"""End-to-end CLI tests, including three consecutive nightly runs on a fresh deployment."""

import json
import re
from datetime import datetime

import pytest

from boxmart.cli import REPORTS, main
from boxmart.schemas import (
    BOX_SCORE_PAYLOADS,
    GAME_LIST_PAYLOADS,
    PLAYER_FACTS,
    STG_GAMES,
    STG_PLAYER_BOX,
    TEAM_FACTS,
)
from boxmart.sources.store import Store
from tests.builders import (
    GAME,
    box_score,
    game_list,
    make_nested_payload,
    response,
    sides,
    make_rosters,
)
from tests.tables import append_parquet_file, assert_same_rows, list_data_files

LATE_GAME = "0022500002"


@pytest.fixture
def boxmart(spark, tmp_path):
    return lambda *args: main([str(tmp_path), *map(str, args)])


@pytest.fixture
def count(spark, tmp_path):
    return lambda store, table: Store(spark, str(tmp_path / store)).read(table).count()


@pytest.fixture(scope="module")
def empty_home(spark, tmp_path_factory) -> str:
    home = str(tmp_path_factory.mktemp("home"))
    main([home, "init"])
    return home


def test_consecutive_nightly_runs(boxmart, count, tmp_path, capsys, caplog):
    landing = tmp_path / "landing"
    assert boxmart("init") == 0
    assert boxmart("nightly", "--run-date", "2026-01-15") == 1

    append_parquet_file(
        landing, GAME_LIST_PAYLOADS, [game_list(1, [*sides(), *sides(LATE_GAME)])]
    )
    append_parquet_file(
        landing,
        BOX_SCORE_PAYLOADS,
        [box_score(1, make_rosters()), response(2, "<html>", game_id=LATE_GAME)],
    )
    assert boxmart("nightly", "--run-date", "2026-01-16") == 1
    assert f"failed: {LATE_GAME}" in caplog.text
    assert (count("staging", STG_PLAYER_BOX), count("warehouse", PLAYER_FACTS)) == (
        16,
        0,
    )

    append_parquet_file(
        landing,
        BOX_SCORE_PAYLOADS,
        [box_score(3, make_rosters(size=7), LATE_GAME, hour=24)],
    )
    assert boxmart("nightly", "--run-date", "2026-01-17") == 0
    assert "WARN  team_game_thin_roster_recent" in capsys.readouterr().out
    files_before = list_data_files(str(tmp_path))
    assert boxmart("nightly", "--run-date", "2026-01-17", "--strict") == 1
    assert list_data_files(str(tmp_path)) == files_before
    assert (count("staging", STG_PLAYER_BOX), count("warehouse", PLAYER_FACTS)) == (
        30,
        30,
    )

    assert boxmart("check", "--run-date", "2026-01-19") == 1
    assert re.search(
        "FAIL  warehouse_freshness.*from 2026-01-15, 4 days ago",
        capsys.readouterr().out,
    )


def test_backfill_continues_after_failed_season(boxmart, count, tmp_path):
    game_lists = [
        game_list(1, sides("0022400001"), season="2024-25"),
        game_list(2, sides()),
    ]
    append_parquet_file(tmp_path / "landing", GAME_LIST_PAYLOADS, game_lists)
    append_parquet_file(
        tmp_path / "landing", BOX_SCORE_PAYLOADS, [box_score(1, make_rosters())]
    )

    assert boxmart("backfill", "2024-25", "2025-26", "--commits", 2) == 1
    assert (count("staging", STG_GAMES), count("staging", STG_PLAYER_BOX)) == (4, 16)


def test_build_and_report_from_seeded_staging(
    boxmart, folder_of, spark, tmp_path, caplog
):
    seed_source = folder_of(stg_games=sides(wl=None), stg_player_box=make_rosters())
    assert boxmart("init", "--seed", seed_source.path) == 0
    with pytest.raises(SystemExit, match="already in use"):
        boxmart("init")

    assert boxmart("build") == 0
    assert "fact_team_game_stats: 2 rows break never_null on won" in caplog.text
    assert (
        boxmart("report", "team-summary", "--out", tmp_path / "out", "--format", "csv")
        == 0
    )
    assert {
        row.ppg for row in spark.read.csv(str(tmp_path / "out"), header=True).collect()
    } == {"105.0", "110.0"}


def test_saved_responses_are_landed_and_streamed_into_staging(
    boxmart, count, tmp_path, capsys
):
    response_dir = tmp_path / "fetched" / f"game_id={GAME}"
    response_dir.mkdir(parents=True)
    (response_dir / "response.json").write_text(
        json.dumps(make_nested_payload(make_rosters()), indent=2)
    )

    for _ in range(2):
        assert boxmart("land", "box_score", response_dir.parent) == 0
    assert boxmart("stream", "box-scores") == 0
    assert boxmart("compact", "staging") == 0
    assert (count("staging", STG_PLAYER_BOX), count("staging", STG_GAMES)) == (16, 0)
    assert boxmart("show", "staging", "stg_player_box") == 0
    assert "Number28" in capsys.readouterr().out


def test_stream_processes_seed_data_and_subsequent_staging_loads(
    boxmart, folder_of, spark, tmp_path
):
    assert (
        boxmart(
            "init",
            "--seed",
            folder_of(stg_games=sides(ingested_at=datetime(2999, 1, 1))).path,
        )
        == 0
    )
    assert boxmart("stream", "team-facts") == 0
    response_dir = tmp_path / "fetched" / "season=2025-26"
    response_dir.mkdir(parents=True)
    (response_dir / "list.json").write_text(
        game_list(1, [*sides(fga=90), *sides(LATE_GAME)])["body"]
    )
    for command in (
        ["land", "game_list", response_dir.parent],
        ["load"],
        ["stream", "team-facts"],
        ["build"],
    ):
        assert boxmart(*command) == 0

    streamed_df, batch_df = (
        Store(spark, str(tmp_path / name)).read(TEAM_FACTS)
        for name in ("team-facts", "warehouse")
    )
    assert batch_df.count() == 4
    assert_same_rows(streamed_df, batch_df)


def test_stream_fails_when_source_is_missing(boxmart):
    with pytest.raises(FileNotFoundError, match="stg_games"):
        boxmart("stream", "team-facts")


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_empty_deployment(empty_home, name):
    assert main([empty_home, "report", name]) == 0
