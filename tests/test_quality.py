import re
from datetime import date, timedelta

import pytest

from boxmart.quality import checks, constraints
from boxmart.quality.report import Verdict
from boxmart.schemas import STAR_TABLES, STG_GAMES
from boxmart.sources.folder import Folder
from tests.builders import AWAY, GAME_DATE, GAME, HOME, sides, make_rosters
from tests.tables import (
    append_parquet_file,
    get_physical_plan,
    run_sql_spec,
    write_input_tables,
)

GAME_IDS = [GAME, "0022500002", "0022500003"]


@pytest.fixture
def tables(tmp_path_factory) -> dict[str, list[dict]]:
    """Return valid warehouse and ``stg_games`` rows for three games, which tests mutate to inject errors."""
    staged_games = [side for game_id in GAME_IDS for side in sides(game_id)]
    lines = [line for game_id in GAME_IDS for line in make_rosters(game_id)]
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("sound"), stg_games=staged_games, stg_player_box=lines
    )
    star_rows = {
        table.name: run_sql_spec(table.name, input_dir)
        .sort_by([(column, "ascending") for column in table.key])
        .to_pylist()
        for table in STAR_TABLES
    }
    return {"stg_games": staged_games, **star_rows}


@pytest.fixture
def stored(spark, tmp_path, tables):
    def write_tables() -> Folder:
        for table in (STG_GAMES, *STAR_TABLES):
            append_parquet_file(tmp_path, table, tables[table.name])
        return Folder(spark, str(tmp_path))

    return write_tables


def _get_non_passing_checks(report: Verdict) -> dict[str, tuple]:
    return {
        row.check_name: (row.status, row.violations)
        for row in report.results
        if row.status != "PASS"
    }


def test_valid_warehouse_passes_with_boundary_values(tables, stored):
    player_facts = tables["fact_player_game_stats"]
    team_facts = tables["fact_team_game_stats"]
    player_facts[0].update(min=0.0, true_shooting_pct=1.5)
    player_facts[1].update(min=75.0, true_shooting_pct=None)
    team_facts[0].update(pace=80.0, off_rating=160.0, def_rating=70.01)
    team_facts[1].update(pace=130.0, off_rating=70.0, def_rating=159.99)
    source = stored()
    report = Verdict.on(source, source, GAME_DATE + timedelta(days=3))

    assert (_get_non_passing_checks(report), report.exit_code(strict=True)) == ({}, 0)
    reported_checks = [(row.severity, row.check_name) for row in report.results]
    assert len(reported_checks) == 13 and reported_checks == sorted(reported_checks)


def test_each_injected_error_triggers_its_check_once(tables, stored):
    player_facts = tables["fact_player_game_stats"]
    team_facts = tables["fact_team_game_stats"]
    player_facts[0].update(pts=14)
    player_facts[1].update(fta=1)
    player_facts[2].update(min=75.001)
    player_facts[3].update(min=None)
    player_facts[4].update(true_shooting_pct=1.5001)
    del player_facts[-4:], player_facts[8]
    team_facts[0].update(pace=79.99)
    team_facts[1].update(def_rating=team_facts[1]["def_rating"] + 0.02)
    team_facts[4].update(off_rating=None, def_rating=160.01)
    del team_facts[5]
    tables["stg_games"] += [*sides("0022500004"), *sides("0012500005")]
    source = stored()
    report = Verdict.on(source, source, GAME_DATE + timedelta(days=7))

    assert _get_non_passing_checks(report) == dict.fromkeys(
        checks.CHECK_DETAILS, ("FAIL", 1)
    ) | {checks.THIN_ROSTER_CHECK: ("WARN", 1)}
    assert (report.errors, report.warnings, report.exit_code()) == (12, 1, 1)


def test_offseason_staleness_only_warns_and_old_thin_rosters_pass(tables, stored):
    del tables["fact_player_game_stats"][0]
    source = stored()
    report = Verdict.on(source, source, date(2026, 6, 1))

    assert _get_non_passing_checks(report) == {checks.FRESHNESS_CHECK: ("WARN", 1)}
    assert (report.exit_code(), report.exit_code(strict=True)) == (0, 1)


def test_all_checks_run_on_empty_warehouse(new_store):
    report = Verdict.on(new_store(), new_store(), GAME_DATE)
    assert [row.violations for row in report.results] == [0] * 13


def test_freshness_history_accounts_for_games_before_start_date(stored):
    history = checks.freshness_history(
        stored(), GAME_DATE + timedelta(days=3), GAME_DATE + timedelta(days=4)
    ).collect()
    assert [(row.newest_game, row.age_days, row.violations) for row in history] == [
        (GAME_DATE, 3, 0),
        (GAME_DATE, 4, 1),
    ]


def test_summary_reports_constraint_violations_in_stored_warehouse(tables, stored):
    tables["dim_teams"] = [
        team for team in tables["dim_teams"] if team["team_id"] != AWAY
    ] * 2
    tables["dim_games"][0].update(away_team_id=HOME, season=None)
    tables["dim_players"][0].update(team_id=None)
    tables["fact_player_game_stats"][0].update(game_id="0022599999")

    assert {tuple(row) for row in constraints.summary(stored()).collect()} == {
        ("primary_key", "dim_teams", None, 2),
        ("distinct_teams", "dim_games", None, 1),
        ("never_null", "dim_games", "season", 1),
        ("foreign_key", "dim_games", "away_team_id", 2),
        ("foreign_key", "dim_players", "team_id", 8),
        ("foreign_key", "fact_player_game_stats", "game_id", 1),
        ("foreign_key", "fact_player_game_stats", "team_id", 24),
        ("foreign_key", "fact_team_game_stats", "team_id", 3),
        ("foreign_key", "fact_team_game_stats", "opponent_id", 3),
    }


def test_duplicate_key_check_aggregates_after_shuffle_and_scales_partitions_with_table_size(
    folder_of, monkeypatch
):
    monkeypatch.setattr(constraints, "_BYTES_PER_COUNT", 8 << 10, raising=False)

    def get_shuffle_partition_count(num_games: int) -> int:
        staged_games = [
            side for i in range(num_games) for side in sides(f"00224{i:05d}")
        ]
        source = folder_of(
            stg_games=[*staged_games, *sides(team_id=HOME), *sides(team_id=None)]
        )
        duplicates_df = constraints.repeated_keys(source, [STG_GAMES])
        pre_aggregation_plan = get_physical_plan(duplicates_df).rpartition(
            "HashAggregate"
        )[2]
        assert sorted(row[1:] for row in duplicates_df.collect()) == [
            (GAME, 2),
            (f"{GAME}|{HOME}", 2),
        ]
        (num_partitions,) = re.findall(
            r"hashpartitioning\(.*?, (\d+)\)", pre_aggregation_plan
        )
        return int(num_partitions)

    assert get_shuffle_partition_count(4000) > get_shuffle_partition_count(1)
