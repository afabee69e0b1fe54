"""Test that every query expressible in SQL returns the same rows as its SQL spec."""

import inspect
import re
from importlib import import_module
from pathlib import Path
from unittest import mock

import pytest

from boxmart.marts import queries as marts
from boxmart.operators import groups, logs
from boxmart.quality.queries import constraint_report, quality_report
from tests.tables import assert_same_rows, get_physical_plan, run_sql_spec

PACKAGES = ("warehouse", "marts", "quality", "ingest", "plans", "streaming", "models")


def _find_queries_with_sql_specs() -> list:
    modules = [import_module(f"boxmart.{package}.queries") for package in PACKAGES]
    return [
        query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if (Path(module.__file__).parent / "sql" / f"{name}.sql").exists()
    ]


@pytest.mark.parametrize("query", _find_queries_with_sql_specs())
def test_query_matches_sql_spec(spark, dirty_dir, written_plans, query):
    result_df = query(spark, dirty_dir)
    expected = run_sql_spec(query.__name__, dirty_dir)
    assert expected.num_rows, "the tables must give every query something to find"
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        "".join([*written_plans, get_physical_plan(result_df)]),
    )


@pytest.mark.parametrize(
    "query",
    [
        quality_report,
        constraint_report,
        marts.team_trends_page,
        marts.player_deep_dive_page,
    ],
)
def test_fan_out_queries_scan_stg_player_box_at_most_twice(
    spark, dirty_dir, settings, written_plans, query
):
    settings("spark.sql.maxMetadataStringLength", 1000)
    last_plan = get_physical_plan(query(spark, dirty_dir))
    plans = "".join([*written_plans, last_plan])
    assert "stg_games.parquet" in plans
    assert plans.count("stg_player_box.parquet") <= 2


def test_quality_report_matches_sql_spec_excluding_detail_column(spark, dirty_dir):
    assert_same_rows(
        quality_report(spark, dirty_dir).drop("detail"),
        run_sql_spec("quality_verdicts", dirty_dir),
    )


@pytest.mark.parametrize(
    ("query", "slice_rows", "partitions"),
    [
        (marts.teams_list, 2, 8),
        (marts.team_game_log, 8, 8),
        (marts.team_season_to_date, 12, 8),
        (marts.player_game_log, 30, 256),
        (marts.player_team_stints, 30, 256),
        (marts.approx_line_percentiles, 100, 8),
    ],
)
def test_splitting_large_groups_does_not_change_results(
    spark, dirty_dir, settings, query, slice_rows, partitions
):
    settings(groups.GROUP_ROWS_SETTING, slice_rows)
    settings("spark.sql.shuffle.partitions", partitions)
    with mock.patch.object(
        logs, "materialise", wraps=logs.materialise
    ) as materialise_spy:
        result_df = query(spark, dirty_dir)
    materialise_spy.assert_called_once()
    assert_same_rows(result_df, run_sql_spec(query.__name__, dirty_dir))
