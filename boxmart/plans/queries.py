"""Warehouse jobs that run against a folder of landing and staging tables.

The folder is never modified: each job uses new stores, with staging initialised from the folder's tables.
"""

from collections.abc import Callable, Sequence
from copy import copy
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from boxmart.ingest import loads
from boxmart.ingest.feeds import BOX_SCORES, FEEDS, GAME_LISTS, Feed
from boxmart.ingest.jobs import catch_up
from boxmart.ingest.queries import open_landing_and_staging
from boxmart.operators.joins import union_by_name
from boxmart.plans.nightly import finish_nightly_run, build_nightly_report, run_nightly
from boxmart.plans.rebuild import build_and_audit
from boxmart.schemas import DIM_GAMES, PLAYER_FACTS, STAGING_TABLES, STAR_TABLES, Table
from boxmart.session import run_concurrently
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store
from boxmart.warehouse import jobs

T = TypeVar("T")

RUN_DATES = (date(2026, 4, 9), date(2026, 4, 10))


def _build_during_load(
    load: Callable[[], T], staging: Store, tables: Sequence[Table] = STAR_TABLES
) -> tuple[Store, T]:
    """Build a new warehouse from a staging snapshot while ``load`` runs, and return it with the load result."""
    warehouse = Store.scratch(staging.spark, "warehouse")
    # A copied store is pinned to its current version, which isolates the build from the concurrent load.
    _, load_result = run_concurrently(
        staging.spark, [partial(jobs.build, copy(staging), warehouse, tables), load]
    )
    return warehouse, load_result


def _build_load_refresh(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed], tables: Sequence[Table]
) -> tuple[Store, list[jobs.RefreshResult]]:
    landing, staging = open_landing_and_staging(spark, data_dir)
    warehouse, _ = _build_during_load(
        partial(loads.load, landing, staging, feeds), staging, tables
    )
    return warehouse, jobs.refresh(staging, warehouse, tables)


def staging_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each staging table's rows, games, teams, players and points for reconciliation with the warehouse."""
    return jobs.summarise_tables(Folder(spark, data_dir), STAGING_TABLES)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the star schema, log any constraint violations, and summarise its tables."""
    _, staging = open_landing_and_staging(spark, data_dir)
    warehouse = Store.scratch(spark, "warehouse")
    build_and_audit(staging, warehouse)
    return jobs.summarise_tables(warehouse)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, load all landing data, upsert all five tables and count the changed rows."""
    return jobs.refresh_counts(
        *_build_load_refresh(spark, data_dir, FEEDS, STAR_TABLES)
    )


def upsert_player_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a load and return the stored player facts, each marked as inserted, updated, unchanged or retained."""
    feeds = [GAME_LISTS, BOX_SCORES]
    tables = [DIM_GAMES, PLAYER_FACTS]
    warehouse, (_, refresh_result) = _build_load_refresh(spark, data_dir, feeds, tables)
    output_cols = [
        "team_id",
        "min",
        "pts",
        "reb",
        "ast",
        "true_shooting_pct",
        "game_date",
        "is_home",
    ]
    return jobs.with_row_state(warehouse, refresh_result).select(
        *PLAYER_FACTS.key, *output_cols, "row_state"
    )


def nightly_run(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Build the warehouse, run the nightly job for each date in order, and return one report row per run."""
    landing, staging = open_landing_and_staging(spark, data_dir)
    first_date, *later_dates = run_dates
    warehouse, ingest_result = _build_during_load(
        partial(catch_up, landing, staging, first_date), staging
    )
    reports = [
        build_nightly_report(
            finish_nightly_run(ingest_result, staging, warehouse, first_date), warehouse
        )
    ]
    reports += [
        build_nightly_report(run_nightly(landing, staging, warehouse, day), warehouse)
        for day in later_dates
    ]
    return union_by_name(reports)
