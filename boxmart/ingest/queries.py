"""Ingestion queries over a folder of landing and staging tables.

The folder is never modified: each job loads into a scratch store seeded from the folder's staging tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from boxmart.functions.seasons import season_for_date
from boxmart.ingest import audits, jobs, loads
from boxmart.ingest.feeds import BOX_SCORES, GAME_LISTS, ROSTERS, STANDINGS, Feed
from boxmart.ingest.responses import Responses, read_landed
from boxmart.schemas import QUARANTINE
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store


def open_landing_and_staging(
    spark: SparkSession, data_dir: str
) -> tuple[Folder, Store]:
    """Return the folder source and a scratch staging store seeded from its staging tables."""
    source = Folder(spark, data_dir)
    return source, Store.scratch(spark, "staging", seed=source)


def _parse_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return (
        Responses.of(read_landed(Folder(spark, data_dir), feed), feed)
        .records()
        .distinct()
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing, staging = open_landing_and_staging(spark, data_dir)
    loads.load(landing, staging, [feed])
    return staging.read(feed.target)


def _ingest_games(
    spark: SparkSession, data_dir: str, request_filter: Column, skip_staged: bool
) -> DataFrame:
    landing, staging = open_landing_and_staging(spark, data_dir)
    return jobs.build_game_report(
        jobs.load_game_lists(landing, staging, request_filter, skip_staged), staging
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response and quarantine the rejected ones."""
    return loads.validate_responses(*open_landing_and_staging(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unmapped source fields, with their frequency and first occurrence."""
    return audits.schema_drift(Folder(spark, data_dir))


def payload_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile summed player points against the reported team totals in each landed box score."""
    return audits.reported_totals(Folder(spark, data_dir))


def game_scope_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the game lists by game type, showing which types the scope rule excludes."""
    return audits.game_scope(Folder(spark, data_dir))


def box_score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged player rows that a reload would change."""
    source = Folder(spark, data_dir)
    return audits.corrections(landing=source, staging=source)


def missing_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged in-scope games that have no player rows yet."""
    return audits.find_games_missing_box_scores(Folder(spark, data_dir))


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that received only rejected responses and should be retried."""
    return audits.unanswered_requests(Folder(spark, data_dir))


def quarantined_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run validation and return the quarantine table: each rejected response with its request, reason and body."""
    landing, staging = open_landing_and_staging(spark, data_dir)
    staging.commit(loads.quarantine(staging, loads.verdicts(landing)))
    return staging.read(QUARANTINE)


def parse_game_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted game lists into typed, cleaned, in-scope team rows."""
    return _parse_feed(spark, data_dir, GAME_LISTS)


def parse_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted box scores into typed, cleaned player rows."""
    return _parse_feed(spark, data_dir, BOX_SCORES)


def parse_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted standings into typed, cleaned team rows, tagged with their season."""
    return _parse_feed(spark, data_dir, STANDINGS)


def parse_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted rosters into typed, cleaned player rows, tagged with their season."""
    return _parse_feed(spark, data_dir, ROSTERS)


def load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed game lists and return the staged games."""
    return _load_feed(spark, data_dir, GAME_LISTS)


def load_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed box scores and return the staged player rows."""
    return _load_feed(spark, data_dir, BOX_SCORES)


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed standings and return the staged teams."""
    return _load_feed(spark, data_dir, STANDINGS)


def load_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed rosters of teams in the standings and return the staged players."""
    return _load_feed(spark, data_dir, ROSTERS)


def ingest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every date that a game list was fetched for, and report each game's outcome."""
    return _ingest_games(
        spark, data_dir, col("game_date").isNotNull(), skip_staged=False
    )


def ingest_season_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every season that a game list was fetched for, and report each game's outcome."""
    return _ingest_games(spark, data_dir, col("season").isNotNull(), skip_staged=True)


def ingest_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 4, 9)
) -> DataFrame:
    """Load the games missing from staging for the run date's season, and report each game's outcome."""
    landing, staging = open_landing_and_staging(spark, data_dir)
    report_df = jobs.build_game_report(
        jobs.catch_up(landing, staging, run_date), staging
    )
    return report_df.select(
        "game_id",
        lit(season_for_date(run_date)).alias("season"),
        *report_df.columns[1:]
    )


def ingest_standings_and_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all standings and their teams' rosters, and report each team's outcome."""
    landing, staging = open_landing_and_staging(spark, data_dir)
    return jobs.build_team_report(
        jobs.load_standings_and_rosters(landing, staging, seasons=None), staging
    )
