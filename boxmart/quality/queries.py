"""Data quality, constraint and profiling queries over a folder of staging tables and the derived star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxmart.quality import checks, constraints, profiles
from boxmart.quality.report import report
from boxmart.schemas import DIM_GAMES, STAGING_TABLES, STAR_TABLES, TEAM_FACTS
from boxmart.sources.folder import Folder
from boxmart.warehouse.star import derive_star_schema

RUN_DATE = date(2026, 4, 10)


def quality_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the violation counts for all 13 checks, with the overall exit codes."""
    reused_tables = [
        DIM_GAMES.only("game_date"),
        TEAM_FACTS.only("pace", "off_rating", "def_rating"),
    ]
    return report(
        derive_star_schema(spark, data_dir, reused_tables),
        Folder(spark, data_dir),
        run_date,
    )


def dq_player_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player facts that fail any of the five row-level checks."""
    return checks.bad_lines(derive_star_schema(spark, data_dir))


def dq_team_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team facts whose pace or ratings are out of range."""
    return checks.implausible_sides(derive_star_schema(spark, data_dir))


def dq_rating_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team facts whose defensive rating does not match the opponent's offensive rating."""
    return checks.unmirrored_ratings(derive_star_schema(spark, data_dir))


def dq_game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games without exactly two team fact rows, and staged in-scope games with none."""
    return checks.uncovered_games(
        derive_star_schema(spark, data_dir), Folder(spark, data_dir)
    )


def dq_short_rosters(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return team-games with fewer than five players, and recent ones with a suspiciously low player count."""
    return checks.short_rosters(derive_star_schema(spark, data_dir), run_date)


def dq_freshness_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 9, 1),
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Replay the freshness check for each day in an inclusive date range."""
    return checks.freshness_history(
        derive_star_schema(spark, data_dir), start_date, end_date
    )


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the staging and star schema tables."""
    staging_duplicates_df = constraints.repeated_keys(
        Folder(spark, data_dir), STAGING_TABLES
    )
    return staging_duplicates_df.unionByName(
        constraints.repeated_keys(derive_star_schema(spark, data_dir), STAR_TABLES)
    )


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in the star schema that have no matching dimension row."""
    return constraints.dangling_keys(derive_star_schema(spark, data_dir))


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games whose dimension or fact rows hold null in a required column."""
    return constraints.missing_values(derive_star_schema(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows violating the primary key, foreign key, not-null and distinct-teams constraints."""
    return constraints.summary(
        derive_star_schema(
            spark, data_dir, reused=list(map(constraints.constrained, STAR_TABLES))
        )
    )


def team_total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged team row against the sum of its player rows."""
    return profiles.team_totals(Folder(spark, data_dir))


def rows_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team and player rows of each staged game."""
    return profiles.rows_per_game(Folder(spark, data_dir))


def matchup_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the home and away teams from each staged row's matchup."""
    return profiles.parse_matchups(Folder(spark, data_dir))


def matchup_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games with conflicting home or away teams, or an unparseable matchup."""
    return profiles.disputed_matchups(Folder(spark, data_dir))


def naive_home_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team rows that the matchup format alone would misclassify as home or away."""
    return profiles.naive_home_errors(Folder(spark, data_dir))


def dnp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's did-not-play (DNP) rows, and rows whose comment and minutes are inconsistent."""
    return profiles.absences(Folder(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts for every staging column, and separately for players who played."""
    return profiles.nulls(Folder(spark, data_dir))


def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often the box score position is populated and how many players never have one."""
    return profiles.starting_slots(Folder(spark, data_dir))


def season_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the seasons derived from ``season_id`` and ``game_date`` match."""
    return profiles.season_labels(Folder(spark, data_dir))
