"""Run the streaming jobs over a directory of tables. Each processes all available data into a new store."""

from pyspark.sql import DataFrame, SparkSession

from boxmart.ingest.feeds import BOX_SCORES, GAME_LISTS
from boxmart.ingest.queries import open_landing_and_staging
from boxmart.marts.teams import RATINGS
from boxmart.schemas import PLAYER_FACTS, STG_GAMES, STG_PLAYER_BOX, TEAM_FACTS
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store
from boxmart.streaming import facts, loads, monitors

_GAME_COLUMNS = ("game_date", "season_type", "is_home")


def _folder_and_store(spark: SparkSession, data_dir: str) -> tuple[Folder, Store]:
    return Folder(spark, data_dir), Store.scratch(spark, "stream")


def stream_load_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream game lists into staging and return the staged games."""
    return (
        loads.staging_load(*open_landing_and_staging(spark, data_dir), GAME_LISTS)
        .drain()
        .read(STG_GAMES)
    )


def stream_load_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream box scores into staging and return the staged player stat lines."""
    return (
        loads.staging_load(*open_landing_and_staging(spark, data_dir), BOX_SCORES)
        .drain()
        .read(STG_PLAYER_BOX)
    )


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's totals, computed incrementally from box scores and their corrections."""
    return (
        loads.player_totals(*open_landing_and_staging(spark, data_dir))
        .drain()
        .read(loads.PLAYER_TOTALS)
    )


def stream_team_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team ratings, computed incrementally from team rows that may arrive arbitrarily far apart."""
    output_columns = [
        *_GAME_COLUMNS,
        "won",
        "pts",
        "opp_pts",
        "possessions",
        "pace",
        *RATINGS,
        "true_shooting_pct",
    ]
    return (
        facts.team_facts(*_folder_and_store(spark, data_dir))
        .drain()
        .read(TEAM_FACTS.only(*output_columns))
    )


def stream_player_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player facts, computed incrementally from separate streams of stat lines and games."""
    output_columns = [
        "team_id",
        *_GAME_COLUMNS,
        "min",
        "pts",
        "reb",
        "ast",
        "true_shooting_pct",
        "efg_pct",
    ]
    return (
        facts.player_facts(*_folder_and_store(spark, data_dir))
        .drain()
        .read(PLAYER_FACTS.only(*output_columns))
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win-loss record and last-ten-games form, computed from games streamed in any order."""
    return (
        facts.team_form(*_folder_and_store(spark, data_dir))
        .drain()
        .read(facts.TEAM_FORM)
    )


def stream_payload_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of box score responses by validation outcome."""
    return (
        monitors.source_health(*_folder_and_store(spark, data_dir))
        .drain()
        .read(monitors.SOURCE_HEALTH)
    )


def stream_overdue_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed games whose box score was not loaded within three days."""
    return monitors.get_alerts(
        monitors.overdue_box_scores(*_folder_and_store(spark, data_dir)).drain()
    )
