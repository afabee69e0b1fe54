"""Queries that derive the star schema tables from the staging tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from boxmart.schemas import (
    DIM_GAMES,
    DIM_PLAYERS,
    DIM_TEAMS,
    PLAYER_FACTS,
    STG_GAMES,
    TEAM_FACTS,
)
from boxmart.sources.folder import Folder
from boxmart.warehouse import dimensions
from boxmart.warehouse.star import derive_star_schema


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team with its latest names, city, conference and division."""
    return derive_star_schema(spark, data_dir).read(DIM_TEAMS)


def dim_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with its date, season, type, home team and away team."""
    return derive_star_schema(spark, data_dir).read(DIM_GAMES)


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player with name, position and current team."""
    return derive_star_schema(spark, data_dir).read(DIM_PLAYERS)


def fact_player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and game played, with decimal minutes, shooting efficiency and venue."""
    return derive_star_schema(spark, data_dir).read(PLAYER_FACTS)


def fact_team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team and game, with opponent, possessions, pace and ratings."""
    return derive_star_schema(spark, data_dir).read(TEAM_FACTS)


def dim_games_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged games whose home and away teams cannot both be identified, with the rejection reason."""
    return dimensions.rejected_games(Folder(spark, data_dir).read(STG_GAMES))
