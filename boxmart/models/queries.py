"""Queries that fit and apply the models on a folder of staging tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boxmart.models import anomalies, forecasts, ratings, styles
from boxmart.warehouse.star import derive_star_schema

CUTOFF_DATE = date(2025, 10, 1)


def adjusted_net_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season net rating, adjusted for opponent strength."""
    return ratings.adjusted_net_ratings(derive_star_schema(spark, data_dir))


def win_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's season strength from pairwise results, giving odds even for teams that never met."""
    return ratings.win_strengths(derive_star_schema(spark, data_dir))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on net rating by season, controlling for teammates and opponents."""
    return ratings.adjusted_plus_minus(derive_star_schema(spark, data_dir))


def fit_free_throw_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each season's free-throw weight in the possession formula, assuming both teams have equal possessions."""
    return ratings.free_throw_weights(derive_star_schema(spark, data_dir))


def predict_home_win(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the home win probability for each game on or after the cutoff, training on earlier games."""
    return forecasts.predict_home_wins(derive_star_schema(spark, data_dir), cutoff)


def forecast_player_points(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Forecast points for each stat line on or after the cutoff, with the ten-game average as a baseline."""
    return forecasts.predict_player_points(derive_star_schema(spark, data_dir), cutoff)


def impute_player_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a position from playing style for every regular player, including those not on a roster."""
    return styles.positions(derive_star_schema(spark, data_dir))


def player_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into five roles by their per-36-minute stats."""
    return styles.roles(derive_star_schema(spark, data_dir))


def stat_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stat lines that pass all quality checks but look misrecorded given the player's baseline."""
    return anomalies.find_anomalous_counts(derive_star_schema(spark, data_dir))
