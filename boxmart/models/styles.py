"""Position classification and role clustering based on players' per-36-minute stats."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    substring,
    when,
)

from boxmart.functions import metrics
from boxmart.functions.columns import record
from boxmart.marts.players import MIN_GAMES, PRODUCTION_STATS
from boxmart.models.linear import fit_lda
from boxmart.schemas import DIM_PLAYERS, PLAYER_FACTS
from boxmart.sources.scratch import materialise, materialise_with_metrics
from boxmart.warehouse.star import StarSchema

POSITIONS = ("G", "F", "C")
NUM_ROLES = 5
# One in this many labelled players is held out as the test set.
TEST_EVERY = 5

_COUNT_COLUMNS = (*PRODUCTION_STATS, "fg3a")
_STYLE_FEATURES = [f"{stat}_36" for stat in _COUNT_COLUMNS]
_PLAYERS_PER_TASK = 50_000


def _build_style_features(star: StarSchema, min_games: int) -> DataFrame:
    by_player = star.read(PLAYER_FACTS).filter("min > 0").groupBy("player_id")
    rates = by_player.agg(count("*").alias("games"), *metrics.per_36(*_COUNT_COLUMNS))
    return rates.filter(col("games") >= min_games).drop("games")


def _argmax(scores: dict) -> Column:
    """Return the key with the highest score."""
    return array_max(
        array(*(record(score=score, key=lit(key)) for key, score in scores.items()))
    ).key


def positions(star: StarSchema, min_games: int = MIN_GAMES) -> DataFrame:
    """Predict the position of each player with at least ``min_games`` games, using roster positions as labels."""
    roster_position = substring("position", 1, 1)
    known_position = when(roster_position.isin(*POSITIONS), roster_position)
    is_test = col("player_id") % TEST_EVERY == 0
    split = (
        when(known_position.isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    labels = star.read(DIM_PLAYERS).select(
        "player_id", known_position.alias("known_position"), split.alias("role")
    )
    players = materialise(
        labels.join(_build_style_features(star, min_games), "player_id"),
        "player-styles",
    )

    scores = fit_lda(
        players.filter("role = 'train'"), _STYLE_FEATURES, "known_position"
    )
    prediction = _argmax(scores) if scores else lit(None).cast("string")
    return players.select(*labels.columns, prediction.alias("predicted_position"))


def roles(
    star: StarSchema,
    num_roles: int = NUM_ROLES,
    min_games: int = MIN_GAMES,
    seed: int = 36,
) -> DataFrame:
    """Return each qualifying player's style features and k-means ``cluster``, fitted on standardised features."""
    players, stats = materialise_with_metrics(
        _build_style_features(star, min_games),
        "player-styles",
        players=count("*"),
        means=array(*map(avg, _STYLE_FEATURES)),
        spreads=array(*map(stddev_pop, _STYLE_FEATURES)),
    )
    if not stats["players"]:
        return players.withColumn("cluster", lit(0))

    standardised = {
        f"{feature}_z": (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(
            _STYLE_FEATURES, stats["means"], stats["spreads"]
        )
    }
    # k-means initialisation depends on row position, so partition and sort the rows deterministically.
    num_partitions = math.ceil(stats["players"] / _PLAYERS_PER_TASK)
    ordered = players.repartition(num_partitions, "player_id").sortWithinPartitions(
        "player_id"
    )
    assembler = VectorAssembler(inputCols=list(standardised), outputCol="features")
    features = assembler.transform(ordered.withColumns(standardised))
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    model = KMeans(
        k=num_roles,
        seed=seed,
        maxIter=100,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    ).fit(features)
    return model.transform(features).select(*players.columns, "cluster")
