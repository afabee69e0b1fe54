"""Anomaly detection for stat lines that pass every quality check but still look misrecorded.

Each count stat is modelled with a constant per-minute rate for each player. The rate is estimated from the
player's stat lines and shrunk towards the league rate for small samples. Each stat's dispersion (its variance
relative to a Poisson model) is estimated across all players. Both estimates are leave-one-out, so an outlier
cannot mask itself by skewing its own baseline.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    try_divide,
    try_element_at,
    when,
)

from boxmart.functions.columns import alias_columns, record
from boxmart.operators.joins import lookup_join
from boxmart.quality.checks import line_rules
from boxmart.schemas import PLAYER_FACTS
from boxmart.sources.scratch import materialise_with_metrics
from boxmart.warehouse.star import StarSchema

COUNT_COLUMNS = (
    "fga",
    "fg3a",
    "fta",
    "oreb",
    "dreb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
)
# In standard deviations. About one stat line in 15,000 exceeds this by chance.
THRESHOLD = 4.5
MIN_OTHER_LINES = 10

_PRIOR_MINUTES = 48


def _is_usable() -> Column:
    return (col("min") > 0) & (least(*COUNT_COLUMNS) >= 0)


def _sum_squared_residuals(stat: str) -> Column:
    """Sum the squared residuals between a player's observed and expected counts (rate times minutes)."""
    count = col(stat).cast("double")
    minutes = col("min")
    rate = F.sum(count) / F.sum(minutes)
    return (
        F.sum(count * count)
        - 2 * rate * F.sum(count * minutes)
        + rate * rate * F.sum(minutes * minutes)
    )


def _compute_baselines(stat_lines: DataFrame) -> tuple[DataFrame, Column]:
    """Return per-player baselines, and a map from each stat to its league total and sum of squared residuals.

    A baseline has the player's ``lines``, ``minutes`` and ``level_<stat>``. A level is a smoothed total: the
    player's total plus a pseudo-count of the league rate times the prior minutes.
    """
    aggregates = {"lines": F.count("*"), "minutes": F.sum("min")}
    for stat in COUNT_COLUMNS:
        aggregates |= {
            f"total_{stat}": F.sum(col(stat).cast("double")),
            f"scatter_{stat}": _sum_squared_residuals(stat),
        }
    # Cast to single precision so that the result does not depend on summation order.
    player_totals, league_totals = materialise_with_metrics(
        stat_lines.filter(_is_usable())
        .groupBy("player_id")
        .agg(*alias_columns(**aggregates)),
        "player-habits",
        **{name: expr(f"float(coalesce(sum({name}), 0))") for name in aggregates},
    )

    smoothed_totals, map_entries = {}, []
    for stat in COUNT_COLUMNS:
        total = league_totals[f"total_{stat}"]
        residual_ss = league_totals[f"scatter_{stat}"]
        smoothed_totals[f"level_{stat}"] = col(f"total_{stat}") + _PRIOR_MINUTES * (
            total + 1
        ) / (league_totals["minutes"] + 1)
        map_entries += [lit(stat), record(total=lit(total), scatter=lit(residual_ss))]
    return player_totals.select(
        "player_id", "lines", "minutes", *alias_columns(**smoothed_totals)
    ), create_map(*map_entries)


def _unpivot_counts(stat_lines: DataFrame) -> DataFrame:
    """Unpivot each stat line to one row per ``stat``, with its ``value`` and a nullable ``expected`` value."""
    has_baseline = _is_usable() & (col("lines") > MIN_OTHER_LINES)
    exposure = when(has_baseline, col("min") / (expr("minutes - min") + _PRIOR_MINUTES))
    expected_by_stat = {
        stat: col("exposure") * (col(f"level_{stat}") - col(stat))
        for stat in COUNT_COLUMNS
    }
    expected_by_stat["reb"] = expr("double(oreb) + dreb")
    stack_args = [
        arg
        for stat, expected in expected_by_stat.items()
        for arg in (lit(stat), col(stat), expected)
    ]
    stacked = stack(lit(len(expected_by_stat)), *stack_args).alias(
        "stat", "value", "expected"
    )
    return stat_lines.withColumn("exposure", exposure).select(
        *PLAYER_FACTS.key, "team_id", "game_date", "min", stacked
    )


def _anomaly_score(league_stats: Column) -> Column:
    """Return the scaled Poisson deviance residual's magnitude, ``sqrt(deviance / dispersion)``.

    The residual is approximately normal even for small counts.
    """
    deviance = expr(
        "2 * (value * ln(greatest(value, 1) / expected) - value + expected)"
    )
    dispersion = try_divide(
        league_stats.scatter - expr("pow(value - expected, 2)"), league_stats.total
    )
    return when(
        league_stats.isNotNull(), sqrt(F.abs(deviance) / greatest(dispersion, lit(1)))
    )


def find_anomalous_counts(star: StarSchema, threshold: float = THRESHOLD) -> DataFrame:
    """Return one row per anomalous ``stat``, with its ``value`` and ``reason``, for lines that pass quality checks.

    The reason is 'negative_count', 'rebounds_do_not_add_up', 'unusually_high' or 'unusually_low'. For the
    last two, ``score`` is the distance from ``expected`` in standard deviations.
    """
    valid_lines = star.read(PLAYER_FACTS).filter(
        ~coalesce(reduce(or_, line_rules().values()), lit(False))
    )
    player_baselines, league_stats = _compute_baselines(valid_lines)
    reason = (
        when(col("value") < 0, "negative_count")
        .when(col("stat") == "reb", "rebounds_do_not_add_up")
        .when(
            col("score") >= threshold,
            expr("if(value > expected, 'unusually_high', 'unusually_low')"),
        )
    )
    # Deviance is at most 2 * (value - expected)^2 / expected, so this prefilter avoids scoring most counts.
    may_exceed_threshold = expr("2 * pow(value - expected, 2)") >= threshold**2 * col(
        "expected"
    )
    is_candidate = when(col("stat") == "reb", expr("value <> expected")).otherwise(
        may_exceed_threshold
    )
    return (
        _unpivot_counts(lookup_join(valid_lines, player_baselines, "player_id"))
        .filter(is_candidate | (col("value") < 0))
        .withColumn("score", _anomaly_score(try_element_at(league_stats, "stat")))
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
