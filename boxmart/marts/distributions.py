"""Distinct counts, quantiles and percentiles from mergeable summaries, so that no fact table is sorted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
)

from boxmart.functions.columns import record
from boxmart.operators.joins import lookup_join, union_by_name
from boxmart.operators.logs import OrderedLogs
from boxmart.schemas import PLAYER_FACTS, TEAM_FACTS
from boxmart.sources.scratch import materialise
from boxmart.warehouse.star import StarSchema

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
RANGE_CHECKED = {
    TEAM_FACTS: ["pace", "off_rating", "def_rating"],
    PLAYER_FACTS: ["min", "true_shooting_pct"],
}

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank is off by at most one part in this many.
_RANK_ACCURACY = 5_000


def activity(star: StarSchema) -> DataFrame:
    """Estimated distinct players, teams and games per month, per season and overall.

    The facts are sketched once, by month and season. The three levels are unions of these sketches.
    """
    ids = {"players": "player_id", "teams": "team_id", "games": "game_id"}
    periods = {
        "month": date_format("month", "yyyy-MM"),
        "season": coalesce("season", lit("unknown")),
        "all": lit("all"),
    }
    levels = array(
        *(record(level=lit(level), period=period) for level, period in periods.items())
    )
    return (
        star.player_games()
        .groupBy(trunc("game_date", "month").alias("month"), "season")
        .agg(
            count("*").alias("lines"),
            *(
                hll_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in ids.items()
            ),
        )
        .select("*", inline(levels))
        .groupBy("level", "period")
        .agg(
            F.sum("lines").alias("lines"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in ids),
        )
    )


def metric_quantiles(star: StarSchema) -> DataFrame:
    """Estimated percentiles of each range-checked metric by season type, to hold against the checks' limits."""
    values = union_by_name(
        star.read(table).unpivot("season_type", metrics, "metric", "value")
        for table, metrics in RANGE_CHECKED.items()
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], _RANK_ACCURACY
    )
    return (
        values.groupBy("metric", "season_type")
        .agg(
            lit(list(PERCENTILES)).alias("percentile"),
            count("value").alias("n"),
            quantiles.alias("value"),
        )
        .select("metric", "season_type", "n", inline(arrays_zip("percentile", "value")))
        .select("metric", "season_type", "percentile", "n", "value")
    )


def line_percentiles(star: StarSchema) -> DataFrame:
    """Each line's percentile within its season, for points and for true shooting.

    Both take few distinct values, so a histogram is as small as a sketch and gives exact percentiles.
    """
    placed = {"pts_percentile": "pts", "ts_percentile": "true_shooting_pct"}
    shown = ["game_id", "player_id", "season", *placed.values()]
    lines = star.player_games().filter("season IS NOT NULL").select(*shown)

    group = ["season", "metric"]
    tally = (
        lines.unpivot("season", list(placed.values()), "metric", "value")
        .groupBy(*group, "value")
        .count()
    )
    histogram = materialise(tally.filter("value IS NOT NULL"), "histogram")
    cumulative = (
        OrderedLogs.of(histogram, group, ["value"])
        .running_sums(at_most=col("count"))
        .rows
    )
    sizes = histogram.groupBy(*group).agg(F.sum("count").alias("n"))
    # Written, the shares are known to be small before any line is shuffled to meet them.
    shares = materialise(lookup_join(cumulative, sizes, group), "percentiles")

    for name, metric in placed.items():
        scale = shares.filter(col("metric") == metric).select(
            "season",
            col("value").try_cast(PLAYER_FACTS.types[metric]).alias(metric),
            expr("100 * at_most / n").alias(name),
        )
        lines = lookup_join(lines, scale, ["season", metric])
    return lines.select(*shown, *placed)
