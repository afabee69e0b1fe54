"""Box-score metrics.

Stored metrics are ratios of integers. They are rounded using integer arithmetic, because floating-point error
makes exact ties indistinguishable from nearby values. Efficiency metrics with no attempts are null, never zero.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    expr,
    rint,
    substring_index,
    when,
)

# Percentage of free throw attempts that end a possession.
FREE_THROW_WEIGHT = 44
PLAYERS_ON_COURT = 5
REGULATION_MINUTES = 48

# Number of decimal places for each derived fact column.
DECIMALS = {
    "min": 3,
    "true_shooting_pct": 4,
    "efg_pct": 4,
    "possessions": 2,
    "pace": 2,
    "off_rating": 2,
    "def_rating": 2,
    "net_rating": 2,
}


def safe_divide(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    """Divide two columns, returning null unless the denominator is positive.

    If ``decimals`` is set, both operands must be bigints, and the exact result is rounded half away from zero.
    """
    if decimals is None:
        return when(denominator > 0, numerator / denominator)
    scale_factor = 10**decimals
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return when(
        denominator > 0,
        call_function(
            "div", 2 * scale_factor * numerator + rounding_offset, 2 * denominator
        )
        / scale_factor,
    )


def decimal_minutes(duration: Column) -> Column:
    """Parse 'M:S' or 'M' as minutes to three decimal places ('26:41' -> 26.683). Other formats return null."""
    minutes = substring_index(duration, ":", 1).try_cast("bigint")
    seconds = when(
        duration.contains(":"), substring_index(duration, ":", -1).try_cast("bigint")
    ).otherwise(0)
    # 1000 * seconds / 60 never ends in exactly .5, so rint's half-even tie-breaking never applies.
    thousandths = 1000 * minutes + rint(1000 * seconds / 60)
    return when(duration.rlike(r"^-?\d{1,9}(:\d{1,9})?\z"), thousandths / 1000)


@cache
def true_shooting(decimals: int | None = None) -> Column:
    """Compute true shooting percentage, pts / (2 * shooting possessions), from pts, fga and fta."""
    return safe_divide(
        expr("50L * pts"), expr(f"100L * fga + {FREE_THROW_WEIGHT}L * fta"), decimals
    )


@cache
def effective_field_goal(decimals: int | None = None) -> Column:
    """Compute effective field goal percentage from fgm, fg3m and fga, weighting made three-pointers by 1.5."""
    return safe_divide(expr("2L * fgm + fg3m"), expr("2L * fga"), decimals)


def possession_hundredths() -> Column:
    """Estimate one team's possessions, scaled by 100, from fga, fta, oreb and tov."""
    return expr(f"100L * fga + {FREE_THROW_WEIGHT}L * fta - 100L * oreb + 100L * tov")


def to_fixed_point(column: str) -> Column:
    """Scale a fact column to fixed-point whole numbers so that sums do not depend on row order."""
    return (
        rint(col(column) * 10 ** DECIMALS[column])
        if column in DECIMALS
        else col(column)
    )


def from_fixed_point(value: Column, column: str) -> Column:
    """Convert a fixed-point value back to the column's original scale. Inverse of ``to_fixed_point``."""
    return value / 10 ** DECIMALS[column] if column in DECIMALS else value


@cache
def mean(column: str) -> Column:
    """Average a fact column. The result is deterministic regardless of partitioning or retries."""
    return from_fixed_point(avg(to_fixed_point(column)), column)


@cache
def total(column: str) -> Column:
    """Sum a fact column. Like ``mean``, the result is deterministic."""
    return from_fixed_point(F.sum(to_fixed_point(column)), column)


def means(*columns: str, **aliased_columns: str) -> list[Column]:
    """Build mean aggregations of fact columns, using keywords as aliases: ``means("pace", ppg="pts")``."""
    columns_by_alias = {column: column for column in columns} | aliased_columns
    return [mean(column).alias(alias) for alias, column in columns_by_alias.items()]


def per_36(*stats: str) -> list[Column]:
    """Aggregate each counting stat per 36 minutes played, as ``<stat>_36``. The group's minutes must be positive."""
    return [(36 * total(stat) / total("min")).alias(f"{stat}_36") for stat in stats]
