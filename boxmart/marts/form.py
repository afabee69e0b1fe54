"""Recent form: rolling means over a game log."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, lit, when

from boxmart.functions.metrics import from_fixed_point, to_fixed_point
from boxmart.operators.logs import RollingAggregate, OrderedLogs

FORM_GAMES = 10


def with_rolling_form(
    logs: OrderedLogs, window: int, metrics: Mapping[str, str], **running_sums: Column
) -> OrderedLogs:
    """Add a ``game_no`` sequence number and the rolling means of ``metrics`` over the last ``window`` games.

    ``metrics`` maps output names to source columns. A mean is null until its window is full, so a few early games
    are not mistaken for a trend. Null values occupy a row in the window but are excluded from the mean.
    ``running_sums`` are additional expressions to sum cumulatively over the log.
    """
    is_window_full = col("game_no") >= window
    return (
        logs.rolling(
            **{
                name: RollingAggregate(avg(to_fixed_point(column)), window)
                for name, column in metrics.items()
            }
        )
        .running_sums(game_no=lit(1), **running_sums)
        .with_columns(
            **{
                name: when(is_window_full, from_fixed_point(col(name), column))
                for name, column in metrics.items()
            }
        )
    )
