"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, struct, when


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def record(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*alias_columns(**fields))


def pipe_column(column: Column, *transforms: Callable[[Column], Column]) -> Column:
    """Apply the transforms in order, evaluating each one's input once even if it is referenced repeatedly."""
    for transform in transforms:
        # Aggregating an empty array passes the initial value directly to the finish function.
        column = aggregate(array(), column, lambda acc, _: acc, finish=transform)
    return column


def flag_names(**conditions: Column) -> Column:
    """Build an array with one element per condition: its name if true, otherwise null."""
    return array(*(when(condition, name) for name, condition in conditions.items()))
