"""Rolling and running aggregates over ordered logs, exact even when one log is too large for a task.

A window sends all rows of a key to one task, and one team can account for a third of all games. To handle this
skew, only the rows of hot keys are range-partitioned by (key, order) into slices of about
``spark.boxmart.groupRows`` rows, and their windows are partitioned by key and slice instead:

* a rolling aggregate pads each slice with the preceding rows it needs, and drops the padding afterwards;
* a running aggregate starts from the totals of the preceding slices.

The slices are written to the shared checkpoint folder, so every reader and every retry sees the same boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from boxmart.operators.groups import get_group_row_limit, find_hot_keys
from boxmart.operators.joins import union_by_name
from boxmart.operators.ranks import top_n_per_key
from boxmart.sources.scratch import materialise

# At this limit slices grow in size rather than number, which bounds the data that crosses slice boundaries.
_MAX_SLICES = 100_000


@dataclass(frozen=True)
class RollingAggregate:
    """An ``aggregate`` over a window frame of ``rows`` rows that ends ``skip`` rows before the current row."""

    aggregate: Column
    rows: int
    skip: int = 0

    def __post_init__(self) -> None:
        if self.rows < 1 or self.skip < 0:
            raise ValueError(
                "a rolling window covers at least one row, and no later ones"
            )

    @property
    def reach(self) -> int:
        """The number of rows that the window frame looks back."""
        return self.rows + self.skip - 1


@dataclass(frozen=True)
class OrderedLogs:
    """Rows grouped into one ordered log per ``key``. Key and order columns must be non-null, with no ordering ties.

    Each method adds columns. When called in the order they are defined here, the methods share one shuffle.
    """

    parts: tuple[_LogSubset, ...]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        census: DataFrame | None = None,
    ) -> OrderedLogs:
        """Detect hot keys and split their logs into slices.

        ``census`` is an optional, cheaper DataFrame to detect hot keys from. It holds some of the key columns,
        and its row count per key must equal or slightly exceed the size of the corresponding log.
        """
        census = rows.select(*key) if census is None else census
        make_subset = partial(_LogSubset, key=tuple(key), order=tuple(order))
        hot_keys = find_hot_keys(census)
        if not hot_keys:
            return cls((make_subset(rows, sliced=False),))
        is_hot = reduce(
            and_,
            (col(name).isin([k[name] for k in hot_keys]) for name in census.columns),
            lit(True),
        )
        num_slices = min(
            math.ceil(
                census.filter(is_hot).count() / get_group_row_limit(rows.sparkSession)
            ),
            _MAX_SLICES,
        )
        partitioned = rows.filter(is_hot).repartitionByRange(num_slices, *key, *order)
        slices = materialise(
            partitioned.withColumn("_slice", spark_partition_id()), "log-slices"
        )
        return cls(
            (
                make_subset(rows.filter(~is_hot), sliced=False),
                make_subset(slices, sliced=True),
            )
        )

    @property
    def sliced(self) -> bool:
        return any(part.sliced for part in self.parts)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return union_by_name(
            part.frame.drop("_slice", "_bucket") for part in self.parts
        )

    def in_buckets(self, bucket: Column | None) -> OrderedLogs:
        """Co-locate unsliced logs by ``bucket``, which must be a function of the key, without an extra shuffle."""
        return (
            self
            if bucket is None
            else OrderedLogs(tuple(part.in_buckets(bucket) for part in self.parts))
        )

    def rolling(self, **windows: RollingAggregate) -> OrderedLogs:
        """Add a rolling aggregate column for each keyword argument."""
        return OrderedLogs(tuple(part.rolling(windows) for part in self.parts))

    def running_sums(self, **exprs: Column) -> OrderedLogs:
        """Add a running sum column for each keyword argument. Summing a literal 1 gives the row number."""

        def add_offset(slice_sum: Column, offset: Column) -> Column:
            return slice_sum + coalesce(offset, lit(0))

        non_null_exprs = {name: coalesce(expr, lit(0)) for name, expr in exprs.items()}
        return OrderedLogs(
            tuple(
                part.running(F.sum, add_offset, non_null_exprs) for part in self.parts
            )
        )

    def running_maxima(self, **exprs: Column) -> OrderedLogs:
        """Add a running maximum column for each keyword argument."""
        return OrderedLogs(
            tuple(part.running(F.max, greatest, exprs) for part in self.parts)
        )

    def mark_last(self, name: str) -> OrderedLogs:
        """Add a boolean column that flags the last row of each log."""
        return OrderedLogs(tuple(part.mark_last(name) for part in self.parts))

    def with_columns(self, **columns: Column) -> OrderedLogs:
        """Add or replace columns that depend only on the current row."""
        return OrderedLogs(
            tuple(
                replace(part, frame=part.frame.withColumns(columns))
                for part in self.parts
            )
        )


@dataclass(frozen=True)
class _LogSubset:
    """A subset of logs that are either all unsliced or all split by the ``_slice`` column."""

    frame: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    def in_buckets(self, bucket: Column) -> _LogSubset:
        if self.sliced:
            return self
        bucketed = self.frame.withColumn("_bucket", bucket).repartition("_bucket")
        return replace(self, frame=bucketed, key=(*self.key, "_bucket"))

    def rolling(self, windows: Mapping[str, RollingAggregate]) -> _LogSubset:
        window = self._window()
        columns = {
            name: spec.aggregate.over(window.rowsBetween(-spec.reach, -spec.skip))
            for name, spec in windows.items()
        }
        lookback = max(spec.reach for spec in windows.values())
        if not (self.sliced and lookback):
            return replace(self, frame=self.frame.withColumns(columns))

        padded = self.frame.withColumn("_borrowed", lit(False)).unionByName(
            self._lead_ins(lookback).withColumn("_borrowed", lit(True))
        )
        return replace(
            self,
            frame=padded.withColumns(columns).filter("NOT _borrowed").drop("_borrowed"),
        )

    def mark_last(self, name: str) -> _LogSubset:
        flagged = self.frame.withColumn(
            name, lead(lit(1)).over(self._window()).isNull()
        )
        if not self.sliced:
            return replace(self, frame=flagged)

        is_last_row = col(name) & isnull("_last_slice")
        flagged = flagged.join(
            broadcast(self._continued()), self._group, "left"
        ).withColumn(name, is_last_row)
        return replace(self, frame=flagged.select(*self.frame.columns, name))

    @property
    def _group(self) -> list[str]:
        return [*self.key, "_slice"] if self.sliced else list(self.key)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._group).orderBy(*self.order)

    def _continued(self) -> DataFrame:
        """Return each log's non-final slices with the ID of its last slice, one row per slice boundary."""
        slices = self.frame.select(*self._group).distinct()
        last_slice = F.max("_slice").over(Window.partitionBy(*self.key))
        return slices.withColumn("_last_slice", last_slice).filter(
            "_slice < _last_slice"
        )

    def _lead_ins(self, lookback: int) -> DataFrame:
        """Return the preceding ``lookback`` rows for each slice that starts partway through a log."""
        non_final_slices = self.frame.join(broadcast(self._continued()), self._group)
        tails = top_n_per_key(
            non_final_slices,
            self._group,
            [desc(column) for column in self.order],
            lookback,
        )
        # A slice may be shorter than the lookback, so one row can be needed by several later slices.
        last_target_slice = lead("_slice", lookback).over(
            Window.partitionBy(*self.key).orderBy(*self.order)
        )
        return (
            tails.withColumn("_last_slice", coalesce(last_target_slice, "_last_slice"))
            .withColumn("_slice", explode(sequence(col("_slice") + 1, "_last_slice")))
            .drop("place", "_last_slice")
        )

    def running(
        self,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        exprs: Mapping[str, Column],
    ) -> _LogSubset:
        window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed = self.frame.withColumns(
            {name: aggregate(expr).over(window) for name, expr in exprs.items()}
        )
        if not self.sliced:
            return replace(self, frame=windowed)

        prior_slices = (
            Window.partitionBy(*self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals = struct(
            *(aggregate(col(name)).over(prior_slices).alias(name) for name in exprs)
        )
        # At most one row per slice boundary, since a boundary splits at most one log.
        prior_totals = (
            self.frame.groupBy(*self._group)
            .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
            .select(
                *self._group,
                when(count("*").over(prior_slices) > 0, totals).alias("_carried"),
            )
            .filter("_carried IS NOT NULL")
        )
        combined = windowed.join(
            broadcast(prior_totals), self._group, "left"
        ).withColumns(
            {name: combine(col(name), col("_carried")[name]) for name in exprs}
        )
        return replace(self, frame=combined.select(*windowed.columns))
