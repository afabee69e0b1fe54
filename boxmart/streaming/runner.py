"""Apply a stream's micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boxmart.sources.scratch import cached, force_evaluation
from boxmart.sources.store import Change, Store

# Eagerly caches a DataFrame until the micro-batch is committed.
MaterialiseFn = Callable[[DataFrame], DataFrame]

_BATCHES_PER_COMPACTION = 200


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``step`` converts each micro-batch of ``rows`` into changes to ``store``.

    The batch ID is committed with the changes. If Spark replays an already committed batch after a restart, it is
    skipped, so even non-idempotent changes such as incrementing totals are applied exactly once.
    """

    name: str
    rows: DataFrame
    store: Store
    step: Callable[[DataFrame, MaterialiseFn], Iterable[Change]]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the job. Poll for new files every ``interval`` if given; otherwise process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(self._apply)
            .outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> Store:
        """Process all available data and return the store."""
        self.start().awaitTermination()
        return self.store

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        mark_key = f"{self.name} batch"
        if batch_id <= self.store.marks.get(mark_key, -1):
            # Spark commits a batch's state store updates only if the batch is fully consumed.
            force_evaluation(batch_df)
            return
        with ExitStack() as stack:
            changes = self.step(batch_df, lambda df: stack.enter_context(cached(df)))
            self.store.commit(*changes, marks={mark_key: batch_id})
        # No other writer can compact the store while the stream runs.
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            self.store.compact()
