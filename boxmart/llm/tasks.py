"""Helpers for running NumPy code inside Spark tasks on size-bounded Arrow batches."""

import os
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterable[pa.RecordBatch]

_BATCH_BYTES = 1 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns (lists, NumPy arrays or Arrow arrays)."""
    _add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes and yields a partition's rows as dicts. Intended for large rows."""
    column_names = DataType.fromDDL(schema).names

    def process_partition(batches: Batches) -> Iterator[dict]:
        buffer, buffer_bytes = [], 0
        for row in func(_iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes >= _BATCH_BYTES:
                yield {
                    name: [record[name] for record in buffer] for name in column_names
                }
                buffer, buffer_bytes = [], 0
        yield {name: [record[name] for record in buffer] for name in column_names}

    return map_batches(df, process_partition, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[list[dict], list[dict]], dict],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``func``, which returns a dict of columns. Group sizes must be bounded."""
    _add_package_to_worker_path(left.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(left_group.to_pylist(), right_group.to_pylist()), arrow_schema
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def map_matching_texts(
    spark: SparkSession, pattern: str, func: Callable[[str], object], result_type: str
) -> Column:
    """Apply ``func`` to each ``text`` containing a match for the RE2 ``pattern``, returning null for the rest.

    Non-matching texts are never converted to Python strings.
    """
    _add_package_to_worker_path(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(texts, pattern, ignore_case=True).to_pylist()
        return pa.array(
            [
                func(text.as_py()) if is_match else None
                for text, is_match in zip(texts, matches)
            ],
            arrow_type,
        )

    return arrow_udf(apply, result_type)(col("text").cast("string"))


def split_batches(
    batches: Batches, target_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized chunks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        byte_offsets = np.linspace(
            0, cumulative_bytes[-1], cumulative_bytes[-1] // target_bytes + 2
        )
        row_offsets = np.unique(
            np.searchsorted(cumulative_bytes, byte_offsets, side="right")
        )
        for start, end in zip(row_offsets, row_offsets[1:]):
            yield batch.slice(start, end - start)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty strings."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one small slice of each batch at a time."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' ``PYTHONPATH``, e.g. for running from a checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
