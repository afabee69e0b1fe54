"""Helpers for materialising and caching intermediate results that are read more than once."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from boxmart.functions.columns import alias_columns
from boxmart.sources import files

# For tables of hashes, IDs and offsets: dictionary encoding is slow, and delta encoding compresses just as well.
NUMERIC_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}

_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="boxmart-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory.

    An application's paths share one parent directory, which can be cleaned up after the application ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/boxmart-{app_id}/{label}-{uuid4().hex}"


def materialise(
    rows: DataFrame, label: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and return a DataFrame that reads them back.

    Unlike caching, this truncates lineage, survives executor loss and gives the planner accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.options(**options or {}).parquet(path)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _materialised_paths[materialised_df] = path
    return materialised_df


def materialise_with_metrics(
    rows: DataFrame,
    label: str,
    options: dict[str, str] | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict]:
    """Materialise ``rows`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    return (
        materialise(
            rows.observe(observation, *alias_columns(**aggregates)), label, options
        ),
        observation.get,
    )


def delete_materialised(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialise``. They must not be read afterwards."""
    for df in dfs:
        files.delete_directory(df.sparkSession, _materialised_paths.pop(df))


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows and discard the output."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a ``with`` block, preserving their partitioning.

    Lineage is kept, so lost partitions are recomputed. The cache is released on exit, so streams do not leak storage.
    """
    rows.persist()
    try:
        force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()
