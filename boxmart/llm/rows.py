"""Shared helpers for document DataFrames: tokenization, row keys, temporary column names and skewed joins."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from boxmart.functions.columns import record

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NUM_SALTS = 1024
_MAX_HOT_KEYS = 1 << 16
_MIN_HOT_KEY_ROWS = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def row_key() -> Column:
    """Return a key that identifies a document even if IDs are null or reused. Rows with equal keys are duplicates."""
    return record(doc_id=col("doc_id"), text_hash=xxhash64("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text for identifying exact duplicates."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    length_cols = (
        {"n_chars": length(text).cast("long")} if "n_chars" in docs.columns else {}
    )
    return docs.withColumns({"text": text, **length_cols})


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting the join key to handle skew.

    The salt is derived from ``spread_by``. Each lookup row is replicated only for the salts that occur with its key,
    which avoids fan-out for rare keys. ``df`` is scanned twice and should have few columns.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def salted_join_by_counts(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], total_rows: int
) -> DataFrame:
    """Join like ``salted_join`` with fewer shuffles, using each key's ``count`` in ``lookup_df`` out of ``total_rows``.

    Hot keys are those above a fixed fraction of the rows, which bounds their number. Their lookup rows are broadcast,
    so the matching rows of ``df`` are not shuffled.
    """
    hot_keys_df = broadcast(
        lookup_df.filter(
            col("count") > max(total_rows // _MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
        )
    )
    return df.join(hot_keys_df, keys).union(
        df.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys)
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each query. Intended for pipelines that materialise each step."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def prefer_shuffled_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins over sort-merge joins when every partition of one side fits in a task."""
    return _override_conf(
        spark,
        _HASH_JOIN_THRESHOLD_CONF,
        spark.conf.get(_ADVISORY_PARTITION_SIZE_CONF, "64m"),
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
