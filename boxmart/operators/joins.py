"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

_UNBOUNDED_PARTITIONS = 2**31 - 1
# Bloom filter size in 64-bit words. The false positive rate is about 1% with a million keys.
_SIEVE_WORDS = 1 << 18


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup ``table`` with few rows per key.

    Every dimension grows with the data, so no join hint is set: Spark broadcasts the table if it is small
    enough, and otherwise shuffles both sides and splits skewed partitions. Skew join handling needs a new
    shuffle on both sides, so it does not apply to an aggregate that is already partitioned by the join key.
    The coalesce moves no data; it only hides that partitioning from the planner.
    """
    condition = on if isinstance(on, str | Column) else list(on)
    return rows.join(table.coalesce(_UNBOUNDED_PARTITIONS), condition, how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, joining on all columns of ``keys``."""
    return lookup_join(rows, keys, keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return lookup_join(rows, keys, keys.columns, "left_anti")


def hint_shuffle_hash(table: DataFrame) -> DataFrame:
    """Mark the smaller table as the build side of a shuffle hash join, which avoids sorting the other side.

    Spark decides whether to broadcast based on file size. IDs and dates compress so well that millions of rows
    can fit under the broadcast threshold, yet take hundreds of megabytes once collected.
    """
    return table.hint("shuffle_hash")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on all columns of ``keys``.

    Only a fixed-size Bloom filter is broadcast; ``rows`` is not shuffled. False positives increase with the
    number of keys, but there are no false negatives. Matching is null-safe.
    """
    dtypes = dict(rows.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast(`{name}` AS {dtypes[name]})" for name in keys.columns)
    )
    word_index = f"pmod({key_hash}, {_SIEVE_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    bloom_filter = broadcast(
        keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
    )
    might_match = expr(f"_word = {word_index} AND (~_bits & ({mask})) = 0")
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run a ``semi_join`` against ``keys`` that may be too large to broadcast. ``keys`` is read twice.

    Only the rows that pass a Bloom filter on the first column of ``keys`` are shuffled.
    """
    candidates, _ = split_by_bloom_filter(rows, keys.select(keys.columns[0]))
    return semi_join(candidates, hint_shuffle_hash(keys))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
