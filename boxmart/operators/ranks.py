"""Deduplication, top-N selection and ranking within groups, without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from boxmart.operators.joins import lookup_join


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order``.

    Partial aggregation emits one candidate per key per task, so a hot key costs no more than any other. The
    remaining columns break ties, which keeps the result deterministic across task retries.
    """
    columns = df.columns
    sort_cols = [
        *order,
        *(column for column in columns if column not in (*key, *order)),
    ]
    latest = df.groupBy(*key).agg(F.max(struct(*sort_cols)).alias("winner"))
    return latest.selectExpr(
        *(column if column in key else f"winner.{column}" for column in columns)
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each ``key``, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_rank(
    df: DataFrame, rank_col: str, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending score. Ties share a rank; a null group key gives null.

    Only the counts per distinct score are sorted, so this suits large groups with many repeated scores.
    ``df`` is read twice.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = 1 + coalesce(F.sum("count").over(window), lit(0))
    ranks = (
        df.groupBy(*group_cols, score_col)
        .count()
        .select(*group_cols, score_col, rank.alias(rank_col))
    )
    return lookup_join(df, ranks, [*group_cols, score_col])
