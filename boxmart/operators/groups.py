"""Hot key detection and skew-aware group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc

from boxmart.functions.columns import alias_columns
from boxmart.operators.joins import lookup_join

GROUP_ROWS_SETTING = "spark.boxmart.groupRows"
DEFAULT_GROUP_ROWS = 250_000


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def find_hot_keys(keys: DataFrame) -> list[dict]:
    """Return the keys whose row count exceeds both the group row limit and the average shuffle partition size.

    The second condition guarantees fewer hot keys than shuffle partitions.
    """
    spark = keys.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        keys.groupBy(*keys.columns)
        .count()
        .filter(col("count") > get_group_row_limit(spark))
    )
    candidates = key_counts.orderBy(desc("count")).take(num_partitions)
    rows_per_partition = keys.count() / num_partitions if candidates else 0
    return [
        {column: row[column] for column in keys.columns}
        for row in candidates
        if row["count"] > rows_per_partition
    ]


def has_hot_key(keys: DataFrame) -> bool:
    """Return whether ``find_hot_keys`` finds at least one hot key."""
    return bool(find_hot_keys(keys))


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], hot: bool, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, using a group-by and join if a key is ``hot`` and a window otherwise."""
    if hot:
        return lookup_join(df, df.groupBy(*key).agg(*alias_columns(**aggregates)), key)
    window = Window.partitionBy(*key)
    return df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )
