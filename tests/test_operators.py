import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from boxmart.operators.changes import differences
from boxmart.operators.groups import GROUP_ROWS_SETTING, has_hot_key
from boxmart.operators.joins import lookup_join
from boxmart.operators.logs import RollingAggregate, OrderedLogs
from boxmart.operators.ranks import latest_per_key, with_rank
from boxmart.schemas import Table
from tests.tables import assert_same_rows, index_by_key, get_physical_plan


def _generate_skewed_logs() -> dict[str, list[int | None]]:
    rng = random.Random(7)
    lengths = {"a": 3, "hot": 70, "m": 1, "warm": 15, "z": 2}
    return {
        key: [rng.choice([None, *range(-3, 9)]) for _ in range(length)]
        for key, length in lengths.items()
    }


def _brute_force_window_aggregates(
    key: str, values: list[int | None], index: int
) -> dict:
    def get_non_null_values(start: int, end: int) -> list[int]:
        return [
            value for value in values[max(start, 0) : max(end, 0)] if value is not None
        ]

    trailing = get_non_null_values(index - 9, index + 1)
    lagged = get_non_null_values(index - 4, index - 1)
    cumulative = get_non_null_values(0, index + 1)
    return {
        "key": key,
        "at": index,
        "value": values[index],
        "recent": sum(trailing) if trailing else None,
        "earlier": len(lagged),
        "number": index + 1,
        "total": sum(cumulative),
        "peak": max(cumulative, default=None),
        "is_last": index == len(values) - 1,
    }


@pytest.mark.parametrize("slice_rows", [3, 25, 1000])
def test_window_aggregates_match_brute_force_for_any_slice_size(
    spark, settings, slice_rows
):
    settings(GROUP_ROWS_SETTING, slice_rows)
    expected = [
        _brute_force_window_aggregates(key, values, i)
        for key, values in _generate_skewed_logs().items()
        for i in range(len(values))
    ]
    df = (
        spark.createDataFrame(expected, "key string, at int, value int")
        .coalesce(2)
        .checkpoint()
    )
    logs = (
        OrderedLogs.of(df, ["key"], ["at"])
        .rolling(
            recent=RollingAggregate(F.sum("value"), 10),
            earlier=RollingAggregate(count("value"), 3, skip=2),
        )
        .running_sums(number=lit(1), total=col("value"))
        .running_maxima(peak=col("value"))
        .mark_last("is_last")
    )
    assert logs.sliced == (slice_rows < 70)
    assert_same_rows(logs.rows, expected)


def test_only_hot_key_is_materialized_and_split_into_slices(spark, settings):
    settings(GROUP_ROWS_SETTING, 1000)
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    materialized_df = spark.read.parquet(
        *OrderedLogs.of(df, ["key"], ["id"]).rows.inputFiles()
    )
    slice_sizes = materialized_df.groupBy("key", "_slice").count().collect()
    assert {row.key for row in slice_sizes} == {-1} and max(
        row["count"] for row in slice_sizes
    ) < 2000


def test_hot_key_must_exceed_row_limit_and_shuffle_partition_share(spark, settings):
    def make_skewed_df(hot_key_interval: int):
        return spark.range(3000).selectExpr(
            f"if(id % {hot_key_interval} = 0, -1, id) AS key"
        )

    assert not has_hot_key(make_skewed_df(3))
    settings(GROUP_ROWS_SETTING, 100)
    assert has_hot_key(make_skewed_df(3))
    assert not has_hot_key(make_skewed_df(10))


def test_empty_rolling_window_raises_value_error(spark):
    with pytest.raises(ValueError, match="at least one row"):
        RollingAggregate(F.sum("value"), rows=0)


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, 0, id % 999) AS key", "id"
    )
    lookup_df = spark.range(2000).groupBy((col("id") % 1000).alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, "key").agg(
        F.sum("count"), F.max("id")
    )
    assert joined_df.collect()[0][0] == 200_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_latest_per_key_returns_whole_row_including_nulls(spark):
    df = spark.sql(
        "FROM VALUES (1, 1, 'old'), (1, 2, NULL), (2, 1, 'only') AS t(key, at, note)"
    )
    assert sorted(map(tuple, latest_per_key(df, ["key"], ["at"]).collect())) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_rank_is_equal_for_ties_and_null_for_null_partition_key(spark):
    df = spark.sql(
        "FROM VALUES (1, 'x', 9), (2, 'x', 9), (3, 'x', 4), (4, 'y', 1), (5, NULL, 7) t(id, g, s)"
    )
    ranked = index_by_key(with_rank(df, "rank", ["g"], "s"), "id")
    assert {key: row["rank"] for key, row in ranked.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 1,
        5: None,
    }


def test_differences_uses_null_safe_comparison(spark):
    table = Table("notes", "id int, note string", key=("id",))
    old_df = spark.sql(
        "FROM VALUES (1, NULL), (2, NULL), (3, 'a'), (4, NULL) AS t(id, note)"
    )
    new_df = spark.sql(
        "FROM VALUES (1, NULL), (2, 'b'), (3, NULL), (5, NULL) AS t(id, note)"
    )
    states = {
        row.id: row.row_state for row in differences(old_df, new_df, table).collect()
    }
    assert states == {2: "updated", 3: "updated", 4: "retained", 5: "inserted"}
