"""Validation of the constraints declared in ``boxmart.schemas``, which Parquet does not enforce on write."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from boxmart.functions.columns import alias_columns, flag_names, record
from boxmart.operators.joins import union_by_name
from boxmart.schemas import DIM_GAMES, STAR_TABLES, Table
from boxmart.sources.folder import TableSource, input_bytes

# Input bytes per key-counting task. 4 MiB of Parquet holds a few hundred thousand rows.
_BYTES_PER_COUNT = 4 << 20


def _format_key(*key: str) -> Column:
    return concat_ws("|", *(col(column).cast("string") for column in key))


def constrained(table: Table) -> Table:
    """Return the table definition pruned to its key, required and foreign key columns."""
    return table.only(
        *(
            column
            for column in table.values
            if column in (*table.required, *table.foreign_keys)
        )
    )


def _count_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per key, scaling the number of partitions with the input size.

    Nearly all keys are unique, so a task needs one counter per row and map-side aggregation would save nothing.
    Keys also compress so well that automatically sized partitions would hold millions of them.
    """
    num_partitions = (
        input_bytes(rows) // _BYTES_PER_COUNT
        + rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.select(*key)
        .repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(count("*").alias("row_count"))
    )


def repeated_keys(source: TableSource, tables: Sequence[Table]) -> DataFrame:
    """Return each table's duplicate primary keys with their row counts."""
    return union_by_name(
        _count_keys(source.read(table), table.primary_key)
        .filter("row_count > 1")
        .select(
            lit(table.name).alias("table_name"),
            _format_key(*table.primary_key).alias("key_value"),
            "row_count",
        )
        for table in tables
    )


def _count_foreign_key_values(rows: DataFrame, table: Table) -> DataFrame:
    """Count rows per non-null value of each foreign key in a single scan."""
    fk_columns = list(table.foreign_keys)
    # Within a grouping set, every foreign key column except the grouped one is null.
    fk_structs = [
        when(
            isnotnull(key),
            record(
                column_name=lit(key), target=lit(target.name), value=_format_key(key)
            ),
        )
        for key, target in table.foreign_keys.items()
    ]
    return (
        rows.groupingSets([[key] for key in fk_columns], *fk_columns)
        .agg(count("*").alias("row_count"))
        .withColumn("held", coalesce(*fk_structs))
        .filter("held IS NOT NULL")
        .select(lit(table.name).alias("table_name"), "held.*", "row_count")
    )


def dangling_keys(warehouse: TableSource) -> DataFrame:
    """Return foreign key values that are missing from the referenced dimension.

    Values are aggregated before the join, so a hot key is joined only once.
    """
    referencing_tables = [table for table in STAR_TABLES if table.foreign_keys]
    referenced_tables = dict.fromkeys(
        target for table in referencing_tables for target in table.foreign_keys.values()
    )
    dimension_keys_df = union_by_name(
        warehouse.read(target).select(
            *alias_columns(target=lit(target.name), value=_format_key(*target.key))
        )
        for target in referenced_tables
    )
    return (
        union_by_name(
            _count_foreign_key_values(warehouse.read(table), table)
            for table in referencing_tables
        )
        .join(dimension_keys_df, ["target", "value"], "left_anti")
        .selectExpr("table_name", "column_name", "value AS missing_value", "row_count")
    )


def missing_values(warehouse: TableSource) -> DataFrame:
    """Count nulls per game in each required column of the game dimension and the fact tables."""

    def find_nulls(table: Table) -> DataFrame:
        null_columns = flag_names(
            **{column: isnull(column) for column in table.never_null}
        )
        incomplete_df = warehouse.read(table).filter(
            " OR ".join(f"{name} IS NULL" for name in table.never_null)
        )
        return incomplete_df.select(
            lit(table.name).alias("table_name"),
            explode(null_columns).alias("column_name"),
            "game_id",
        )

    nulls_df = union_by_name(
        find_nulls(table) for table in STAR_TABLES if "game_id" in table.key
    )
    return (
        nulls_df.filter("column_name IS NOT NULL")
        .groupBy(*nulls_df.columns)
        .agg(count("*").alias("row_count"))
    )


def find_same_team_games(warehouse: TableSource) -> DataFrame:
    """Return games with the same home and away team."""
    return warehouse.read(DIM_GAMES).filter("home_team_id = away_team_id")


def summary(warehouse: TableSource) -> DataFrame:
    """Count the violating rows for each failed warehouse constraint."""
    same_team_df = find_same_team_games(warehouse).select(
        lit(DIM_GAMES.name).alias("table_name"), lit(1).alias("row_count")
    )
    violations_by_kind = {
        "primary_key": repeated_keys(warehouse, STAR_TABLES),
        "foreign_key": dangling_keys(warehouse),
        "never_null": missing_values(warehouse),
        "distinct_teams": same_team_df,
    }
    return (
        union_by_name(
            df.withColumn("kind", lit(kind)) for kind, df in violations_by_kind.items()
        )
        .groupBy("kind", "table_name", "column_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
