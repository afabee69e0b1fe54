"""Load response files saved by a fetcher into landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_extract, to_date, xxhash64

from boxmart.schemas import Table
from boxmart.sources.folder import Folder


def read_response_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read each non-empty file under ``path`` as one landing row, without validating its content.

    Request parameters are parsed from directory names, e.g. ``team_id=7/season=2025-26/first-try.json``.
    ``fetched_at`` is the file's modification time, and ``fetch_id`` is a hash of its path and that time.
    """
    file_path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    response_columns = {
        "fetch_id": xxhash64(file_path, modified_at),
        "fetched_at": modified_at,
        "body": col("value"),
    }
    request_columns = {
        name: nullif(regexp_extract(file_path, f".*/{name}=([^/]+)/", 1), lit(""))
        for name in table.columns
        if name not in response_columns
    }
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return table.conform(raw_df.withColumns(response_columns | request_columns))


def create(landing: Folder, table: Table) -> None:
    """Create an empty landing table if it does not exist."""
    empty_df = landing.spark.range(0).withColumns(
        {column: lit(None) for column in table.columns}
    )
    table.conform(empty_df).write.mode("ignore").parquet(landing.location(table))


def land(landing: Folder, table: Table, path: str) -> None:
    """Append response files to a landing table. Landing a file twice creates a duplicate, which loads ignore.

    Rows are clustered by day and sorted by fetch time, so a load of a few days can skip all other response bodies.
    This also combines many small response files into fewer Parquet files.
    """
    responses = read_response_files(landing.spark, path, table).withColumn(
        "day", to_date("fetched_at")
    )
    clustered_df = (
        responses.hint("rebalance", "day")
        .drop("day")
        .sortWithinPartitions("fetched_at")
    )
    clustered_df.write.mode("append").parquet(landing.location(table))
