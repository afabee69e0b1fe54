"""Read-only batch and streaming access to Parquet tables, always using their declared schemas."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from boxmart.schemas import Table
from boxmart.sources import files

BATCH_BYTES_SETTING = "spark.boxmart.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30

_MIN_TASK_BYTES = 192 << 10


class TableSource(Protocol):
    """A source that supports batch reads of tables."""

    def read(self, table: Table) -> DataFrame: ...


class StreamSource(Protocol):
    """A source that supports streaming reads of tables."""

    def stream(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class Folder:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a directory of files.

    ``files_per_batch`` limits the number of files per streaming micro-batch. If unset, a micro-batch is limited to
    about ``spark.boxmart.batchBytes``. In both cases, the remaining files are deferred to later micro-batches.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.location(table))

    def stream(self, table: Table) -> DataFrame:
        """Stream the table's existing and newly arriving files."""
        if not files.exists(self.spark, self.location(table)):
            raise FileNotFoundError(f"{self.location(table)} does not exist")
        return read_file_stream(
            self.spark, self.path, f"{table.name}.parquet", table, self.files_per_batch
        )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    table: Table,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream the Parquet file or directory at ``folder/name``, including new files, in bounded micro-batches."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    # By default, the file source ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(table.ddl).options(
        maxFileAge="36500d", recursiveFileLookup=True, **rate_limit
    )
    # The file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(f"{folder}/{{{name}}}")


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's input files."""
    return sum(
        files.get_file_size(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to use idle cores before expensive work such as parsing.

    Spark sizes scan tasks by compressed bytes, regardless of the uncompressed size. A scan that already has enough
    partitions for the cluster is returned unchanged, so large tables never incur this shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    current_partitions = df.rdd.getNumPartitions()
    if 2 * current_partitions > num_cores:
        return df
    target_partitions = min(num_cores, input_bytes(df) // _MIN_TASK_BYTES)
    return (
        df.repartition(target_partitions)
        if target_partitions > current_partitions
        else df
    )
