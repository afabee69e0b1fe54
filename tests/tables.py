"""Test helpers for writing small tables and comparing results with each other or with their SQL specs."""

import math
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from boxmart.ingest.feeds import FEEDS
from boxmart.schemas import STAGING_TABLES, Table
from boxmart.specs import load_spec

INPUT_TABLES = (*STAGING_TABLES, *(feed.landing for feed in FEEDS))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_parquet_file(folder: Path | str, table: Table, rows: list[dict]) -> None:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
    )


def read_rows(folder: Path | str, table: Table) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def write_input_tables(
    folder: Path, base: Path | None = None, **rows: list[dict]
) -> str:
    """Write every input table, combining its rows from ``base`` (if provided) with the given rows."""
    for table in INPUT_TABLES:
        append_parquet_file(
            folder,
            table,
            (read_rows(base, table) if base else []) + rows.pop(table.name, []),
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def load_into_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Copy the input tables in ``folder`` into an in-memory DuckDB database and return the connection."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        path = Path(folder) / f"{table.name}.parquet"
        conn.execute(
            f"CREATE TABLE {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def run_sql_spec(name: str, folder: Path | str) -> pa.Table:
    """Run the named SQL spec in DuckDB against the tables in ``folder``."""
    with load_into_duckdb(folder) as conn:
        return conn.sql(load_spec(name)).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the DataFrame has been executed."""
    return rows._jdf.queryExecution().executedPlan().toString()


def list_data_files(root: str) -> set[Path]:
    """List all Parquet files under a local store, including unreferenced ones."""
    return set(Path(root.removeprefix("file:")).rglob("*.parquet"))


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, list):
        return result
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(result: DataFrame | pa.Table | list[dict], *key: str) -> dict:
    """Index rows by key and assert that the key is unique. Composite keys are tuples."""
    rows = collect_rows(result)
    rows_by_key = {
        (tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    return [str(value) for value in values if not isinstance(value, float)], str(values)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows in any order, with a small tolerance for floats."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected)
