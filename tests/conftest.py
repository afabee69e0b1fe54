import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from boxmart.session import session_builder
from boxmart.sources.folder import Folder
from boxmart.sources.store import Store
from tests import odd_rows
from tests.tables import get_physical_plan, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler, whose overhead outweighs its benefit on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        session_builder("boxmart-tests")
        .master("local[*]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to sample tables that are large enough for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(data_root, tmp_path_factory) -> str:
    """Return the path to the smallest sample tables, extended with hand-written edge-case rows."""
    return write_input_tables(
        tmp_path_factory.mktemp("dirty"),
        base=data_root / "sf0.001",
        **odd_rows.tables()
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that builds a Folder from rows keyed by table name. Other tables are empty."""
    return lambda **tables: Folder(
        spark, write_input_tables(tmp_path_factory.mktemp("tables"), **tables)
    )


@pytest.fixture
def new_store(spark, tmp_path_factory):
    return lambda seed=None: Store(spark, str(tmp_path_factory.mktemp("store")), seed)
