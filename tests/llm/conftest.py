import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", "3")
    settings("spark.sql.leafNodeDefaultParallelism", "2")
