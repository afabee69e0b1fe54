"""Test helpers for generating synthetic text and small DataFrames."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vö".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "assessment plan leaf epoch kept row_key number leaking digest salt count node root size spans findings chunk "
    "rank removed targets host part stretch turns score"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: int, count: int = 80) -> str:
    return " ".join(words(seed, count)) + "."


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given zero-based positions with placeholders."""
    return " ".join(
        f"changed{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def frame(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Arrow", "Pandas"))
