"""Diff and upsert operations on two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct, when

from boxmart.operators.joins import hint_shuffle_hash
from boxmart.schemas import Table


def upsert_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``new`` into ``old``, replacing rows that match on ``key`` and inserting the rest."""
    return new.unionByName(old.join(hint_shuffle_hash(new), list(key), "left_anti"))


def diff_rows(old: DataFrame, new: DataFrame, table: Table, how: str) -> DataFrame:
    """Return the changed keys, with their values in ``old`` and ``new`` structs. The comparison is null-safe."""
    values = struct(*table.values)
    before = old.select(*table.key, values.alias("old"))
    after = new.select(*table.key, values.alias("new"))
    return before.join(after, list(table.key), how).filter("old IS DISTINCT FROM new")


def differences(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """Return the keys that differ between two versions, with the new values and a ``row_state``.

    A key is 'inserted' if only ``new`` has it, 'retained' (with null values) if only ``old`` has it, and
    otherwise 'updated'.
    """
    row_state = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "retained")
        .otherwise("updated")
    )
    return diff_rows(old, new, table, "full").select(
        *table.key, "new.*", row_state.alias("row_state")
    )
