"""Accept or reject each response as a whole, and extract typed records from the accepted ones.

Validation is row-level, so it needs no shuffle and runs unchanged on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    isnull,
    size,
    sort_array,
    transform,
    when,
)

from boxmart.functions.columns import record, pipe_column
from boxmart.functions.games import in_scope
from boxmart.functions.text import is_not_blank, strict_cast
from boxmart.ingest.feeds import GAME_LISTS, Feed
from boxmart.ingest.layouts import is_nested, get_layout
from boxmart.operators.ranks import latest_per_key
from boxmart.sources.folder import TableSource, repartition_scan
from boxmart.sources.scratch import materialise

ACCEPTED_FILTER = "status = 'accepted'"
# Deduplication order: for each key, the record with the greatest values in these columns is kept.
RECENCY_COLUMNS = ("ingested_at", "fetch_id")


def read_landed(landing: TableSource, feed: Feed) -> DataFrame:
    """Read a feed's landed responses, partitioned so that parsing uses all cores."""
    return repartition_scan(landing.read(feed.landing))


def _entry(raw_values: Column, position: Column, feed: Feed) -> Column:
    """Build an entry with a record's typed ``row`` and its first invalid field (``misfit``).

    Entries sort by key, then by position.
    """
    column_types = feed.target.types
    raw_by_column = {
        column: raw_values[index] for index, column in enumerate(feed.fields.values())
    }

    def is_invalid(row: Column, column: str) -> Column:
        is_null = isnull(row[column])
        return (
            is_null
            if column in feed.target.never_null
            else is_null & is_not_blank(raw_by_column[column])
        )

    def validate_row(row: Column) -> Column:
        key = {column: row[column] for column in feed.record_key}
        invalid_field = coalesce(
            *(
                when(is_invalid(row, column), field)
                for field, column in feed.fields.items()
            )
        )
        # Put the key columns first as top-level fields, because sorting by nested structs is slow.
        return record(
            **key, place=position, key=record(**key), row=row, misfit=invalid_field
        )

    def cast_value(text: Column, sql_type: str) -> Column:
        return (
            when(~is_nested(text), strict_cast(text, sql_type))
            if sql_type == "string"
            else strict_cast(text, sql_type)
        )

    return pipe_column(
        record(
            **{
                column: cast_value(text, column_types[column])
                for column, text in raw_by_column.items()
            }
        ),
        validate_row,
    )


def _deduplicate_by_key(sorted_entries: Column) -> Column:
    return F.filter(
        sorted_entries,
        lambda entry, index: ~entry.key.eqNullSafe(get(sorted_entries, index + 1).key),
    )


def _format_field_names(fields: Column) -> Column:
    names = array_join(sort_array(array_distinct(fields)), ",")
    return when(names != "", names)


@cache
def _inspect_body(feed: Feed) -> Column:
    """Parse the ``body`` column into its records and validation details, or null if it is unreadable."""

    def validate_records(decoded: Column) -> Column:
        def build_result(in_scope_entries: Column, deduplicated: Column) -> Column:
            return record(
                missing=_format_field_names(decoded.missing),
                misfits=_format_field_names(deduplicated.misfit),
                out_of_scope=size(decoded.texts) - size(in_scope_entries),
                records=deduplicated.row,
            )

        entries = transform(
            decoded.texts,
            lambda raw_values, position: _entry(raw_values, position, feed),
        )
        if feed is GAME_LISTS:
            entries = F.filter(entries, lambda entry: in_scope(entry.key.game_id))
        result = pipe_column(
            sort_array(entries),
            lambda sorted_entries: pipe_column(
                _deduplicate_by_key(sorted_entries),
                lambda deduplicated: build_result(sorted_entries, deduplicated),
            ),
        )
        return when(decoded.isNotNull(), result)

    return pipe_column(get_layout(feed).decode(col("body")), validate_records)


def classify_responses(landed_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``status``, validation details and the parsed ``records`` to each landed row.

    Game lists are filtered to in-scope records, and all feeds are deduplicated by key within a response, keeping
    the last occurrence. Dropped records cannot cause a response to be rejected.
    """
    status = expr("""CASE WHEN records IS NULL THEN 'unreadable'
                WHEN missing IS NOT NULL THEN 'missing_fields'
                WHEN misfits IS NOT NULL THEN 'bad_values'
                ELSE 'accepted' END""")
    # The generator blocks predicate pushdown, which would otherwise make filters reparse each body.
    return landed_df.select("*", inline(array(_inspect_body(feed)))).withColumn(
        "status", status
    )


@dataclass(frozen=True)
class Responses:
    """One feed's responses with their validation status. Responses that landed twice are not deduplicated."""

    feed: Feed
    rows: DataFrame

    @classmethod
    def of(cls, landed_df: DataFrame, feed: Feed) -> Responses:
        """Validate landed rows, keeping the records of accepted responses and the body of rejected ones."""
        is_accepted = expr(ACCEPTED_FILTER)
        payload_columns = {
            "records": when(is_accepted, col("records")),
            "body": when(~is_accepted, col("body")),
        }
        return cls(
            feed, classify_responses(landed_df, feed).withColumns(payload_columns)
        )

    def saved(self) -> Responses:
        """Materialise the responses so that they are parsed only once for multiple consumers."""
        return Responses(
            self.feed, materialise(self.rows, f"{self.feed.name}-responses")
        )

    def records(self) -> DataFrame:
        """Explode accepted responses into one row per record, with fetch_id and fetched_at as the first columns."""
        mapped_columns = self.feed.fields.values()
        columns = [
            column for column in self.feed.target.columns if column != "ingested_at"
        ]
        return self.rows.withColumn("kept", explode("records")).selectExpr(
            "fetch_id",
            "fetched_at",
            *(
                f"kept.{column}" if column in mapped_columns else column
                for column in columns
            ),
        )

    def keys(self) -> DataFrame:
        """Return the distinct staging keys of the records."""
        return self.records().select(*self.feed.target.key).distinct()

    def newest_records(self) -> DataFrame:
        """Return the most recently fetched record per staging key, as a staging row with its ``fetch_id``."""
        return latest_per_key(
            self.records().withColumnRenamed("fetched_at", "ingested_at"),
            self.feed.target.key,
            RECENCY_COLUMNS,
        )

    def verdicts(self) -> DataFrame:
        """Return each response's validation status, with the reason and body if it was rejected."""
        return self.rows.selectExpr(
            f"'{self.feed.name}' AS source",
            "fetch_id",
            "fetched_at",
            f"to_json(struct({', '.join(self.feed.request)})) AS request",
            "status",
            "missing",
            "bigint(array_size(records)) AS kept_rows",
            """CASE status WHEN 'unreadable' THEN 'not a JSON document of the expected shape'
                           WHEN 'missing_fields' THEN concat('lacks ', missing)
                           WHEN 'bad_values' THEN concat('null or ill-typed value in ', misfits)
               END AS reason""",
            "body",
        )
