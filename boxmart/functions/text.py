"""String cleaning and type casting for raw source values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, when

from boxmart.functions.columns import pipe_column

# The characters with the Unicode White_Space property. Spark's trim() removes U+0020 only.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"

_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def cleaned(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return _null_if_empty(strip_whitespace(text))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the string contains a non-whitespace character; false for null."""
    return coalesce(strip_whitespace(text) != "", lit(False))


def strict_cast(text: Column, sql_type: str) -> Column:
    """Trim a string and cast it to ``sql_type``, returning null if it is blank or invalid for that type.

    Stricter than Spark's cast: 'NaN' and '1d' are invalid numbers, and '2026' is an invalid date. '12.0' is a
    valid integer, but '12.5' is not.
    """
    if sql_type in ("int", "bigint"):
        fallback = pipe_column(strip_whitespace(text), _parse_integer).try_cast(
            sql_type
        )
        # Spark's cast also ignores control characters, so only use it if the value round-trips to the same string.
        direct_cast = text.try_cast(sql_type)
        return when(direct_cast.cast("string") == text, direct_cast).otherwise(fallback)
    return pipe_column(
        strip_whitespace(text),
        {"string": _null_if_empty, "double": _parse_finite_number, "date": _parse_date}[
            sql_type
        ],
    )


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def _parse_integer(text: Column) -> Column:
    number = text.try_cast("decimal(38, 18)")
    return when(text.rlike(_NUMBER_PATTERN) & (number % 1 == 0), number)


def _parse_finite_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def _parse_date(text: Column) -> Column:
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
