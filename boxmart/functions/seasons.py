"""Season labels such as '2025-26', and date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

SEASON_START_MONTH = 10

_MICROS_PER_HOUR = 3_600_000_000


def season_label(start_year: Column) -> Column:
    """Format a start year as a 'YYYY-YY' season label, e.g. 2099 -> '2099-00'."""
    end_year_suffix = ((start_year + 1) % 100).cast("string")
    return concat(start_year.cast("string"), lit("-"), lpad(end_year_suffix, 2, "0"))


def season_id_year(season_id: Column) -> Column:
    """Extract the year from a season ID (a type digit followed by a four-digit year), or null if malformed."""
    return when(season_id.rlike(r"^\d{5}\z"), season_id.substr(2, 4).try_cast("int"))


def season_of(day: Column | str) -> Column:
    """Return the season label for a date column."""
    return season_label(year(day) - (month(day) < SEASON_START_MONTH).cast("int"))


def season_for_date(day: date) -> str:
    """Return the season label for a job's run date."""
    start_year = day.year - (day.month < SEASON_START_MONTH)
    return f"{start_year}-{(start_year + 1) % 100:02d}"


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def end_of_day(day: date) -> datetime:
    """Return the last timestamp of the given day in UTC."""
    return datetime.combine(day, time.max, UTC)


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def yesterday() -> date:
    """Return the previous UTC date, the most recent one whose games have finished."""
    return today() - timedelta(days=1)
