"""Timestamp, date and season label helpers, all independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    format_string,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    unix_micros,
    when,
    year,
)

# A game's date is its calendar date in the league's time zone.
LEAGUE_ZONE = "America/New_York"

# The season label rolls over in July for games, and in October for rosters and standings.
GAME_SEASON_START_MONTH = 7
ROSTER_SEASON_START_MONTH = 10

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400

_ISO_MINUTE = r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(?::?\d\d)?)"


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    return expr(rf"""try_cast(CASE
            WHEN {column} RLIKE r'{_ISO_MINUTE}{_ISO_SECONDS}{_ISO_ZONE}\z' THEN {column}
            WHEN {column} RLIKE r'{_ISO_MINUTE}{_ISO_SECONDS}\z' THEN {column} || 'Z'
            WHEN {column} RLIKE r'{_ISO_MINUTE}\z' THEN {column} || ':00Z'
            WHEN {column} RLIKE r'{_ISO_MINUTE}{_ISO_ZONE}\z'
                THEN regexp_replace({column}, r'{_ISO_MINUTE}', '$1:00')
        END AS timestamp)""")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return date_from_unix_date(time_bucket(timestamp, _SECONDS_PER_DAY).cast("int"))


def local_date(timestamp: Column | str, time_zone: str = LEAGUE_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``time_zone``, accounting for daylight saving."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def date_parts(date: Column) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` columns used to partition archives."""
    return {"year": year(date), "month": month(date), "day": F.day(date)}


def end_of_day(day: dt.date) -> Column:
    """Return the exclusive end of a UTC day, as a literal to allow predicate pushdown."""
    return lit(f"{day + dt.timedelta(days=1)}T00:00:00Z").cast("timestamp")


def season_label(date: Column | str, start_month: int) -> Column:
    """Return the ``YYYY-YY`` season of a date, for seasons that begin in ``start_month``."""
    start_year = year(date) - (month(date) < start_month).cast("int")
    label = format_string("%04d-%02d", start_year, pmod(start_year + 1, 100))
    return when(start_year.isNotNull(), label)


def season_label_for_date(day: dt.date, start_month: int) -> str:
    """Return the :func:`season_label` for a Python date, such as a job's run date."""
    start_year = day.year - (day.month < start_month)
    return f"{start_year:04d}-{(start_year + 1) % 100:02d}"
