"""Date and time helpers. Timestamps are ``timestamp_ntz`` values interpreted as UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    dayofmonth,
    expr,
    last_day,
    lit,
    lpad,
    make_date,
    regexp_extract,
    unix_micros,
    when,
)

from fleetloom.functions.text import empty_to_null

EPOCH = datetime(1970, 1, 1)

DATE_PARTS = ("ingest_year", "ingest_month", "ingest_day")

# Date partition segments that upstream senders use in source file paths.
PATH_YEAR_PATTERN = r"year=(\d{4})"
PATH_MONTH_PATTERN = r"month=(\d{1,2})"
PATH_DAY_PATTERN = r"day=(\d{1,2})"

_DATE_PATTERN = r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])-(?!00)[0-3]\d\z"


def to_naive_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(sep=' ')}'")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_literal(EPOCH) + micros * expr("INTERVAL 1 MICROSECOND")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return from_epoch_micros(unix_micros(timestamp))


def extract_path_date_parts(path: Column | str) -> dict[str, Column]:
    """Extract the year, month and day from a path as zero-padded strings, without validating them.

    A missing year is null; a missing month or day is ``00``.
    """
    year = empty_to_null(regexp_extract(path, PATH_YEAR_PATTERN, 1))
    month, day = (
        lpad(regexp_extract(path, pattern, 1), 2, "0")
        for pattern in (PATH_MONTH_PATTERN, PATH_DAY_PATTERN)
    )
    return dict(zip(DATE_PARTS, (year, month, day)))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, or null if the date is invalid or outside years 1 to 9999."""
    month_start = make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )


def date_from_string_parts(year: Column, month: Column, day: Column) -> Column:
    """Like :func:`date_from_parts`, but for strings in exactly ``yyyy``, ``MM`` and ``dd`` format."""
    date_str = concat(year, lit("-"), month, lit("-"), day)
    return when(date_str.rlike(_DATE_PATTERN), date_str).try_cast("date")
