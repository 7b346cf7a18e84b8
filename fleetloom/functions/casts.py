"""Lenient casts: unparseable values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rpad,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fleetloom.functions.dates import from_epoch_micros, to_utc_ntz

# The start of years 1 and 10000, in epoch milliseconds.
MIN_MILLIS = -62_135_596_800_000
END_MILLIS = 253_402_300_800_000

# Accepted input formats. Each allows leading and trailing ASCII whitespace.
INTEGER_PATTERN = r"\A\s*([+-]?\d+)(?:\.(\d*))?\s*\z"
NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}(?:-\d\d?){0,2}(?=\s*\z)|\d{4}-\d\d?-\d\d?[T ]\d\d?(?::\d\d?(?::\d\d?(?:\.\d+)?)?)?)"
    r"(?: ?(?:Z|([+-](?:0\d|1[0-8])(?::?[0-5]\d)?)))?\s*\z"
)


def to_integer(
    value: Column, source_type: DataType, target_type: str = "int"
) -> Column:
    """Cast to an integer, truncating toward zero: ``' 12.7 '`` is 12; ``'12,5'``, ``'1E5'`` and overflows are null."""
    if isinstance(source_type, StringType):
        value = _extract_castable(value, INTEGER_PATTERN)
    return value.try_cast(target_type)


def loses_fraction(text: Column) -> Column:
    """Return whether :func:`to_integer` would truncate a non-zero fractional part."""
    return text.contains(".") & regexp_extract(text, INTEGER_PATTERN, 2).rlike("[1-9]")


def from_epoch_millis(value: Column, source_type: DataType) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if it falls outside years 1 to 9999."""
    if isinstance(source_type, StringType):
        value = _extract_castable(value, NUMBER_PATTERN).try_cast("double")
    millis = value.try_cast(
        "bigint" if isinstance(source_type, IntegralType) else "decimal(18,3)"
    )
    return when(
        (value >= MIN_MILLIS) & (value < END_MILLIS),
        from_epoch_micros((millis * 1000).cast("bigint")),
    )


def to_timestamp(value: Column, source_type: DataType) -> Column:
    """Cast to a UTC timestamp. Strings must be year-first and are treated as UTC unless they include an offset."""
    if isinstance(source_type, StringType):
        return _parse_timestamp(value)
    if isinstance(source_type, TimestampType):
        return to_utc_ntz(value)
    return value.try_cast("timestamp_ntz")


def to_text(value: Column, source_type: DataType) -> Column:
    """Cast to a string. Timestamps always get six fractional digits."""
    text = value.cast("string")
    if isinstance(source_type, TimestampNTZType):
        # Avoid date_format(): it converts via the session time zone and shifts times that fall in a DST gap.
        return when(text.contains("."), rpad(text, 26, "0")).otherwise(
            concat(text, lit(".000000"))
        )
    return text


def _extract_castable(text: Column, pattern: str) -> Column:
    """Extract the substring to cast, or null if ``pattern`` doesn't match. Avoids a costly exception per bad cast."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _parse_timestamp(text: Column) -> Column:
    local_ts = _extract_castable(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")
    # '+02', '+0200' and '+02:00' all parse to 200; 'Z' or a missing offset parses to 0.
    offset = rpad(
        replace(regexp_extract(text, TIMESTAMP_PATTERN, 2), lit(":")), 5, "0"
    ).cast("int")
    offset_minutes = (offset / 100).cast("int") * 60 + offset % 100
    utc_ts = local_ts - offset_minutes * expr("INTERVAL 1 MINUTE")
    return when(year(utc_ts).between(1, 9999), utc_ts)
