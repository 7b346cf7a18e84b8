"""String cleaning and normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_like,
    regexp_replace,
    trim,
    upper,
    when,
)


def quote_name(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null, empty or only spaces. The result is never null."""
    return coalesce(trim(text) == "", lit(True))


def tidy_code(text: Column | str) -> Column:
    """Trim and uppercase a manually entered code, returning null if the result is empty."""
    return empty_to_null(upper(trim(text)))


def serial_number(text: Column | str) -> Column:
    """Normalise a chassis number or plate to uppercase ASCII letters and digits.

    Values without a digit, such as ``UNKNOWN`` or ``TBD``, are treated as placeholders and become null.
    """
    return when(
        regexp_like(text, lit("[0-9]")), upper(regexp_replace(text, "[^A-Za-z0-9]", ""))
    )


def composite_key(*parts: Column | str, separator: str = "-") -> Column:
    """Concatenate the non-null parts, including empty strings, into a key. Return null if the result is empty.

    Keys can collide: ``('7', '2-9')`` and ``('7-2', '9')`` produce the same key.
    """
    return empty_to_null(concat_ws(separator, *parts))
