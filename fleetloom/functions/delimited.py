"""Parsing of delimited text lines when the number of fields isn't known in advance."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)


@dataclass(frozen=True)
class Dialect:
    """Separator and quote characters. Quoting follows RFC 4180, except that fields cannot span lines."""

    separator: str = ";"
    quote: str = '"'

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or len(self.quote) != 1
            or self.separator == self.quote
        ):
            raise ValueError(
                "separator and quote must be two different single characters"
            )

    def fields(self, line: Column) -> Column:
        """Split a line into an array of unquoted fields, preserving whitespace and empty fields."""
        separator, quote = (
            f"\\x{{{ord(char):x}}}" for char in (self.separator, self.quote)
        )
        quoted_pattern = f"(?<={quote})(?:[^{quote}]++|{quote}{quote})*+"
        field_pattern = f"({quote}?)({quoted_pattern}|[^{separator}]*+)\\1{separator}"
        raw_fields = regexp_extract_all(
            concat(line, lit(self.separator)), lit(field_pattern), 2
        )
        # A line never contains a newline, so it is a safe temporary delimiter while unescaping doubled quotes.
        unescaped = replace(
            array_join(raw_fields, "\n"), lit(self.quote * 2), lit(self.quote)
        )
        plain_fields = split(line, re.escape(self.separator))
        return when(line.contains(self.quote), split(unescaped, "\n")).otherwise(
            plain_fields
        )
