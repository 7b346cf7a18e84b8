"""Parse delimited files stored one per row, with the full contents in ``file_text``.

Each file is parsed with its own header, which Spark's CSV reader can't do: it applies one header to all files and
silently misaligns the columns of the others. A leading byte order mark and empty or space-only lines are skipped, lines
end with LF or CRLF, and the first remaining line is the case-insensitive header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from fleetloom.functions.delimited import Dialect
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import empty_to_null

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_LEADING_BLANKS_PATTERN = rf"\A{BYTE_ORDER_MARK}?(?: |\r?\n)*+"


def parse_header_names(header: Column, dialect: Dialect = Dialect()) -> Column:
    """Parse a header line into unquoted, lowercase column names."""
    return dialect.fields(lower(header))


def split_lines(files_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return one row per non-blank line, with ``line_number``, ``is_header``, ``raw_line`` and ``fields``.

    Each row also carries the file-level columns, ``header`` and ``column_names``. Line numbers are 1-based positions in
    the original file, so skipped lines are counted.
    """
    index = col("_index")
    return (
        _with_lines(files_df, dialect)
        .select("*", posexplode("_lines").alias("_index", "raw_line"))
        .filter(_is_non_blank(col("raw_line")))
        .withColumns(
            {
                "line_number": index.cast("bigint") + 1,
                "is_header": index == col("_header_index"),
            }
        )
        .withColumn("fields", evaluate_once(dialect.fields(col("raw_line"))))
        .drop("file_text", "_lines", "_index", "_header_index")
    )


def split_records(files_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return the rows of :func:`split_lines` after the header. A repeated header is treated as a record."""
    return split_lines(files_df, dialect).filter(~col("is_header")).drop("is_header")


def with_records(files_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Add each file's ``header``, ``column_names`` and ``records``, an array holding the fields of each record.

    This allows per-file metrics without a shuffle. A file with no non-blank lines has a null header.
    """
    lines = F.filter(
        "_lines",
        lambda line, index: (index > col("_header_index")) & _is_non_blank(line),
    )
    parsed_df = _with_lines(files_df, dialect).withColumn(
        "records", transform(lines, lambda line: dialect.fields(line))
    )
    return parsed_df.drop("_lines", "_header_index")


def get_field_value(
    column_name: Column | str, fields: Column | str = "fields"
) -> Column:
    """Return a record's value for the named column, or null if it is empty or missing from the record or header."""
    return empty_to_null(
        get(fields, (array_position("column_names", column_name) - 1).cast("int"))
    )


def _is_non_blank(line: Column) -> Column:
    return trim(line) != ""


def _with_lines(files_df: DataFrame, dialect: Dialect) -> DataFrame:
    text = col("file_text")
    text_without_bom = when(
        text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    lines = split(replace(text_without_bom, lit("\r\n"), lit("\n")), "\n")
    leading_blank_count = regexp_count(
        regexp_extract(text, _LEADING_BLANKS_PATTERN, 0), lit("\n")
    )
    header_line = get("_lines", "_header_index")
    return (
        files_df.withColumn("_header_index", evaluate_once(leading_blank_count))
        .withColumn("_lines", evaluate_once(lines))
        .withColumn("header", when(_is_non_blank(header_line), header_line))
        .withColumn(
            "column_names", evaluate_once(parse_header_names(col("header"), dialect))
        )
    )
