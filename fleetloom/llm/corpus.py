"""Document schema, word definition and helpers shared by all corpus operators.

A document is a row with a long ``doc_id`` and a string ``text``. Operators that return documents pass all other columns
through, whatever their names, except that a result column overwrites an input column of the same name.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

from fleetloom.functions.text import quote_name
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest

WHITESPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITESPACE}]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, for operators that need it to be unique.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content_col`` is kept, with nulls
    ranked lowest. Full rows are shuffled only if an initial pass over the keys finds a duplicate.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return df
    packed_df = df.select(key, content_col, _row_struct(df)).withColumn(
        "printed", col("row").cast("string")
    )
    return keep_latest(packed_df, [key], [content_col, "printed"]).select("row.*")


def with_results(docs: DataFrame, results: Column, *result_cols: str) -> DataFrame:
    """Add fields of the ``results`` struct as columns, evaluating the struct once per row."""
    return _unpack_row_struct(
        docs.select(_row_struct(docs), results.alias("results")),
        docs.columns,
        result_cols,
    )


def with_joined_results(
    docs: DataFrame,
    lookup_df: DataFrame,
    results: Column,
    *result_cols: str,
    also_by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`with_results`, for a struct computed from ``text`` and the columns of the left-joined ``lookup_df``.

    The join keys are ``doc_id`` and any that ``also_by`` derives from a document. ``lookup_df`` must be unique on them.
    """
    join_keys = {"doc_id": col("doc_id"), **(also_by or {})}
    joined_df = join_null_safe(
        docs.select(*alias_columns(join_keys), "text", _row_struct(docs.drop("text"))),
        lookup_df,
        list(join_keys),
        "left",
    )
    packed_df = joined_df.select(
        col("row").withField("text", col("text")).alias("row"), results.alias("results")
    )
    return _unpack_row_struct(packed_df, docs.columns, result_cols)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or edits ``text``, keeping the input columns even on name collisions."""
    transformed_df = transform(
        docs.select("doc_id", "text", _row_struct(docs.drop("text")).alias("others"))
    )
    return _unpack_row_struct(
        transformed_df.select(
            col("others").withField("text", col("text")).alias("row")
        ),
        docs.columns,
        (),
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(array(value), lambda x: body(x))[0]


def _row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct, so their names can't collide with an operator's intermediate columns."""
    return struct(*map(quote_name, df.columns)).alias("row")


def _unpack_row_struct(
    packed_df: DataFrame, input_cols: list[str], result_cols: tuple[str, ...]
) -> DataFrame:
    passthrough_cols = {
        name.lower() if name.lower() in result_cols else name: col("row")[name]
        for name in input_cols
    }
    return packed_df.select(
        alias_columns(
            passthrough_cols | {name: col("results")[name] for name in result_cols}
        )
    )
