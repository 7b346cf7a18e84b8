"""Deduplication and uniqueness checks by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, when

from fleetloom.functions.text import quote_name


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def keep_latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest values in the ``order`` columns.

    Null keys compare equal and nulls sort lowest. Spark optimizes this pattern by keeping one row per key in each task
    before the shuffle, so hot keys don't cause skew. End ``order`` with tie-breaker columns if the result must be
    deterministic across reruns.
    """
    latest_first = Window.partitionBy(*map(quote_name, keys)).orderBy(
        *(desc(quote_name(name)) for name in order)
    )
    return (
        rows.withColumn("_place", row_number().over(latest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count, raising :class:`DuplicateKeyError` if ``keys`` are not unique. Nulls compare equal."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    row_count, duplicate_key = key_counts.agg(
        F.sum("_rows"), F.min(when(col("_rows") > 1, struct(*keys)))
    ).first()
    if duplicate_key is not None:
        raise DuplicateKeyError(f"several rows have the key {duplicate_key.asDict()}")
    return row_count or 0
