"""Incremental sessionization that supports out-of-order data.

A span consists of a key, ``first`` and ``last`` timestamps, and a ``row_count``. Events are pre-aggregated to one span
per key and time bucket before any window function runs, so the rows per key are bounded by the time range rather than
the event count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit


def events_to_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and tumbling window of length ``gap``.

    Events in the same window are at most ``gap`` apart, so they always belong to the same session.
    """
    time_bucket = F.window(time_col, f"{gap // timedelta(microseconds=1)} microseconds")
    spans = events.groupBy(key, time_bucket).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("row_count"),
    )
    return spans.drop("window")


def merge_spans(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart. The result can be merged with more spans."""
    window = Window.partitionBy(key).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_starts", col("first") > max_previous_end + lit(gap))
        .withColumn("_session", count_if("_starts").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_session")
    )
