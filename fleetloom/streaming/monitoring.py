"""Monitoring of the vehicle feed by ingestion time.

There is no watermark, because rows can arrive weeks late and must still be counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit, window

from fleetloom.functions.text import empty_to_null
from fleetloom.operators.sessions import merge_spans, events_to_spans
from fleetloom.storage.refresh import RefreshTarget
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.streaming.runner import StreamConfig, upsert_batches
from fleetloom.vehicles.schema import delivery_date

SESSION_GAP = timedelta(minutes=30)


def maintain_hourly_metrics(
    records: DataFrame, metrics: RefreshTarget, progress: StreamConfig
) -> None:
    """Maintain hourly counts of total, missing-key, missing-date and late rows, and the maximum delay in days.

    The streaming state is one row per hour. Each batch overwrites the table with all of it, so retries are idempotent.
    """
    delay_days = datediff("ingest_timestamp", delivery_date())
    is_missing_key = (
        empty_to_null("companyid").isNull() | empty_to_null("code").isNull()
    )
    hourly_df = (
        records.withColumn("delay", delay_days)
        .groupBy(window("ingest_timestamp", "1 hour").start.alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_missing_key).alias("keyless_rows"),
            count_if(col("delay").isNull()).alias("undated_rows"),
            count_if(col("delay") > 0).alias("late_rows"),
            greatest(F.max("delay"), lit(0)).alias("max_delay_days"),
        )
    )
    progress.run(
        hourly_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, batch_id: metrics.replace(df)
        )
    )


def maintain_sessions(
    records: DataFrame,
    sessions: SnapshotTable,
    progress: StreamConfig,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Sessionize each company's rows, with at most ``gap`` between consecutive rows. A late row can merge sessions."""
    events = (
        records.filter("companyid <> ''")
        .selectExpr("companyid AS company_id", "ingest_timestamp")
        .dropna()
    )
    upsert_batches(
        events,
        sessions,
        progress,
        ["company_id"],
        combine=lambda spans: merge_spans(spans, "company_id", gap),
        prepare=lambda df: events_to_spans(df, "company_id", "ingest_timestamp", gap),
    )
