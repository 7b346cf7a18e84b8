"""Schema migration and retention for the vehicle landing folder."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, lit

from fleetloom.functions.dates import DATE_PARTS
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.skew import join_salted
from fleetloom.sources.parquet import read_merged
from fleetloom.storage.partitioned import PartitionedFolder
from fleetloom.storage.workspace import materialize
from fleetloom.vehicles.schema import RECENCY_COLUMNS, delivery_date, vehicle_key

log = logging.getLogger(__name__)


def migrate_to_unified_schema(
    spark: SparkSession, source_path: str, target_path: str
) -> PartitionedFolder:
    """Copy files with differing schemas into a partitioned folder in which every file has the merged schema.

    The migration is idempotent and leaves the source unchanged. Conflicting column types raise ``SchemaConflictError``.
    """
    merged_df = read_merged(spark, source_path)
    target_folder = PartitionedFolder(spark, target_path, merged_df.schema, DATE_PARTS)
    target_folder.append_once(merged_df, "migration")
    return target_folder


def purge_superseded(folder: PartitionedFolder, cutoff: date) -> DataFrame:
    """Delete superseded records from deliveries before ``cutoff``.

    Each vehicle's latest record is retained, so the staging load is unaffected. Only partitions that lose rows are
    rewritten. Returns ``rows_before``, ``rows_purged`` and ``rows_after`` for every partition.
    """
    folder.recover()
    records_df = folder.read_declared()
    counts_before_df = materialize(
        _count_rows_per_partition(records_df, "rows_before"), "partition_sizes"
    )
    is_expired = delivery_date() < lit(cutoff.isoformat()).cast("date")

    latest_df = keep_latest(
        records_df.select(vehicle_key().alias("vehicle_key"), *RECENCY_COLUMNS),
        ["vehicle_key"],
        RECENCY_COLUMNS,
    )
    latest_ids_df = materialize(
        latest_df.filter(is_expired).select("record_id"), "latest_ids"
    )
    expired_df = folder.read(folder.partitions_of(counts_before_df.filter(is_expired)))
    retained_df = materialize(
        join_salted(expired_df, latest_ids_df, ["record_id"], "left_semi"), "spared"
    )

    expired_counts_df = counts_before_df.filter(is_expired).join(
        _count_rows_per_partition(retained_df, "rows_spared"), list(DATE_PARTS), "left"
    )
    affected_partitions_df = expired_counts_df.filter(
        "coalesce(rows_spared, 0) < rows_before"
    )
    if partitions := folder.partitions_of(affected_partitions_df):
        # Safe to broadcast: there is at most one row per calendar day.
        replacement_df = retained_df.join(
            broadcast(affected_partitions_df), list(DATE_PARTS), "left_semi"
        )
        folder.replace_partitions(None, partitions, replacement_df)
    log.info("purged records from %d partitions of %s", len(partitions), folder.path)

    counts_after_df = _count_rows_per_partition(folder.read_declared(), "rows_after")
    counts_df = join_null_safe(
        counts_before_df, counts_after_df, DATE_PARTS, "left"
    ).fillna({"rows_after": 0})
    return counts_df.selectExpr(
        *DATE_PARTS,
        "rows_before",
        "rows_before - rows_after AS rows_purged",
        "rows_after",
    )


def _count_rows_per_partition(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*DATE_PARTS).agg(count("*").alias(count_column))
