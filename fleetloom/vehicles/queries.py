"""Entry points that run the vehicle jobs and reports against a dataset directory.

The dataset is read-only. Jobs that write output create their own folders and tables in the shared workspace, then read
the target back and return it.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.conform import find_lossy_casts
from fleetloom.sources.arrivals import split_by_arrival
from fleetloom.storage.snapshot import create_workspace_table, write_and_read_back
from fleetloom.storage.workspace import new_workspace_path
from fleetloom.vehicles import deliveries, landing, quality, staging, validation
from fleetloom.vehicles.dataset import (
    EARLY_LANDING,
    LANDING,
    STAGING,
    TEXT_UPLOADS,
    read_all_deliveries,
    get_landing_locations,
)
from fleetloom.vehicles.schema import COLUMN_MAP, STAGING_SCHEMA, landing_folder


def vehicle_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh staging with the latest conformed record per vehicle, across both schema versions."""
    staging_table = create_workspace_table(spark, "vehicle_staging")
    staging.load_staging(spark, get_landing_locations(data_dir), staging_table)
    return staging_table.read_or_empty(STAGING_SCHEMA)


def vehicle_stage_with_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging from deliveries and untyped uploads; columns missing from uploads are filled from deliveries."""
    staging_table = create_workspace_table(spark, "vehicle_staging")
    staging.load_staging(
        spark,
        get_landing_locations(data_dir),
        staging_table,
        uploads=TEXT_UPLOADS.location(data_dir),
    )
    return staging_table.read_or_empty(STAGING_SCHEMA)


def vehicle_stage_incremental(
    spark: SparkSession, data_dir: str, first_run_time: datetime = datetime(2026, 10, 1)
) -> DataFrame:
    """Load staging incrementally in two runs, each reading only new files; a third run is a no-op."""
    source_folder = landing_folder(spark, new_workspace_path(spark, "vehicle_landing"))
    staging_table = create_workspace_table(spark, "vehicle_staging")
    checkpoint_path = new_workspace_path(spark, "progress")
    for batch_df in split_by_arrival(
        LANDING.read(spark, data_dir), "ingest_timestamp", [first_run_time]
    ):
        source_folder.append(batch_df)
        staging.load_new_files(
            spark, [source_folder.path], staging_table, checkpoint_path
        )
    staging.load_new_files(spark, [source_folder.path], staging_table, checkpoint_path)
    return staging_table.read_or_empty(STAGING_SCHEMA)


def vehicle_landing_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a folder that mixes the old and new schema versions into one partitioned table with a unified schema."""
    mixed_schema_path = new_workspace_path(spark, "mixed_landing")
    for table in (EARLY_LANDING, LANDING):
        table.read(spark, data_dir).write.parquet(mixed_schema_path, mode="append")
    migrated_folder = landing.migrate_to_unified_schema(
        spark, mixed_schema_path, new_workspace_path(spark, "vehicle_landing")
    )
    return migrated_folder.read_declared().select(*LANDING.schema.names)


def vehicle_landing_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 8, 1)
) -> DataFrame:
    """Purge superseded records from old deliveries, and return each partition's row counts before and after."""
    folder = landing_folder(spark, new_workspace_path(spark, "vehicle_landing"))
    folder.append(LANDING.read(spark, data_dir))
    return landing.purge_superseded(folder, cutoff)


def vehicle_text_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the untyped uploads to the declared schema; values that can't be parsed become null."""
    conformed_df = staging.conform_records(TEXT_UPLOADS.read(spark, data_dir))
    return conformed_df.selectExpr("record_id", "* EXCEPT (record_id)")


def vehicle_text_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploaded values that lenient casting would lose to a rejects table, for the sender to correct."""
    return write_and_read_back(
        find_lossy_casts(TEXT_UPLOADS.read(spark, data_dir), COLUMN_MAP, "record_id"),
        "rejected_values",
    )


def vehicle_staging_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged vehicles that would corrupt the dimension, and return the validation rules each one fails."""
    quarantine_table = create_workspace_table(spark, "quarantined_vehicles")
    accepted_table = create_workspace_table(spark, "accepted_vehicles")
    validation.validate(
        spark.read.parquet(STAGING.location(data_dir)), quarantine_table, accepted_table
    )
    return quarantine_table.read().selectExpr(
        "vehicle_key", "explode(broken_rules) AS rule_name"
    )


def vehicle_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys shared by multiple vehicles, of which staging keeps only one."""
    return quality.find_key_collisions(LANDING.read(spark, data_dir))


def vehicle_latest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that have conflicting records on their latest delivery day."""
    return quality.find_latest_record_ties(LANDING.read(spark, data_dir))


def vehicle_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table that maps manually entered brand names to their most frequent similar spelling."""
    return write_and_read_back(
        quality.brand_spellings(LANDING.read(spark, data_dir)), "brand_spellings"
    )


def vehicle_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles added, removed and changed between consecutive full deliveries."""
    return deliveries.changes(LANDING.read(spark, data_dir))


def vehicle_delivery_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries where a company's vehicle count falls below half of its recent average."""
    return deliveries.find_volume_drops(LANDING.read(spark, data_dir))


def vehicle_column_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's fill rate per delivery, to detect added, dropped and emptied columns."""
    return deliveries.compute_fill_rate_drift(read_all_deliveries(spark, data_dir))


def vehicle_modified_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries where a vehicle's modification date moves backwards or becomes null."""
    return deliveries.find_modified_date_regressions(LANDING.read(spark, data_dir))


def vehicle_monthly_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance per vehicle and month from the landing odometer readings, which the dimension overwrites."""
    return deliveries.compute_monthly_distance(LANDING.read(spark, data_dir))
