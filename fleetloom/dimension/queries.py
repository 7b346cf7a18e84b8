"""Dimension jobs and reports that run against a dataset directory.

The dataset is read-only. Jobs that modify the dimension work on their own table in the shared workspace, initialized
from the dataset's dimension, and return that table's contents.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetloom.dimension import load, reports, upkeep
from fleetloom.dimension.catch_up import catch_up
from fleetloom.dimension.dataset import DIMENSION
from fleetloom.dimension.schema import KEY_MAP_SCHEMA, VEHICLES
from fleetloom.operators import scd, timeline
from fleetloom.operators.joins import join_null_safe
from fleetloom.storage.snapshot import create_workspace_table, write_and_read_back
from fleetloom.vehicles.dataset import LANDING, STAGING

PLATE_AND_LEASE = ("registration_number", "leasing_company", "leasing_contract_ref")


def vehicle_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the dimension: close changed versions, overwrite unchanged ones, insert new ones."""
    dimension = DIMENSION.as_target(spark, data_dir)
    load.merge_staging(STAGING.as_target(spark, data_dir), dimension)
    return dimension.read()


def dimension_merge_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged vehicles that pass validation. Quarantine the rest and leave their dimension rows unchanged."""
    dimension = DIMENSION.as_target(spark, data_dir)
    load.merge_valid_rows(
        STAGING.as_target(spark, data_dir),
        dimension,
        create_workspace_table(spark, "quarantined_vehicles"),
    )
    return dimension.read()


def dimension_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each staged vehicle, so a bad load can be caught before it is applied."""
    return scd.preview_merge(
        DIMENSION.read(spark, data_dir), STAGING.read(spark, data_dir), VEHICLES
    )


def dimension_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change feed of the rows that the merge closes, overwrites or inserts, for downstream replicas."""
    return write_and_read_back(
        scd.build_change_feed(
            DIMENSION.read(spark, data_dir), STAGING.read(spark, data_dir), VEHICLES
        ),
        "changes",
    )


def dimension_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a downstream replica of the dimension from the change feed, without a full reload."""
    replica = DIMENSION.as_target(spark, data_dir)
    changes_df = dimension_change_feed(spark, data_dir)
    apply_changes = partial(scd.apply_change_feed, changes=changes_df, spec=VEHICLES)
    replica.update(
        changes_df, VEHICLES.version, apply_changes, apart=scd.is_live(VEHICLES.key)
    )
    return replica.read()


def dimension_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of the attribute values that the merge overwrites in place, which would otherwise be lost."""
    overwritten_df = scd.overwritten_values(
        DIMENSION.read(spark, data_dir), STAGING.read(spark, data_dir), VEHICLES
    )
    return write_and_read_back(overwritten_df, "overwritten_values")


def dimension_merge_tracked_attributes(
    spark: SparkSession,
    data_dir: str,
    tracked: Sequence[str] = PLATE_AND_LEASE,
    load_time: datetime = datetime(2026, 11, 8),
) -> DataFrame:
    """Merge staging, keeping history only for the ``tracked`` business columns."""
    dimension = DIMENSION.as_target(spark, data_dir)
    load.merge_tracked(STAGING.read(spark, data_dir), dimension, tracked, load_time)
    return dimension.read()


def dimension_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the current rows of vehicles missing from staging, which the regular merge leaves open indefinitely."""
    dimension = DIMENSION.as_target(spark, data_dir)
    prev_current_df = (
        dimension.read()
        .filter(scd.is_live(VEHICLES.key))
        .select(*VEHICLES.version, lit(True).alias("retired"))
    )
    upkeep.retire_missing(STAGING.read(spark, data_dir), dimension)
    joined_df = join_null_safe(
        dimension.read(), prev_current_df, VEHICLES.version, "left"
    )
    return joined_df.withColumn(
        "retired", col("retired").isNotNull() & ~col("is_current")
    )


def dimension_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimension from scratch by replaying all landed deliveries in date order."""
    dimension = create_workspace_table(spark, "vehicle_dimension")
    load.rebuild(LANDING.read(spark, data_dir), dimension)
    return load.read_versions(dimension)


def dimension_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending deliveries and backfill late-arriving rows, so no versions are lost when loads are paused."""
    dimension = DIMENSION.as_target(spark, data_dir)
    catch_up(LANDING.read(spark, data_dir), dimension)
    return dimension.read()


def dimension_late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history with versions that landed but were never merged."""
    dimension = DIMENSION.as_target(spark, data_dir)
    upkeep.insert_late_versions(LANDING.read(spark, data_dir), dimension)
    return dimension.read()


def dimension_timeline_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each vehicle's history so it has no gaps or overlaps and exactly one current row."""
    dimension = DIMENSION.as_target(spark, data_dir)
    upkeep.repair_timelines(dimension)
    return dimension.read()


def dimension_collapse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive versions that differ only in modification date and odometer reading."""
    dimension = DIMENSION.as_target(spark, data_dir)
    upkeep.collapse_versions(dimension)
    return dimension.read()


def dimension_rollback(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 9, 1)
) -> DataFrame:
    """Roll back the versions loaded at or after ``cutoff`` and reopen the rows they closed."""
    dimension = DIMENSION.as_target(spark, data_dir)
    upkeep.roll_back(dimension, cutoff)
    return dimension.read()


def dimension_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys for fact tables, first to the dimension's versions and then to newly staged ones."""
    key_map = create_workspace_table(spark, "version_ids")
    load.extend_key_map(DIMENSION.read(spark, data_dir), key_map)
    prev_max_id = load.extend_key_map(STAGING.read(spark, data_dir), key_map)
    return key_map.read_or_empty(KEY_MAP_SCHEMA).withColumn(
        "is_new", col("version_id") > prev_max_id
    )


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with missing or multiple current rows, invalid intervals, gaps or overlaps."""
    return timeline.audit_history(DIMENSION.read(spark, data_dir), VEHICLES)


def dimension_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attribute-level changes between consecutive versions of each vehicle."""
    return timeline.diff_versions(DIMENSION.read(spark, data_dir), VEHICLES)


def dimension_landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dimension's current rows with each vehicle's latest landed record."""
    return reports.reconcile(
        LANDING.read(spark, data_dir), DIMENSION.read(spark, data_dir)
    )


def dimension_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exactly one current row per vehicle, so reports can join to it without fan-out."""
    return write_and_read_back(
        reports.current_snapshot(DIMENSION.read(spark, data_dir)), "current_vehicles"
    )


def dimension_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each landed record to the dimension version valid at its ingest timestamp."""
    return reports.as_of_lookup(
        LANDING.read(spark, data_dir), DIMENSION.read(spark, data_dir)
    )


def fleet_month_end_mix(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 3, 1),
    last_month: date = date(2026, 10, 1),
) -> DataFrame:
    """Summarize the fleet by power supply as of each month end."""
    return reports.month_end_mix(
        DIMENSION.read(spark, data_dir), first_month, last_month
    )


def fleet_electrification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's plug-in vehicle share and charging needs, with subtotals and a grand total."""
    return reports.electrification_summary(DIMENSION.read(spark, data_dir))


def vehicle_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles transferred between companies, which appear in the dimension under unrelated keys."""
    return reports.find_transfers(DIMENSION.read(spark, data_dir))


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the keys that refer to the same physical vehicle."""
    return reports.find_identity_groups(DIMENSION.read(spark, data_dir))
