"""End-to-end pipeline queries, each run against a dataset directory.

The dataset is read-only. Targets are folders and tables in the shared workspace, seeded from the dataset's tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.dimension.load import read_versions
from fleetloom.plans.dataset import create_environment
from fleetloom.plans.feeds import (
    run_incremental_vehicle_feed,
    run_station_feed,
    run_vehicle_feed,
)
from fleetloom.plans.nightly import NightlyLoad
from fleetloom.sources.arrivals import split_by_arrival
from fleetloom.sources.catalog import crawl
from fleetloom.stations.dataset import (
    LANDING,
    PUBLISHED,
    RUN_TIME,
    create_drop_folder,
    create_landing_folder,
    unique_table_prefix,
)
from fleetloom.storage.snapshot import create_workspace_table
from fleetloom.storage.workspace import new_workspace_path
from fleetloom.vehicles import dataset as vehicles
from fleetloom.vehicles.schema import landing_folder


def station_drop_to_published(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the full station feed: ingest into the existing landing folder, register it, and refresh the mapping."""
    landing = create_landing_folder(spark, LANDING.read(spark, data_dir))
    published = PUBLISHED.as_target(spark, data_dir)
    run_station_feed(
        spark,
        create_drop_folder(spark, data_dir),
        landing.path,
        published,
        run_time,
        unique_table_prefix(),
    )
    return published.read()


def vehicle_landing_to_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full vehicle feed: conform landing, refresh staging, and merge it into the existing dimension."""
    dimension = DIMENSION.as_target(spark, data_dir)
    run_vehicle_feed(
        spark,
        vehicles.get_landing_locations(data_dir),
        create_workspace_table(spark, "vehicle_staging"),
        dimension,
    )
    return dimension.read()


def vehicle_feed_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 2, 1),
    second_run: datetime = datetime(2026, 6, 1),
) -> DataFrame:
    """Build the dimension incrementally from a catalog table with an evolving schema; the last run has no new files."""
    old_schema_batches = split_by_arrival(
        vehicles.EARLY_LANDING.read(spark, data_dir), "ingest_timestamp", [first_run]
    )
    new_schema_batches = split_by_arrival(
        vehicles.LANDING.read(spark, data_dir), "ingest_timestamp", [second_run]
    )
    landing = landing_folder(spark, new_workspace_path(spark, "vehicle_landing"))
    bookmark_path = new_workspace_path(spark, "progress")
    staging = create_workspace_table(spark, "vehicle_staging")
    dimension = create_workspace_table(spark, "vehicle_dimension")
    for batches in (
        [old_schema_batches[0]],
        [old_schema_batches[1], new_schema_batches[0]],
        [new_schema_batches[1]],
        [],
    ):
        for batch_df in batches:
            landing.append(batch_df)
        run_incremental_vehicle_feed(
            spark,
            crawl(spark, landing.path, expected=old_schema_batches[0].schema),
            staging,
            dimension,
            bookmark_path,
        )
    return read_versions(dimension)


def nightly_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all five jobs of both feeds in dependency order and return the run log."""
    environment, layout = create_environment(spark, data_dir)
    return NightlyLoad(spark, environment, run_time, layout).run()
