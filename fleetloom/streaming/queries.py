"""Entry points that run each streaming job by replaying a dataset table as several micro-batches.

The dataset is never modified. Each job writes to the shared workspace, and its target table is returned once the
stream has finished.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.functions.dates import DATE_PARTS
from fleetloom.sales.dataset import SALES
from fleetloom.sources.dataset import DatasetTable
from fleetloom.stations.dataset import DROP_FILES
from fleetloom.stations.dataset import LANDING as STATION_LANDING
from fleetloom.storage.snapshot import create_workspace_table
from fleetloom.storage.workspace import new_workspace_path
from fleetloom.streaming import monitoring, sales, stations, vehicles
from fleetloom.streaming.runner import StreamConfig, replay
from fleetloom.vehicles.dataset import LANDING
from fleetloom.vehicles.schema import VEHICLE_KEY, RECENCY_COLUMNS


def stream_station_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the station mapping as drop files arrive, without the ingest, crawl and full refresh steps."""
    mapping = create_workspace_table(spark, "station_mapping")
    stations.maintain_mapping(
        _replay_table(spark, data_dir, DROP_FILES), mapping, _new_stream_config(spark)
    )
    return mapping.read()


def stream_vehicle_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest conformed record per vehicle using upserts instead of full refreshes."""
    staging = create_workspace_table(spark, "vehicle_staging")
    vehicles.maintain_staging(
        _replay_table(spark, data_dir, LANDING), staging, _new_stream_config(spark)
    )
    return staging.read().drop(*RECENCY_COLUMNS)


def stream_vehicle_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full deliveries into one event per new vehicle version."""
    records = _replay_table(
        spark,
        data_dir,
        LANDING,
        [*VEHICLE_KEY.parts, "lastmodifieddate", "record_id", "ingest_timestamp"],
    )
    events = create_workspace_table(spark, "version_events")
    vehicles.emit_new_versions(records, events, _new_stream_config(spark))
    return events.read()


def stream_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension from the stream, with a consistent history per vehicle regardless of arrival order."""
    dimension = create_workspace_table(spark, "vehicle_dimension")
    vehicles.maintain_history(
        _replay_table(spark, data_dir, LANDING), dimension, _new_stream_config(spark)
    )
    return dimension.read().drop("record_id")


def stream_unloaded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the incoming records whose version is missing from the stored dimension."""
    records = _replay_table(
        spark, data_dir, LANDING, [*VEHICLE_KEY.parts, "lastmodifieddate", "record_id"]
    )
    unloaded = create_workspace_table(spark, "unloaded_versions")
    vehicles.pass_on_unloaded(
        records, DIMENSION.read(spark, data_dir), unloaded, _new_stream_config(spark)
    )
    return unloaded.read()


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for the vehicle feed: volume and counts of missing-key, missing-date and late rows."""
    records = _replay_table(
        spark, data_dir, LANDING, [*VEHICLE_KEY.parts, "ingest_timestamp", *DATE_PARTS]
    )
    metrics = create_workspace_table(spark, "landing_metrics")
    monitoring.maintain_hourly_metrics(records, metrics, _new_stream_config(spark))
    return metrics.read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each company's landing activity. Downstream loads can start once a session ends."""
    records = _replay_table(spark, data_dir, LANDING, ["companyid", "ingest_timestamp"])
    sessions = create_workspace_table(spark, "delivery_sessions")
    monitoring.maintain_sessions(records, sessions, _new_stream_config(spark))
    return sessions.read().withColumnsRenamed(
        {"first": "first_landed", "last": "last_landed"}
    )


def stream_station_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly turnover per accounting number. Duplicates count once; late sales count in the month sold."""
    totals = create_workspace_table(spark, "turnover")
    seen_ids = create_workspace_table(spark, "counted_sales")
    landing = STATION_LANDING.read(spark, data_dir)
    sales.maintain_turnover(
        _replay_table(spark, data_dir, SALES),
        landing,
        totals,
        seen_ids,
        _new_stream_config(spark),
    )
    return totals.read()


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: DatasetTable,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    schema = (
        StructType([table.schema[name] for name in columns])
        if columns
        else table.schema
    )
    return replay(spark, table.location(data_dir), schema)


def _new_stream_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_workspace_path(spark, "progress"))
