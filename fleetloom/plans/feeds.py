"""End-to-end station and vehicle feeds. Both can be rerun after a failure at any point and produce the same tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from fleetloom.dimension.load import merge_staging
from fleetloom.results import SKIPPED, JobResult
from fleetloom.sources.bookmark import Bookmark
from fleetloom.sources.catalog import TABLE_PREFIX, resolve_source_folder
from fleetloom.stations.ingest import ingest
from fleetloom.stations.publish import publish, register_landing
from fleetloom.storage.refresh import RefreshTarget
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.vehicles.staging import load_claimed_files, load_staging

MERGED_CLAIM = "merged_claim"


def run_station_feed(
    spark: SparkSession,
    drop_folder: str,
    landing: str,
    published: RefreshTarget,
    run_time: datetime,
    prefix: str = TABLE_PREFIX,
    database: str | None = None,
) -> JobResult:
    """Ingest the drop folder, re-register the landing folder in the catalog, and publish all landing rows."""
    ingest(spark, drop_folder, landing, run_time)
    return publish(spark, register_landing(spark, landing, prefix, database), published)


def run_vehicle_feed(
    spark: SparkSession,
    sources: Sequence[str],
    staging: SnapshotTable,
    dimension: SnapshotTable,
) -> JobResult:
    """Refresh staging from landing and merge it into the dimension. If landing is empty, both are left unchanged."""
    staging_result = load_staging(spark, sources, staging)
    return (
        staging_result
        if staging_result.status == SKIPPED
        else merge_staging(staging, dimension)
    )


def run_incremental_vehicle_feed(
    spark: SparkSession,
    landing_table: str,
    staging: SnapshotTable,
    dimension: SnapshotTable,
    progress: str,
) -> JobResult:
    """Like :func:`run_vehicle_feed`, but read only the files added to a catalog table since the last merged run."""
    bookmark = Bookmark(spark, progress)
    # The dimension is the source of truth for an interrupted run: if its merge committed, mark its files as processed.
    if (merged_claim_name := dimension.note(MERGED_CLAIM)) in bookmark.open_claims():
        bookmark.confirm(merged_claim_name)

    claim = bookmark.claim(resolve_source_folder(spark, landing_table))
    if claim is None:
        return JobResult(SKIPPED, rows_read=0)
    result = load_claimed_files(claim, staging)
    if result.status != SKIPPED:
        merge_staging(staging, dimension, {MERGED_CLAIM: claim.name})
    bookmark.confirm(claim.name)
    return result
