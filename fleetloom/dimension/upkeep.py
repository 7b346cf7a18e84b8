"""Maintenance jobs that correct the stored dimension's history. Each job commits atomically.

Jobs that rewrite the whole table add one of the ``MAINTENANCE_COLUMNS`` to the new table version to record what
changed. The next job drops that column, and exports omit it.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.dimension.load import read_versions, rewrite_all, rewrite_current_files
from fleetloom.dimension.schema import VEHICLES
from fleetloom.operators import scd, timeline
from fleetloom.operators.latest import keep_latest
from fleetloom.results import DONE, SKIPPED, JobResult
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.storage.workspace import materialize
from fleetloom.vehicles.schema import RECENCY_COLUMNS
from fleetloom.vehicles.staging import conform_records

log = logging.getLogger(__name__)

MAINTENANCE_COLUMNS = ("spliced", "repaired", "merged_versions", "reopened")


def retire_missing(staged: DataFrame, dimension: SnapshotTable) -> JobResult:
    """Close vehicles missing from a full load as of its latest ingest timestamp. Skip if it has no ingest timestamp."""
    closing_time = staged.agg(F.max(VEHICLES.loaded)).first()[0]
    if closing_time is None:
        log.info("staging has no ingest time; %s stays as it is", dimension)
        return JobResult(SKIPPED)
    rewrite_current_files(
        dimension,
        lambda df: scd.close_missing_keys(df, staged, VEHICLES, closing_time).drop(
            "retired"
        ),
    )
    return JobResult(DONE)


def insert_late_versions(landing: DataFrame, dimension: SnapshotTable) -> None:
    """Insert dated versions that landed but were never merged, and recompute those vehicles' validity intervals."""
    existing_df = read_versions(dimension)
    records_df = conform_records(landing).dropna(subset=VEHICLES.version)
    deduplicated_df = keep_latest(records_df, VEHICLES.version, ["record_id"]).drop(
        *RECENCY_COLUMNS
    )
    late_df = materialize(
        deduplicated_df.join(existing_df, VEHICLES.version, "left_anti"),
        "missed_versions",
    )
    rewrite_all(dimension, timeline.splice(existing_df, late_df, VEHICLES))


def repair_timelines(dimension: SnapshotTable) -> None:
    """Remove gaps and overlaps from each vehicle's validity intervals, leaving exactly one current row."""
    rewrite_all(
        dimension,
        timeline.repair_validity_intervals(read_versions(dimension), VEHICLES),
    )


def collapse_versions(
    dimension: SnapshotTable, ignored_columns: Sequence[str] = ("last_odometer",)
) -> None:
    """Merge consecutive versions that differ only in the modification date and ``ignored_columns``."""
    rewrite_all(
        dimension,
        timeline.collapse(read_versions(dimension), VEHICLES, ignored_columns),
    )


def roll_back(dimension: SnapshotTable, cutoff: datetime) -> None:
    """Remove versions loaded at or after ``cutoff`` and reopen the rows they closed."""
    rewrite_all(
        dimension, timeline.roll_back(read_versions(dimension), VEHICLES, cutoff)
    )
