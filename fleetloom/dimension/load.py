"""Jobs that load the vehicle dimension table. Each job commits atomically."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.dimension.schema import DIMENSION_SCHEMA, KEY_MAP_SCHEMA, VEHICLES
from fleetloom.operators import replay, scd
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import require_unique
from fleetloom.operators.ordered import add_global_row_number
from fleetloom.results import DONE, SKIPPED, JobResult
from fleetloom.storage.refresh import RefreshTarget
from fleetloom.storage.snapshot import SnapshotMetadata, SnapshotTable, Transform
from fleetloom.vehicles.schema import STAGING_SCHEMA
from fleetloom.vehicles.staging import conform_dated_records, stage_each_delivery
from fleetloom.vehicles.validation import split_by_rules

log = logging.getLogger(__name__)


def merge_staging(
    staging: SnapshotTable,
    dimension: SnapshotTable,
    notes: SnapshotMetadata | None = None,
) -> JobResult:
    """Run an SCD Type 2 merge: close changed versions, overwrite unchanged ones and insert new ones.

    The dimension is created if it does not exist. ``notes`` is snapshot metadata written in the same commit.
    """
    return _merge(staging.read_or_empty(STAGING_SCHEMA), dimension, notes)


def merge_valid_rows(
    staging: SnapshotTable, dimension: SnapshotTable, quarantine: RefreshTarget
) -> JobResult:
    """Like :func:`merge_staging`, but write rows that fail validation to ``quarantine`` instead of merging them."""
    valid_df, invalid_df = split_by_rules(staging.read_or_empty(STAGING_SCHEMA))
    quarantine.replace(invalid_df)
    return _merge(valid_df, dimension)


def merge_tracked(
    staged: DataFrame,
    dimension: SnapshotTable,
    tracked: Sequence[str],
    load_time: datetime,
) -> None:
    """Merge staged rows, keeping history only for the ``tracked`` columns. New versions take effect at ``load_time``."""
    preserved_cols = [VEHICLES.loaded]
    rewrite_current_files(
        dimension,
        lambda df: scd.merge_tracked(
            df, staged, VEHICLES.key, tracked, load_time, preserved_cols
        ),
    )


def rebuild(landing: DataFrame, dimension: SnapshotTable) -> JobResult:
    """Rebuild the dimension by replaying all deliveries in date order. Skipped if there are no deliveries."""
    records_df = conform_dated_records(landing)
    if records_df.isEmpty():
        return JobResult(SKIPPED, rows_read=0)
    rewrite_all(
        dimension,
        replay.replay(stage_each_delivery(records_df), VEHICLES, "delivery_date"),
    )
    return JobResult(DONE)


def extend_key_map(versions_df: DataFrame, key_map: SnapshotTable) -> int:
    """Append a surrogate key (``version_id``) for each unmapped version, ordered by vehicle key and date.

    Existing ids never change. Returns the maximum id before the append.
    """
    existing_df = key_map.read_or_empty(KEY_MAP_SCHEMA)
    max_id = existing_df.agg(F.max("version_id")).first()[0] or 0
    unmapped_df = join_null_safe(
        versions_df.select(*VEHICLES.version),
        existing_df,
        VEHICLES.version,
        "left_anti",
    )
    new_keys_df = add_global_row_number(
        unmapped_df, VEHICLES.version, "version_id", after=max_id
    )
    if not new_keys_df.isEmpty():
        key_map.append(new_keys_df)
    return max_id


def read_versions(dimension: SnapshotTable) -> DataFrame:
    """Read the dimension with its declared schema, dropping any marker column added by a maintenance job."""
    return dimension.read_or_empty(DIMENSION_SCHEMA).to(DIMENSION_SCHEMA)


def rewrite_all(dimension: SnapshotTable, df: DataFrame) -> None:
    """Overwrite the dimension.

    Current and closed rows are written to separate files, which keeps :func:`rewrite_current_files` cheap.
    """
    dimension.replace(df, apart=scd.is_live(VEHICLES.key))


def rewrite_current_files(
    dimension: SnapshotTable,
    transform: Transform,
    whole_keys: DataFrame | None = None,
    notes: SnapshotMetadata | None = None,
) -> None:
    """Apply ``transform`` to the files that contain current rows or any version of a vehicle in ``whole_keys``.

    Without ``whole_keys``, write volume scales with the number of vehicles rather than the size of the history.
    """
    is_live = scd.is_live(VEHICLES.key)

    def select_affected_rows(df: DataFrame) -> DataFrame:
        current_df = df.filter(is_live)
        return (
            current_df
            if whole_keys is None
            else current_df.unionByName(df.join(whole_keys, VEHICLES.key, "left_semi"))
        )

    dimension.rewrite(
        select_affected_rows,
        lambda df: transform(df.to(DIMENSION_SCHEMA)),
        DIMENSION_SCHEMA,
        is_live,
        notes,
    )


def _merge(
    staged: DataFrame, dimension: SnapshotTable, notes: SnapshotMetadata | None = None
) -> JobResult:
    log.info("merge into %s started", dimension)
    row_count = require_unique(staged, [VEHICLES.key])
    if row_count:
        all_versions_df = read_versions(dimension)
        rewrite_current_files(
            dimension,
            lambda df: scd.merge(df, staged, VEHICLES, known=all_versions_df),
            notes=notes,
        )
    log.info("merge of %d staged rows into %s finished", row_count, dimension)
    return JobResult(DONE if row_count else SKIPPED, row_count)
