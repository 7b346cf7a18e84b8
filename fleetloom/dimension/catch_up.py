"""Catch-up load for deliveries that landed while dimension loads were paused.

Staging holds only each vehicle's latest record, so a regular merge after a pause would miss intermediate versions.
"""

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, xxhash64

from fleetloom.dimension.load import read_versions, rewrite_current_files
from fleetloom.dimension.schema import VEHICLES
from fleetloom.operators import replay, timeline
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest
from fleetloom.results import DONE, SKIPPED, JobResult
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.storage.workspace import materialized
from fleetloom.vehicles.schema import STAGING_SCHEMA
from fleetloom.vehicles.staging import conform_dated_records, stage_each_delivery

log = logging.getLogger(__name__)

PROGRESS_METADATA_KEY = "catch_up"


@dataclass(frozen=True)
class _Progress:
    """High-water marks and checksums of the deliveries loaded into the dimension.

    Dates and timestamps are ISO strings, which sort chronologically; the empty string sorts first. ``marks`` maps each
    delivery date to a checksum of its records.
    """

    merged_to: str = ""
    landed_to: str = ""
    marks: dict[str, str] = field(default_factory=dict)


def catch_up(landing: DataFrame, dimension: SnapshotTable) -> JobResult:
    """Merge pending deliveries in date order and backfill late-arriving versions from earlier deliveries.

    Progress is committed atomically with the dimension. If other jobs have loaded the dimension since the last
    catch-up, a delivery counts as merged if it had started landing by the dimension's latest load timestamp.
    """
    records_df = conform_dated_records(landing)
    delivery_date = col("delivery_date").cast("string")
    loaded_at = col(VEHICLES.loaded)
    checksum = concat_ws(
        ":", count("*"), F.sum(xxhash64("record_id").cast("decimal(38)"))
    )
    time_bounds = _timestamp_to_string(F.min(loaded_at)).alias(
        "first"
    ), _timestamp_to_string(F.max(loaded_at)).alias("last")
    deliveries = (
        records_df.groupBy(delivery_date.alias("day"))
        .agg(checksum.alias("mark"), *time_bounds)
        .collect()
    )

    prev_progress = _Progress(**dimension.note(PROGRESS_METADATA_KEY) or {})
    changed_dates = [
        row.day for row in deliveries if row.mark != prev_progress.marks.get(row.day)
    ]
    if not changed_dates:
        log.info(
            "nothing has landed since the last catch-up; %s stays as it is", dimension
        )
        return JobResult(SKIPPED, rows_read=0)

    last_load, merged_to = (
        read_versions(dimension).agg(_timestamp_to_string(F.max(loaded_at))).first()[0],
        prev_progress.merged_to,
    )
    if last_load > prev_progress.landed_to:
        started_dates = (
            row.day
            for row in deliveries
            if row.first and max(row.day, row.first) <= last_load
        )
        merged_to = max([merged_to, *started_dates])
    is_pending = delivery_date.isin([day for day in changed_dates if day > merged_to])
    late_df = records_df.filter(delivery_date.isin(changed_dates) & ~is_pending)
    if not prev_progress.marks:
        late_df = late_df.filter(
            loaded_at.isNull() | (_timestamp_to_string(loaded_at) > last_load)
        )

    new_progress = _Progress(
        # A future-dated delivery must not advance the high-water mark, or subsequent valid ones would be treated as late.
        merged_to=max(
            [
                merged_to,
                *(row.day for row in deliveries if not row.last or row.day <= row.last),
            ]
        ),
        landed_to=max(last_load, *(row.last for row in deliveries)),
        marks={row.day: row.mark for row in deliveries},
    )
    _merge_deliveries(records_df.filter(is_pending), late_df, dimension, new_progress)
    return JobResult(DONE)


def _merge_deliveries(
    pending_df: DataFrame,
    late_df: DataFrame,
    dimension: SnapshotTable,
    progress: _Progress,
) -> None:
    existing_versions_df = read_versions(dimension).select(*VEHICLES.version)
    deduped_df = keep_latest(
        late_df.dropna(subset=VEHICLES.key), VEHICLES.version, ["record_id"]
    )
    unmatched_df = join_null_safe(
        deduped_df.select(*STAGING_SCHEMA.names),
        existing_versions_df,
        VEHICLES.version,
        "left_anti",
    )
    with materialized(unmatched_df, "late_versions") as late_versions_df:

        def apply_deliveries(df: DataFrame) -> DataFrame:
            affected_df, unaffected_df = (
                df.join(late_versions_df, VEHICLES.key, how)
                for how in ("left_semi", "left_anti")
            )
            backfilled_df = unaffected_df.unionByName(
                timeline.splice(affected_df, late_versions_df, VEHICLES).drop("spliced")
            )
            known_versions_df = existing_versions_df.union(
                late_versions_df.select(*VEHICLES.version)
            )
            return replay.catch_up(
                backfilled_df,
                stage_each_delivery(pending_df),
                VEHICLES,
                "delivery_date",
                known_versions_df,
            )

        rewrite_current_files(
            dimension,
            apply_deliveries,
            whole_keys=late_versions_df,
            notes={PROGRESS_METADATA_KEY: asdict(progress)},
        )


def _timestamp_to_string(timestamp: Column) -> Column:
    return coalesce(timestamp.cast("string"), lit(""))
