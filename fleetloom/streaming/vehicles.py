"""Streaming jobs that update staging, version events and dimension history from vehicle landing records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleetloom.dimension.schema import VEHICLES
from fleetloom.functions.dates import DATE_PARTS
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.scd import VALIDITY_COLUMNS
from fleetloom.operators.skew import join_salted
from fleetloom.operators.timeline import build_version_history
from fleetloom.storage.snapshot import BatchId, SnapshotTable
from fleetloom.storage.workspace import materialized
from fleetloom.streaming.runner import StreamConfig, for_each_new_batch, upsert_batches
from fleetloom.vehicles.schema import RECENCY_COLUMNS, vehicle_key
from fleetloom.vehicles.staging import conform_records


def maintain_staging(
    records: DataFrame, staging: SnapshotTable, progress: StreamConfig
) -> None:
    """Upsert the latest conformed record per vehicle into staging.

    The date parts and record ID are stored too, so that later records can be compared by recency.
    """
    key_columns = [VEHICLES.key]
    deduplicate = partial(keep_latest, keys=key_columns, order=RECENCY_COLUMNS)
    upsert_batches(
        records,
        staging,
        progress,
        key_columns,
        combine=deduplicate,
        prepare=conform_records,
    )


def emit_new_versions(
    records: DataFrame, events: SnapshotTable, progress: StreamConfig
) -> None:
    """Append exactly one event per version, when the version is first seen.

    The events table doubles as the deduplication state. A streaming ``dropDuplicates`` would need the same unbounded
    state and would send all duplicates of a version to one task, whereas here each task deduplicates before the shuffle.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with materialized(
            keep_latest(batch_df, VEHICLES.version, ["record_id"]), "batch_versions"
        ) as versions:
            emitted_df = _filter_history_by_batch_keys(
                events.read_or_empty(batch_df.schema), versions, VEHICLES.version
            )
            events.append(
                join_null_safe(versions, emitted_df, VEHICLES.version, "left_anti"),
                batch_id,
            )

    keyed_df = _with_version_key(records).select(
        *VEHICLES.version, "record_id", "ingest_timestamp"
    )
    for_each_new_batch(keyed_df.writeStream, events, progress, process_batch)


def maintain_history(
    records: DataFrame, dimension: SnapshotTable, progress: StreamConfig
) -> None:
    """Maintain SCD Type 2 history ordered by modification date, keeping the highest ``record_id`` per version.

    A late-arriving version is inserted between the adjacent versions. Validity intervals are recomputed only for the
    vehicles in the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        keyed_df = (
            conform_records(batch_df).dropna(subset=VEHICLES.key).drop(*DATE_PARTS)
        )
        with materialized(
            keep_latest(keyed_df, VEHICLES.version, ["record_id"]), "batch_versions"
        ) as versions:
            dimension.upsert(
                versions,
                [VEHICLES.key],
                partial(_merge_into_history, versions),
                batch_id,
            )

    for_each_new_batch(records.writeStream, dimension, progress, process_batch)


def pass_on_unloaded(
    records: DataFrame,
    dimension: DataFrame,
    unloaded_table: SnapshotTable,
    progress: StreamConfig,
) -> None:
    """Append each record whose version is missing from the dimension to ``unloaded_table``.

    The ``reason`` column is ``unknown_key``, ``newer`` or ``missed``. Each distinct version is classified once per
    batch, regardless of how many records share it.
    """
    key_column, modified_column = VEHICLES.version
    # Wrap dates in structs so that a null date sorts first and can be distinguished from an unmatched join key.
    latest_modified = struct(F.max(modified_column).alias(modified_column)).alias(
        "newest"
    )
    reason = when(col("newest").isNull(), "unknown_key").when(
        struct(modified_column) > col("newest"), "newer"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with materialized(
            batch_df.select(key_column, modified_column).distinct(), "batch_versions"
        ) as versions:
            history = _filter_history_by_batch_keys(dimension, versions, [key_column])
            missing_df = join_null_safe(
                versions, history, VEHICLES.version, "left_anti"
            )
            with_latest_df = join_null_safe(
                missing_df,
                history.groupBy(key_column).agg(latest_modified),
                [key_column],
                "left",
            )
            reasons_df = with_latest_df.withColumn(
                "reason", reason.otherwise("missed")
            ).drop("newest")
            unloaded_table.append(
                join_salted(batch_df, reasons_df, VEHICLES.version), batch_id
            )

    keyed_df = _with_version_key(records).select(
        "record_id", key_column, modified_column
    )
    for_each_new_batch(keyed_df.writeStream, unloaded_table, progress, process_batch)


def _filter_history_by_batch_keys(
    history: DataFrame, materialized_batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the versions in ``history`` whose keys appear in the batch.

    The batch is on the right of the semi join and its size is known, so Spark can broadcast a small batch and avoid
    shuffling the history.
    """
    return join_null_safe(
        history.select(*VEHICLES.version),
        materialized_batch_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def _merge_into_history(versions: DataFrame, stored: DataFrame) -> DataFrame:
    return build_version_history(
        stored.drop(*VALIDITY_COLUMNS).unionByName(versions),
        VEHICLES,
        recency="record_id",
    )


def _with_version_key(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {VEHICLES.key: vehicle_key(), VEHICLES.modified: col("lastmodifieddate")}
    )
