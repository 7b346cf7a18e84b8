"""Streaming jobs that update the station mapping as drop files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fleetloom.functions.dates import DATE_PARTS, extract_path_date_parts
from fleetloom.sources.drop_files import get_field_value, split_records
from fleetloom.sources.drop_folder import DropFolder
from fleetloom.stations.schema import ID_PAIR_COLUMNS
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.streaming.runner import StreamConfig, upsert_batches


def maintain_mapping(
    files_df: DataFrame, mapping_table: SnapshotTable, stream_config: StreamConfig
) -> None:
    """Upsert one row per ID pair, with its latest path date, first and last arrival times, and record count.

    ``files_df`` is a streaming DataFrame with ``file_path``, ``arrived_at`` and ``file_text`` columns.
    """
    records_df = split_records(
        files_df.withColumns(extract_path_date_parts("file_path"))
    )
    upsert_batches(
        _to_pair_observations(records_df),
        mapping_table,
        stream_config,
        list(ID_PAIR_COLUMNS),
        _aggregate_observations,
    )


def watch_drop_folder(
    folder: DropFolder,
    mapping_table: SnapshotTable,
    stream_config: StreamConfig,
    files_per_batch: int | None = None,
) -> None:
    """Update the mapping like :func:`maintain_mapping`, but read the files directly from the drop folder.

    Each micro-batch only lists the files, so a large file can be split across tasks when it is read.
    """

    def read_batch(files_df: DataFrame) -> DataFrame:
        return _to_pair_observations(folder.of_batch(files_df).lines())

    upsert_batches(
        folder.stream_files(files_per_batch),
        mapping_table,
        stream_config,
        list(ID_PAIR_COLUMNS),
        _aggregate_observations,
        read_batch,
    )


def _to_pair_observations(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        *(get_field_value(name).alias(name) for name in ID_PAIR_COLUMNS),
        *DATE_PARTS,
        col("arrived_at").alias("first_arrival"),
        col("arrived_at").alias("last_arrival"),
        lit(1).cast("bigint").alias("record_count"),
    )


def _aggregate_observations(sightings: DataFrame) -> DataFrame:
    pairs_df = sightings.groupBy(*ID_PAIR_COLUMNS).agg(
        F.max(struct(*DATE_PARTS)).alias("latest"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("record_count").alias("record_count"),
    )
    return pairs_df.select(
        *ID_PAIR_COLUMNS, "latest.*", "first_arrival", "last_arrival", "record_count"
    )
