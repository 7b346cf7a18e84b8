"""Entry points that run the station jobs and reports against a dataset directory.

The dataset is read-only. Jobs that write use their own folders and tables in the shared workspace, seeded from the
dataset's tables, and return their target as read back after the write.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fleetloom.functions.dates import DATE_PARTS, extract_path_date_parts
from fleetloom.functions.paths import percent_decode
from fleetloom.operators.joins import join_null_safe
from fleetloom.sources.arrivals import split_by_arrival
from fleetloom.sources.catalog import crawl
from fleetloom.sources.drop_files import split_lines
from fleetloom.sources.drop_folder import DropFolder, restore_files
from fleetloom.stations import drop_checks, ingest, mapping, publish
from fleetloom.stations.dataset import (
    DROP_FILES,
    LANDING,
    PUBLISHED,
    RUN_TIME,
    read_escaped_drop_files,
    create_drop_folder,
    create_landing_folder,
    unique_table_prefix,
)
from fleetloom.stations.schema import DETAIL_COLUMNS, ID_PAIR_COLUMNS
from fleetloom.storage.snapshot import create_workspace_table, write_and_read_back
from fleetloom.storage.workspace import materialize, new_workspace_path


def station_drop_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all drop folder records using each file's own header, adding the file path and the date parsed from it."""
    records_df = DropFolder(spark, create_drop_folder(spark, data_dir)).records(
        [*ID_PAIR_COLUMNS, *DETAIL_COLUMNS, "remark"]
    )
    return records_df.withColumn("file_path", percent_decode(col("file_path")))


def station_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the latest record per id pair from the drop files into an empty landing folder."""
    landing = create_landing_folder(spark)
    ingest.ingest(spark, create_drop_folder(spark, data_dir), landing.path, run_time)
    return landing.read_declared()


def station_ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 10, 1),
    second_run: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest the drop files incrementally in two runs split by arrival time, followed by a third, no-op run."""
    source_path = new_workspace_path(spark, "inbound")
    bookmark_path = new_workspace_path(spark, "progress")
    landing = create_landing_folder(spark)
    batches = split_by_arrival(
        read_escaped_drop_files(spark, data_dir), "arrived_at", [first_run]
    )
    for files_df, run_time in zip(batches, (first_run, second_run)):
        restore_files(files_df, source_path)
        ingest.ingest_new_files(
            spark, source_path, landing.path, bookmark_path, run_time
        )
    ingest.ingest_new_files(spark, source_path, landing.path, bookmark_path)
    return landing.read_declared()


def station_landing_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill late and corrected drop files into their date partitions in the existing landing folder."""
    landing = create_landing_folder(spark, LANDING.read(spark, data_dir))
    arrivals_df = read_escaped_drop_files(spark, data_dir)
    ingest.backfill(
        spark, create_drop_folder(spark, data_dir), landing.path, run_time, arrivals_df
    )
    return landing.read_declared()


def station_landing_compact(
    spark: SparkSession,
    data_dir: str,
    appends_at: tuple[datetime, ...] = (datetime(2026, 7, 1), datetime(2026, 8, 1)),
) -> DataFrame:
    """Compact a landing folder built from several appends, removing duplicate rows written by retries."""
    batches = split_by_arrival(
        LANDING.read(spark, data_dir), "ingest_timestamp", appends_at
    )
    landing = create_landing_folder(spark, *batches)
    landing.compact()
    return landing.read_declared()


def station_landing_register(
    spark: SparkSession, data_dir: str, first_crawl: datetime = datetime(2026, 8, 1)
) -> DataFrame:
    """Crawl the landing folder before and after an append, and list each partition with the crawl that found it."""
    initial_df, appended_df = split_by_arrival(
        LANDING.read(spark, data_dir), "ingest_timestamp", [first_crawl]
    )
    landing = create_landing_folder(spark, initial_df)
    prefix = unique_table_prefix()
    table_name = publish.register_landing(spark, landing.path, prefix)
    initial_partitions_df = materialize(
        spark.table(table_name)
        .select(*DATE_PARTS, lit(1).alias("first_crawl"))
        .distinct(),
        "crawl",
    )

    landing.append(appended_df)
    table_name = publish.register_landing(spark, landing.path, prefix)
    partitions_df = (
        spark.table(table_name).groupBy(*DATE_PARTS).agg(count("*").alias("row_count"))
    )
    return join_null_safe(
        partitions_df, initial_partitions_df, DATE_PARTS, "left"
    ).fillna({"first_crawl": 2})


def station_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the published mapping from the landing table, read through the catalog."""
    target = PUBLISHED.as_target(spark, data_dir)
    publish.publish(
        spark, crawl(spark, LANDING.location(data_dir), unique_table_prefix()), target
    )
    return target.read()


def station_publish_incremental(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2026, 8, 1)
) -> DataFrame:
    """Run two incremental publishes and a third with no new rows, and return a snapshot of the mapping after each."""
    landing = create_landing_folder(spark)
    prefix = unique_table_prefix()
    target = PUBLISHED.as_target(spark, data_dir)
    bookmark_path = new_workspace_path(spark, "progress")
    snapshots = []
    for batch_df in [
        *split_by_arrival(
            LANDING.read(spark, data_dir), "ingest_timestamp", [first_run]
        ),
        None,
    ]:
        if batch_df is not None:
            landing.append(batch_df)
            table_name = publish.register_landing(spark, landing.path, prefix)
        publish.publish_new_rows(spark, table_name, target, bookmark_path)
        snapshots.append(
            target.read().select(lit(len(snapshots) + 1).alias("run_number"), "*")
        )
    return reduce(DataFrame.union, snapshots)


def station_publish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id pairs that a full refresh would add to or remove from the published mapping."""
    return publish.preview_publish(
        LANDING.read(spark, data_dir), PUBLISHED.read(spark, data_dir)
    )


def station_publish_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing table's id pairs into the published mapping, retaining pairs that are no longer in landing."""
    target = PUBLISHED.as_target(spark, data_dir)
    publish.upsert(LANDING.read(spark, data_dir), target)
    return target.read()


def station_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the drop files to show schema drift across their headers."""
    return drop_checks.discover_columns(split_lines(DROP_FILES.read(spark, data_dir)))


def station_drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of the drop files that flags empty, undated, incomplete and duplicate files."""
    return write_and_read_back(
        drop_checks.manifest(DROP_FILES.read(spark, data_dir)), "drop_manifest"
    )


def station_drop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid drop file lines with their file path, line number and rejection reason."""
    quarantine_table = create_workspace_table(spark, "quarantined_lines")
    accepted_table = create_workspace_table(spark, "accepted_lines")
    files_df = DROP_FILES.read(spark, data_dir).withColumns(
        extract_path_date_parts("file_path")
    )
    drop_checks.quarantine_lines(
        split_lines(files_df), quarantine_table, accepted_table
    )
    return quarantine_table.read()


def station_current_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each id pair in the landing table."""
    return mapping.get_current_mapping(LANDING.read(spark, data_dir))


def station_number_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table with exactly one ERP number per vendor id, so sales can be joined without fan-out."""
    return write_and_read_back(
        mapping.number_lookup(LANDING.read(spark, data_dir)), "number_lookup"
    )


def station_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids with multiple counterparts on the same day, which would cause fan-out in joins on the mapping."""
    return mapping.find_mapping_conflicts(LANDING.read(spark, data_dir))


def station_mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity periods of each vendor id and ERP number pair."""
    return write_and_read_back(
        mapping.history(LANDING.read(spark, data_dir)), "mapping_history"
    )


def station_feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completeness and timeliness metrics for the feed."""
    return mapping.build_feed_calendar(LANDING.read(spark, data_dir))


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable site id to each group of vendor ids linked by renumbering in either system."""
    return mapping.assign_site_ids(LANDING.read(spark, data_dir))
