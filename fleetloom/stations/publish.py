"""Publish the id pairs in the landing table as the station mapping."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from fleetloom.results import SKIPPED, JobResult
from fleetloom.sources.bookmark import Bookmark
from fleetloom.sources.catalog import TABLE_PREFIX, crawl, resolve_source_folder
from fleetloom.stations.schema import (
    LANDING_SCHEMA,
    ID_PAIR_COLUMNS,
    PUBLISHED_SCHEMA,
    landing_folder,
)
from fleetloom.storage.files import Folder
from fleetloom.storage.refresh import RefreshTarget, full_refresh
from fleetloom.storage.snapshot import SnapshotTable


def register_landing(
    spark: SparkSession,
    landing_path: str,
    prefix: str = TABLE_PREFIX,
    database: str | None = None,
) -> str:
    """Crawl the landing folder and return its catalog table name. The table is empty before the first ingest."""
    Folder(spark, landing_path).create()
    landing_folder(spark, landing_path).recover()
    return crawl(spark, landing_path, prefix, database, expected=LANDING_SCHEMA)


def publish(spark: SparkSession, source_table: str, target: RefreshTarget) -> JobResult:
    """Overwrite the mapping with the ids and ingest timestamp of every row in ``source_table``, unless it is empty."""
    return full_refresh(
        target, spark.table(source_table).select(*PUBLISHED_SCHEMA.names)
    )


def publish_new_rows(
    spark: SparkSession, source_table: str, target: RefreshTarget, bookmark_path: str
) -> JobResult:
    """Like :func:`publish`, but use only rows ingested since the last successful run with this ``bookmark_path``."""
    bookmark = Bookmark(spark, bookmark_path)
    claim = bookmark.claim(resolve_source_folder(spark, source_table))
    if claim is None:
        return JobResult(SKIPPED, rows_read=0)
    new_dfs = [df.select(*PUBLISHED_SCHEMA.names) for _, df in claim.read_parquet()]
    result = (
        full_refresh(target, reduce(DataFrame.union, new_dfs))
        if new_dfs
        else JobResult(SKIPPED, rows_read=0)
    )
    bookmark.confirm(claim.name)
    return result


def preview_publish(landing_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Return the id pairs that :func:`publish` would add or remove, with their row counts and ingest time ranges."""
    grouped_pairs = _union_landing_and_published(landing_df, published_df).groupBy(
        *ID_PAIR_COLUMNS
    )
    changes_df = grouped_pairs.agg(
        when(bool_and("landed"), "added")
        .when(~bool_or("landed"), "removed")
        .alias("change_type"),
        count("*").alias("row_count"),
        F.min("ingest_timestamp").alias("first_ingest"),
        F.max("ingest_timestamp").alias("last_ingest"),
    ).filter("change_type IS NOT NULL")
    refresh_would_run = landing_df.exists()
    return changes_df.filter(refresh_would_run)


def upsert(landing_df: DataFrame, target: SnapshotTable) -> None:
    """Upsert id pairs into ``target``, keeping one row per pair with its latest ingest time and ``last_action``."""
    ingest_ts = col("ingest_timestamp")
    latest_source_ts = F.max(when(col("landed"), ingest_ts))
    latest_target_ts = F.max(when(~col("landed"), ingest_ts))
    action = (
        when(bool_and("landed"), "inserted")
        .when(latest_source_ts > latest_target_ts, "updated")
        .otherwise("kept")
    )
    grouped_pairs = _union_landing_and_published(
        landing_df, target.read_or_empty(PUBLISHED_SCHEMA)
    ).groupBy(*ID_PAIR_COLUMNS)
    target.replace(
        grouped_pairs.agg(
            F.max(ingest_ts).alias("ingest_timestamp"), action.alias("last_action")
        )
    )


def _union_landing_and_published(
    landing_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Union both inputs with a ``landed`` flag, so they can be compared in one aggregation without a join."""
    columns = PUBLISHED_SCHEMA.names
    return landing_df.select(*columns, lit(True).alias("landed")).union(
        published_df.select(*columns, lit(False))
    )
