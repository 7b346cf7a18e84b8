"""Full and incremental loads of the vehicle staging table."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fleetloom.operators.conform import find_missing_fields, conform, conformed_columns
from fleetloom.operators.latest import keep_latest
from fleetloom.results import DONE, SKIPPED, JobResult
from fleetloom.sources.bookmark import Bookmark, FileClaim
from fleetloom.sources.catalog import resolve_source_folder, read_source_by_schema
from fleetloom.sources.parquet import read_merged
from fleetloom.storage.refresh import RefreshTarget, full_refresh
from fleetloom.storage.task_size import bounded_sorts
from fleetloom.vehicles.schema import (
    COLUMN_MAP,
    VEHICLE_KEY,
    LANDING_SCHEMA,
    RECENCY_COLUMNS,
    STAGING_SCHEMA,
    delivery_date,
)

log = logging.getLogger(__name__)

_DEDUP_ORDER = [*RECENCY_COLUMNS, "source_rank"]


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read landing records from a catalog table or, if ``source`` contains a slash, from Parquet with schema merging."""
    return (
        read_merged(spark, source, if_empty=LANDING_SCHEMA)
        if "/" in source
        else spark.table(source)
    )


def conform_records(landed: DataFrame) -> DataFrame:
    """Conform landing records of any schema to the staging columns, plus ``record_id`` and the date parts."""
    return conform(landed, COLUMN_MAP, VEHICLE_KEY)


def conform_dated_records(landed: DataFrame) -> DataFrame:
    """Conform landing records, add ``delivery_date``, and drop rows without a valid calendar date."""
    return (
        conform_records(landed)
        .withColumn("delivery_date", delivery_date())
        .dropna(subset="delivery_date")
    )


def stage_each_delivery(dated_df: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`conform_dated_records` per vehicle, as if each delivery were loaded on its own."""
    return keep_latest(
        dated_df, [VEHICLE_KEY.name, "delivery_date"], ["record_id"]
    ).drop(*RECENCY_COLUMNS)


def load_staging(
    spark: SparkSession,
    sources: Sequence[str],
    target: RefreshTarget,
    uploads: str | None = None,
) -> JobResult:
    """Overwrite staging with the latest record per vehicle, skipping the load if all sources are empty.

    Each source is a catalog table or, if it contains a slash, a directory. Column names and types may differ between
    sources and between files. Recency ties go to the source listed later. ``uploads`` is the lowest-priority source and
    has only a subset of the columns: when its record is selected, the missing columns keep their latest delivered values.
    """
    dfs_by_source = (
        read_source_by_schema(spark, source, if_empty=LANDING_SCHEMA)
        for source in sources
    )
    ranked_dfs = [
        (rank, df) for rank, source_dfs in enumerate(dfs_by_source) for df in source_dfs
    ]
    latest_df = _get_latest_conformed(ranked_dfs)
    input_dfs = [df for _, df in ranked_dfs]
    if uploads:
        input_dfs.append(read_source(spark, uploads))
        latest_df = _overlay_uploads(latest_df, input_dfs[-1])
    empty_check_df = reduce(DataFrame.union, (df.select() for df in input_dfs))
    with bounded_sorts(spark, input_dfs):
        return full_refresh(
            target, latest_df.select(*STAGING_SCHEMA.names), source=empty_check_df
        )


def load_new_files(
    spark: SparkSession,
    sources: Sequence[str],
    target: RefreshTarget,
    bookmark_path: str,
) -> JobResult:
    """Like :func:`load_staging`, but read only files added since the last successful run with this ``bookmark_path``."""
    bookmark = Bookmark(spark, bookmark_path)
    claim = bookmark.claim(
        *(resolve_source_folder(spark, source) for source in sources)
    )
    if claim is None:
        log.info(
            "there are no new files in %s; %s stays as it is",
            ", ".join(sources),
            target,
        )
        return JobResult(SKIPPED, rows_read=0)
    result = load_claimed_files(claim, target)
    bookmark.confirm(claim.name)
    return result


def load_claimed_files(claim: FileClaim, target: RefreshTarget) -> JobResult:
    """Like :func:`load_staging`, but read only the claimed files, each with its own schema. No other file is opened.

    Within a source, recency ties go to the most recently modified file.
    """
    file_modified_at = col("_metadata.file_modification_time")
    ranked_dfs = [
        (struct(lit(source_rank), file_modified_at), df)
        for source_rank, df in claim.read_parquet()
    ]
    # Counting Parquet rows scans no columns, and doubles as the empty-input check.
    rows_read = sum(df.count() for _, df in ranked_dfs)
    if not rows_read:
        return JobResult(SKIPPED, rows_read=0)
    latest_df = _get_latest_conformed(ranked_dfs)
    with bounded_sorts(latest_df.sparkSession, [df for _, df in ranked_dfs]):
        target.replace(latest_df.select(*STAGING_SCHEMA.names))
    return JobResult(DONE, rows_read)


def _get_latest_conformed(
    ranked_dfs: Sequence[tuple[int | Column, DataFrame]],
) -> DataFrame:
    """Return the latest conformed record per vehicle.

    Consecutive sources with matching column types are unioned and deduplicated first, so only retained rows are cast.
    """
    merged_dfs: list[DataFrame] = []
    for rank, df in ranked_dfs:
        df, dtypes = df.withColumn("source_rank", lit(rank)), {
            name.lower(): dtype for name, dtype in df.dtypes
        }
        if merged_dfs and all(
            dtypes.get(name.lower(), dtype) == dtype
            for name, dtype in merged_dfs[-1].dtypes
        ):
            df = merged_dfs.pop().unionByName(df, allowMissingColumns=True)
        merged_dfs.append(df)

    def deduplicate_and_conform(df: DataFrame) -> DataFrame:
        columns = conformed_columns(df.schema, COLUMN_MAP, VEHICLE_KEY) | {
            "source_rank": col("source_rank")
        }
        dedup_columns = {
            f"_by_{name}": columns[name] for name in (VEHICLE_KEY.name, *_DEDUP_ORDER)
        }
        key, *order_by = dedup_columns
        latest_df = keep_latest(df.withColumns(dedup_columns), [key], order_by)
        return latest_df.select(
            *(column.alias(name) for name, column in columns.items())
        )

    latest_df = reduce(DataFrame.union, map(deduplicate_and_conform, merged_dfs))
    return (
        latest_df
        if len(merged_dfs) == 1
        else keep_latest(latest_df, [VEHICLE_KEY.name], _DEDUP_ORDER)
    )


def _overlay_uploads(delivered_df: DataFrame, uploads: DataFrame) -> DataFrame:
    combined_df = delivered_df.union(_get_latest_conformed([(-1, uploads)]))
    missing_columns = [
        field.target
        for field in find_missing_fields(uploads.schema, COLUMN_MAP)
        if field.target not in RECENCY_COLUMNS
    ]
    filled_df = combined_df.withColumns(
        {
            name: F.max(name).over(Window.partitionBy(VEHICLE_KEY.name))
            for name in missing_columns
        }
    )
    return keep_latest(filled_df, [VEHICLE_KEY.name], _DEDUP_ORDER)
