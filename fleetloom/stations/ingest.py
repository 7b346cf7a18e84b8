"""Ingest station drop files into the landing folder.

The full schema is only known once every file has been read. To avoid a second scan, records are deduplicated as raw
lines paired with their header, and only the remaining records are expanded into columns.
"""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_and,
    col,
    collect_set,
    count,
    explode,
    map_from_arrays,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from fleetloom.functions.dates import DATE_PARTS, timestamp_literal, to_naive_utc
from fleetloom.functions.delimited import Dialect
from fleetloom.operators.skew import join_salted
from fleetloom.results import DONE, SKIPPED, JobResult
from fleetloom.session import overridden
from fleetloom.sources.bookmark import Bookmark
from fleetloom.sources.drop_files import get_field_value, parse_header_names
from fleetloom.sources.drop_folder import SMALL_FILE_SETTINGS, DropFolder
from fleetloom.stations.schema import (
    DETAIL_COLUMNS,
    ERP_NUMBER,
    ID_PAIR_COLUMNS,
    VENDOR_ID,
    landing_folder,
)
from fleetloom.storage.partitioned import PartitionedFolder
from fleetloom.storage.task_size import packed_scans
from fleetloom.storage.workspace import materialize

log = logging.getLogger(__name__)

# A header with neither id column is most likely the first record of a headerless file. Its names are not added to the
# schema; the file's records are stored in this column as JSON objects instead.
UNRECOGNISED_FIELDS_COLUMN = "unrecognised_fields"

# Columns populated by the ingest job. Source columns with the same name do not override them.
_RESERVED_COLUMNS = (
    "file_path",
    "ingest_timestamp",
    UNRECOGNISED_FIELDS_COLUMN,
    *DATE_PARTS,
)


@dataclass(frozen=True)
class _IngestBatch:
    """The deduplicated ``rows`` to write and the number of input ``records`` before deduplication."""

    rows: DataFrame
    records: int


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime | None = None,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Append the latest record per id pair in the drop folder ``source`` to the landing folder ``target``.

    ``run_time`` is used as the ingest timestamp and defaults to the current time. Rerunning with the same source and
    run time is idempotent, regardless of where the previous attempt stopped.
    """
    run_time = to_naive_utc(run_time or datetime.now(timezone.utc))
    run_id = f"ingest_{run_time:%Y%m%dT%H%M%S%f}_{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
    return _write_to_landing(
        DropFolder(spark, source, dialect=dialect),
        landing_folder(spark, target),
        run_time,
        run_id,
    )


def ingest_new_files(
    spark: SparkSession,
    source: str,
    target: str,
    bookmark_path: str,
    run_time: datetime | None = None,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Like :func:`ingest`, but skip files already ingested by an earlier run with the same ``bookmark_path``.

    A file overwritten at the same path is reprocessed in full. Rows previously ingested from it are retained.
    """
    landing = landing_folder(spark, target)
    bookmark = Bookmark(spark, bookmark_path)
    # The landing folder is the source of truth: if an interrupted run committed its rows, mark its files as processed.
    landing.recover()
    for claim_name in filter(landing.has_change, bookmark.open_claims()):
        bookmark.confirm(claim_name)

    with packed_scans(spark):
        claim = bookmark.claim(source)
        if claim is None:
            log.info("there are no new files in %s", source)
            return JobResult(SKIPPED, rows_read=0)
        drop_folder = DropFolder(spark, source, claim, dialect)
        result = _write_to_landing(
            drop_folder, landing, run_time or datetime.now(timezone.utc), claim.name
        )
    bookmark.confirm(claim.name)
    return result


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    arrivals_df: DataFrame | None = None,
    dialect: Dialect = Dialect(),
) -> JobResult:
    """Backfill late and corrected files into their date partitions, replacing rows with the same id pair and date.

    The record from the most recently arrived file takes precedence. ``arrivals_df`` provides ``arrived_at`` per
    relative ``file_path`` when modification times do not reflect arrival. Only the affected partitions are read and
    rewritten.
    """
    landing = landing_folder(spark, target)
    landing.recover()
    key_columns = [*ID_PAIR_COLUMNS, *DATE_PARTS]
    with overridden(spark, SMALL_FILE_SETTINGS):
        lines_df = _read_lines_with_ids(
            DropFolder(spark, source, dialect=dialect), arrivals_df
        )
        corrections = _deduplicate_records(
            lines_df, key_columns, ["arrived_at"], run_time, dialect
        )
    if not corrections.records:
        return JobResult(SKIPPED, rows_read=0)

    partitions = landing.partitions_of(corrections.rows)
    unaffected_df = join_salted(
        landing.read(partitions),
        corrections.rows.select(*key_columns),
        key_columns,
        "left_anti",
    )
    landing.replace_partitions(corrections.rows, kept=unaffected_df)
    log.info("backfilled %d days of %s", len(partitions), target)
    return JobResult(DONE, corrections.records)


def _write_to_landing(
    drop_folder: DropFolder, landing: PartitionedFolder, run_time: datetime, run_id: str
) -> JobResult:
    batch = _deduplicate_records(
        _read_lines_with_ids(drop_folder),
        ID_PAIR_COLUMNS,
        DATE_PARTS,
        run_time,
        drop_folder.dialect,
    )
    if not batch.records:
        log.info("the drop files hold no records; %s stays as it is", landing.path)
        return JobResult(SKIPPED, rows_read=0)
    landing.append_once(batch.rows, run_id)
    log.info("landed the latest of %d records in %s", batch.records, landing.path)
    return JobResult(DONE, batch.records)


def _read_lines_with_ids(
    drop_folder: DropFolder, arrivals_df: DataFrame | None = None
) -> DataFrame:
    return drop_folder.lines(arrivals_df).withColumns(
        {name: get_field_value(name) for name in ID_PAIR_COLUMNS}
    )


def _deduplicate_records(
    lines_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    run_time: datetime,
    dialect: Dialect,
) -> _IngestBatch:
    """Keep the latest record per ``key`` by ``order`` and add the ingest timestamp.

    Ties are broken by the raw line text, so reruns are deterministic.
    """
    latest_df = lines_df.groupBy(*key).agg(
        F.max(
            struct(
                *order, "raw_line", "header", _has_any_id_column().alias("recognised")
            )
        ).alias("winner"),
        count("*").alias("records"),
        collect_set(when(_has_any_id_column(), col("header"))).alias("headers"),
    )
    latest_df = materialize(
        latest_df.select(*key, "winner.*", "records", "headers"), "latest_lines"
    )
    record_count, all_recognised = latest_df.agg(
        F.sum("records"), bool_and("recognised")
    ).first()

    extra_columns = (
        name
        for name in _collect_header_names(latest_df, dialect)
        if name not in ("", *ID_PAIR_COLUMNS, *DETAIL_COLUMNS, *_RESERVED_COLUMNS)
    )
    detail_exprs = [
        get_field_value(name).alias(name) for name in (*DETAIL_COLUMNS, *extra_columns)
    ]
    if not all_recognised:
        field_names = array_distinct("column_names")
        fields_json = to_json(
            map_from_arrays(
                field_names, transform(field_names, lambda name: get_field_value(name))
            )
        )
        detail_exprs.append(
            when(~col("recognised"), fields_json).alias(UNRECOGNISED_FIELDS_COLUMN)
        )
    parsed_df = latest_df.withColumns(
        {
            "column_names": parse_header_names(col("header"), dialect),
            "fields": dialect.fields(col("raw_line")),
        }
    )
    return _IngestBatch(
        parsed_df.select(
            *ID_PAIR_COLUMNS,
            *detail_exprs,
            timestamp_literal(run_time).alias("ingest_timestamp"),
            *DATE_PARTS,
        ),
        record_count or 0,
    )


def _has_any_id_column() -> Column:
    return array_contains("column_names", VENDOR_ID) | array_contains(
        "column_names", ERP_NUMBER
    )


def _collect_header_names(latest_df: DataFrame, dialect: Dialect) -> list[str]:
    """Return the distinct column names in ``headers``, ordered by their leftmost position.

    This includes the headers of files whose records were all removed by deduplication.
    """
    headers_df = latest_df.select(explode("headers").alias("header")).distinct()
    names_df = headers_df.select(
        posexplode(parse_header_names(col("header"), dialect)).alias("position", "name")
    )
    return [
        name
        for name, _ in sorted(
            names_df.groupBy("name").min("position").collect(),
            key=lambda row: row[::-1],
        )
    ]
