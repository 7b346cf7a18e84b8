"""Data quality checks that run on station drop files before ingestion.

``lines_df`` holds the files' non-blank lines, including headers. It comes from ``split_lines`` for files stored as rows,
or from ``DropFolder.filled_lines``, which splits large files across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    bool_and,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    nullif,
    nullifzero,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from fleetloom.functions.dates import (
    DATE_PARTS,
    date_from_string_parts,
    extract_path_date_parts,
)
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import is_blank
from fleetloom.operators.joins import join_null_safe
from fleetloom.sources.drop_files import get_field_value, with_records
from fleetloom.stations.schema import ERP_NUMBER, ID_PAIR_COLUMNS, VENDOR_ID
from fleetloom.storage.refresh import RefreshTarget
from fleetloom.storage.workspace import materialize

_COUNT_COLUMNS = ("record_count", "ragged_records", "distinct_pairs")


def discover_columns(lines_df: DataFrame) -> DataFrame:
    """Profile each header column: file count, position range, arrival range, non-empty value count and maximum length.

    If a header repeats a column name, only its first occurrence is counted.
    """
    cells_df = lines_df.select(
        "*", posexplode("column_names").alias("index", "column_name")
    )
    cells_df = cells_df.filter(
        "column_name <> '' AND array_position(column_names, column_name) = index + 1"
    )
    value_length = when(~col("is_header"), length(get("fields", "index")))
    return cells_df.groupBy("column_name").agg(
        count_if("is_header").alias("file_count"),
        (F.min("index") + 1).alias("min_position"),
        (F.max("index") + 1).alias("max_position"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        count_if(value_length > 0).alias("filled_values"),
        nullifzero(F.max(value_length)).alias("max_length"),
    )


def manifest(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its date, record counts, status, and any earlier file with the same ``file_text``.

    Each file is summarized in the task that reads it. Duplicates are found by digest, so file contents are never shuffled.
    """
    ragged_records = F.filter(
        "records", lambda record: size(record) != size("column_names")
    )
    arrays_to_count = (
        "records",
        ragged_records,
        array_distinct(transform("records", _serialize_id_pair)),
    )
    counts = (
        size(array).cast("bigint").alias(name)
        for name, array in zip(_COUNT_COLUMNS, arrays_to_count)
    )
    check_columns = _has_both_id_columns().alias("has_ids"), sha2(
        "file_text", 256
    ).alias("digest")
    return _classify_files(
        with_records(files_df).select(
            "file_path", "arrived_at", *counts, *check_columns
        )
    )


def build_manifest_from_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Build the :func:`manifest` for files of any size from their lines. ``files_df`` has ``file_path`` and ``arrived_at``.

    Duplicates have the same lines at the same line numbers, regardless of line endings, byte order mark or compression.
    """
    is_record = ~col("is_header")
    hashes = (
        bit_xor(xxhash64(lit(seed), "line_number", "raw_line")) for seed in range(2)
    )
    file_stats_df = lines_df.groupBy("file_path").agg(
        count_if(is_record).alias("record_count"),
        count_if(is_record & (size("fields") != size("column_names"))).alias(
            "ragged_records"
        ),
        count_distinct(when(is_record, _serialize_id_pair(col("fields")))).alias(
            "distinct_pairs"
        ),
        bool_and(_has_both_id_columns()).alias("has_ids"),
        concat_ws(":", *hashes).alias("digest"),
    )
    return _classify_files(
        files_df.join(file_stats_df, "file_path", "left").fillna(0, _COUNT_COLUMNS)
    )


def quarantine_lines(
    lines_df: DataFrame, quarantine: RefreshTarget, accepted: RefreshTarget
) -> None:
    """Write invalid lines to ``quarantine`` with their location and reason, and all other records to ``accepted``.

    ``lines_df`` must include the date parts from the file path. Accepted records keep those, along with their ID pair,
    all their ``fields`` and their file's ``column_names``.
    """
    checked_df = (
        lines_df.filter("NOT is_header")
        .withColumns({name: get_field_value(name) for name in ID_PAIR_COLUMNS})
        .withColumn("reason", evaluate_once(_rejection_reason()))
    )
    keys = ("file_path", "line_number")
    quarantine.replace(
        checked_df.filter("reason IS NOT NULL").select(*keys, "raw_line", "reason")
    )
    accepted.replace(
        checked_df.filter("reason IS NULL").select(
            *keys, *ID_PAIR_COLUMNS, *DATE_PARTS, "column_names", "fields"
        )
    )


def _classify_files(file_stats_df: DataFrame) -> DataFrame:
    """Build the manifest from per-file counts, ``digest`` and ``has_ids``, which is null for files without a header."""
    path_date = date_from_string_parts(*extract_path_date_parts("file_path").values())
    files_df = materialize(
        file_stats_df.withColumn("path_date", path_date), "drop_files"
    )
    originals_df = files_df.groupBy("digest").agg(
        F.min(struct("arrived_at", "file_path")).alias("original")
    )
    copy_of = when(col("record_count") > 0, nullif("original.file_path", "file_path"))
    status = (
        when(col("has_ids").isNull(), "empty")
        .when(~col("has_ids"), "missing_key_column")
        .when(col("record_count") == 0, "no_records")
        .when(col("path_date").isNull(), "undated")
        .otherwise("ok")
    )
    joined_df = join_null_safe(files_df, originals_df, ["digest"])
    return joined_df.select(
        "file_path",
        "path_date",
        *_COUNT_COLUMNS,
        copy_of.alias("copy_of"),
        status.alias("status")
    )


def _has_both_id_columns() -> Column:
    return array_contains("column_names", VENDOR_ID) & array_contains(
        "column_names", ERP_NUMBER
    )


def _serialize_id_pair(fields: Column) -> Column:
    """Join both IDs with a newline. ``array_distinct`` hashes strings, whereas it would compare structs pairwise."""
    return array_join(
        F.array(*(get_field_value(name, fields) for name in ID_PAIR_COLUMNS)),
        "\n",
        null_replacement="",
    )


def _rejection_reason() -> Column:
    field_count_diff = size("fields") - size("column_names")
    is_vendor_id_padded, is_erp_number_padded = (
        trim(name) != col(name) for name in ID_PAIR_COLUMNS
    )
    return (
        when(col("raw_line") == col("header"), "repeated_header")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(is_blank(VENDOR_ID) | is_blank(ERP_NUMBER), "missing_id")
        .when(is_vendor_id_padded | is_erp_number_padded, "padded_id")
    )
