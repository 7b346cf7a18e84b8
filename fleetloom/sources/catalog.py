"""Register a Parquet folder as a catalog table and keep the table in sync with the folder."""

import json
import logging
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fleetloom.functions.text import quote_name
from fleetloom.sources.parquet import read_by_schema
from fleetloom.storage.files import Folder

log = logging.getLogger(__name__)

TABLE_PREFIX = "table_"
# Table property that records whether any column has conflicting types across files.
MIXED_TYPES_PROPERTY = "fleetloom.mixed_types"


def build_table_name(
    folder: str, prefix: str = TABLE_PREFIX, database: str | None = None
) -> str:
    """Build a table name from the prefix and the folder's base name, replacing invalid characters with underscores."""
    name = re.sub(
        r"\W", "_", prefix + posixpath.basename(folder.rstrip("/")), flags=re.ASCII
    ).lower()
    return f"{quote_name(database)}.{name}" if database else name


def resolve_source_folder(spark: SparkSession, source: str) -> str:
    """Return the location of a catalog table. A ``source`` containing a slash is a path and is returned unchanged."""
    if "/" in source:
        return source
    metadata = _describe_table(spark, source)
    if "location" not in metadata:
        raise ValueError(f"{source} has no folder whose files could be told apart")
    return metadata["location"]


def read_source_by_schema(
    spark: SparkSession, source: str, if_empty: StructType | None = None
) -> list[DataFrame]:
    """Read a catalog table, or a folder if ``source`` has a slash. Return several DataFrames if file schemas conflict."""
    if (
        "/" in source
        or _describe_table(spark, source)
        .get("table_properties", {})
        .get(MIXED_TYPES_PROPERTY)
        == "true"
    ):
        return read_by_schema(
            spark, resolve_source_folder(spark, source), if_empty=if_empty
        )
    return [spark.table(source)]


def crawl(
    spark: SparkSession,
    folder: str,
    prefix: str = TABLE_PREFIX,
    database: str | None = None,
    expected: StructType | None = None,
) -> str:
    """Register ``folder`` as an external table, or update its existing table, and return the table name.

    Every crawl rescans the whole folder and picks up new columns, partitions and files. No data is copied.
    Partition values stay strings to preserve leading zeros. ``expected`` is the schema to use while there are no files.

    A column with conflicting types across files is logged and registered with its type in the oldest file. Until the
    folder is migrated, Spark may fail to read that column through the table; use :func:`read_source_by_schema` instead.
    """
    root = Folder(spark, folder)
    name = build_table_name(root.uri, prefix, database)
    partition_columns = _infer_partition_columns(root)
    inferred_columns, mixed_type_columns = _infer_columns(spark, root.uri, expected)
    columns = [
        column for column in inferred_columns if column.name not in partition_columns
    ]
    table_comment = f"crawled from {root.uri}"

    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description != table_comment:
            raise ValueError(f"the table {name} exists and wasn't {table_comment}")
        if _registered_partition_columns(
            spark, name
        ) != partition_columns or _has_type_changes(spark, name, columns):
            # The table is external, so this only drops its metadata.
            spark.sql(f"DROP TABLE {name}")
    if spark.catalog.tableExists(name):
        _add_new_columns(spark, name, columns)
    else:
        schema = StructType(
            [
                *columns,
                *(StructField(column, StringType()) for column in partition_columns),
            ]
        )
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(map(quote_name, partition_columns))})"
            if partition_columns
            else ""
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_ddl} LOCATION :location COMMENT :origin",
            args={"location": root.uri, "origin": table_comment},
        )
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{MIXED_TYPES_PROPERTY}' = {bool(mixed_type_columns)})"
    )
    if mixed_type_columns:
        log.warning(
            "the files of %s have several types for %s",
            name,
            ", ".join(mixed_type_columns),
        )
    if partition_columns:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    log.info("%s is %s", name, table_comment)
    return name


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()[0])


def _infer_columns(
    spark: SparkSession, folder: str, expected: StructType | None
) -> tuple[list[StructField], list[str]]:
    """Return each column as defined in the oldest file containing it, and the names of columns with conflicting types."""
    columns = [
        column
        for df in read_by_schema(spark, folder, if_empty=expected)
        for column in df.schema
    ]
    first_seen: dict[str, StructField] = {}
    for column in columns:
        first_seen.setdefault(column.name.lower(), column)
    conflicts = {
        column.name.lower()
        for column in columns
        if column.dataType != first_seen[column.name.lower()].dataType
    }
    return list(first_seen.values()), sorted(conflicts)


def _infer_partition_columns(root: Folder) -> list[str]:
    """Infer partition columns from the first ``name=value`` directory path. Spark rejects inconsistent layouts."""
    columns, directory = [], ""
    while partition_dirs := [name for name in root.names(directory) if "=" in name]:
        columns.append(partition_dirs[0].partition("=")[0])
        directory = posixpath.join(directory, partition_dirs[0])
    return columns


def _registered_partition_columns(spark: SparkSession, table_name: str) -> list[str]:
    return [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ]


def _has_type_changes(
    spark: SparkSession, table_name: str, columns: list[StructField]
) -> bool:
    existing_types = {
        column.name.lower(): column.dataType
        for column in spark.table(table_name).schema
    }
    return any(
        existing_types.get(column.name.lower(), column.dataType) != column.dataType
        for column in columns
    )


def _add_new_columns(
    spark: SparkSession, table_name: str, columns: list[StructField]
) -> None:
    existing_names = {column.lower() for column in spark.table(table_name).columns}
    new_columns = [
        column for column in columns if column.name.lower() not in existing_names
    ]
    if new_columns:
        spark.sql(
            f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
        )
