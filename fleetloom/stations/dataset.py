"""The station tables of a dataset, and helpers to build the drop and landing folders they represent."""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetloom.functions.paths import listable_path
from fleetloom.sources.dataset import DatasetTable
from fleetloom.sources.drop_folder import restore_files
from fleetloom.stations.schema import (
    FILE_SCHEMA,
    LANDING_SCHEMA,
    PUBLISHED_SCHEMA,
    landing_folder,
)
from fleetloom.storage.partitioned import PartitionedFolder
from fleetloom.storage.workspace import new_workspace_path, unique_name

DROP_FILES = DatasetTable("station_drop_files", FILE_SCHEMA)
LANDING = DatasetTable("station_landing", LANDING_SCHEMA)
PUBLISHED = DatasetTable("station_published", PUBLISHED_SCHEMA)

# Default run timestamp for jobs that run on a dataset.
RUN_TIME = datetime(2026, 11, 30)


def read_escaped_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's drop files, escaping path characters that would hide them from a folder listing."""
    return DROP_FILES.read(spark, data_dir).withColumn(
        "file_path", listable_path(col("file_path"))
    )


def create_drop_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's drop files to a new folder and return its path."""
    path = new_workspace_path(spark, "inbound")
    restore_files(read_escaped_drop_files(spark, data_dir), path)
    return path


def create_landing_folder(
    spark: SparkSession, *batches: DataFrame
) -> PartitionedFolder:
    """Create a landing folder and append the given batches to it in order."""
    landing = landing_folder(
        spark, posixpath.join(new_workspace_path(spark, "landing"), "station_mapping")
    )
    for batch_df in batches:
        landing.append(batch_df)
    return landing


def unique_table_prefix() -> str:
    """Return a unique prefix, so that a crawl can't collide with the table of another folder with the same name."""
    return unique_name("table") + "_"
