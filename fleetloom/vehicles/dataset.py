"""Definitions and readers for the vehicle tables in a dataset."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.sources.dataset import DatasetTable
from fleetloom.vehicles.schema import LANDING_SCHEMA, STAGING_SCHEMA

LANDING = DatasetTable("vehicle_landing", LANDING_SCHEMA)
EARLY_LANDING = DatasetTable("vehicle_landing_early")
TEXT_UPLOADS = DatasetTable("vehicle_landing_text")
STAGING = DatasetTable("vehicle_staging", STAGING_SCHEMA)


def get_landing_locations(data_dir: str) -> list[str]:
    """Return the landing paths for the old and new schema versions."""
    return [EARLY_LANDING.location(data_dir), LANDING.location(data_dir)]


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries of both schema versions into one DataFrame; columns missing from the old schema are null."""
    return spark.read.schema(LANDING_SCHEMA).parquet(*get_landing_locations(data_dir))
