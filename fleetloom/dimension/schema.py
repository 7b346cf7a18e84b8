"""Schemas and SCD configuration for the vehicle dimension."""

from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetloom.operators.scd import DimensionSpec
from fleetloom.vehicles.schema import STAGING_SCHEMA

# Start of the dimension's history. Older records have their valid_from clamped to this date.
HISTORY_START = datetime(2026, 3, 1)

VEHICLES = DimensionSpec(
    key="vehicle_key",
    modified="last_modified_date",
    created="creation_date",
    loaded="ingest_timestamp",
    floor=HISTORY_START,
)

DIMENSION_SCHEMA = StructType(
    [
        *STAGING_SCHEMA,
        StructField("valid_from", TimestampNTZType()),
        StructField("valid_to", TimestampNTZType()),
        StructField("is_current", BooleanType()),
    ]
)

KEY_MAP_SCHEMA = StructType([DIMENSION_SCHEMA[name] for name in VEHICLES.version]).add(
    "version_id", LongType()
)
