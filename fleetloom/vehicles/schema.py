"""Schemas and column mappings for the vehicle feed."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from fleetloom.functions.dates import DATE_PARTS, date_from_parts
from fleetloom.functions.text import composite_key
from fleetloom.operators.conform import (
    FieldMapping,
    CompositeKey,
    FieldType,
    source_schema,
    target_schema,
)
from fleetloom.storage.partitioned import PartitionedFolder

# Source columns from the vehicle register: landing name, warehouse name and the type to parse the value as.
SOURCE_FIELDS = (
    FieldMapping("companyid", "company_id", FieldType.STRING),
    FieldMapping("companybrand", "company_brand", FieldType.STRING),
    FieldMapping("model", "model", FieldType.STRING),
    FieldMapping("registrationnumber", "registration_number", FieldType.STRING),
    FieldMapping("tankcapacity", "tank_capacity", FieldType.INT),
    FieldMapping("batterycapacity", "battery_capacity", FieldType.INT),
    FieldMapping("initialodometer", "initial_odometer", FieldType.INT),
    FieldMapping("lastodometer", "last_odometer", FieldType.INT),
    FieldMapping("leasingstartdate", "leasing_start_date", FieldType.EPOCH_MILLIS),
    FieldMapping("vehicledate", "vehicle_date", FieldType.EPOCH_MILLIS),
    FieldMapping("vehicletype", "vehicle_type", FieldType.STRING),
    FieldMapping("euregistered", "eu_registered", FieldType.STRING),
    FieldMapping("code", "code", FieldType.STRING),
    FieldMapping("creationdate", "creation_date", FieldType.TIMESTAMP),
    FieldMapping("lastmodifieddate", "last_modified_date", FieldType.TIMESTAMP),
    FieldMapping("co2", "co2", FieldType.INT),
    FieldMapping("powersupply", "power_supply", FieldType.STRING),
    FieldMapping("chassisnumber", "chassis_number", FieldType.STRING),
    FieldMapping("horsepower", "horse_power", FieldType.STRING),
    FieldMapping("targetconsumption", "target_consumption", FieldType.STRING),
    FieldMapping("leasingcompany", "leasing_company", FieldType.STRING),
    FieldMapping("leasingcontractref", "leasing_contract_ref", FieldType.STRING),
    FieldMapping("wltprange", "wltp_range", FieldType.INT),
    FieldMapping("connectortype", "connector_type", FieldType.STRING),
    FieldMapping("maxpowerac", "max_power_ac", FieldType.INT),
    FieldMapping("maxpowerdc", "max_power_dc", FieldType.INT),
)
SOURCE_COLUMNS = tuple(field.source for field in SOURCE_FIELDS)
MEASURE_FIELDS = tuple(field for field in SOURCE_FIELDS if field.kind is FieldType.INT)

# Ingestion metadata: a record ID assigned on arrival, the ingest timestamp and the delivery date parts.
RECORD_ID = FieldMapping("record_id", "record_id", FieldType.BIGINT)
INGEST_TIMESTAMP = FieldMapping(
    "ingest_timestamp", "ingest_timestamp", FieldType.TIMESTAMP
)
DATE_FIELDS = tuple(FieldMapping(name, name, FieldType.INT) for name in DATE_PARTS)

COLUMN_MAP = (RECORD_ID, *SOURCE_FIELDS, INGEST_TIMESTAMP, *DATE_FIELDS)
VEHICLE_KEY = CompositeKey("vehicle_key", ("companyid", "code"))

# Sort order for deduplication: a vehicle's latest record is the one that sorts highest on these columns.
RECENCY_COLUMNS = (*DATE_PARTS, "record_id")

# Power supply types of vehicles that need a charging point.
PLUG_IN_SUPPLIES = ("ELECTRIC", "PLUGIN_HYBRID")

LANDING_SCHEMA = source_schema(COLUMN_MAP)
STAGING_SCHEMA = StructType(
    [
        StructField(VEHICLE_KEY.name, StringType()),
        *target_schema([*SOURCE_FIELDS, INGEST_TIMESTAMP]),
    ]
)


def vehicle_key() -> Column:
    """Return the composite vehicle key of a landing record."""
    return composite_key(*VEHICLE_KEY.parts)


def delivery_date() -> Column:
    """Return the delivery date of a landing record, or null if its date parts don't form a valid date."""
    return date_from_parts(*map(col, DATE_PARTS))


def landing_folder(spark: SparkSession, path: str) -> PartitionedFolder:
    """Return the vehicle landing folder at ``path``, partitioned by delivery date."""
    return PartitionedFolder(spark, path, LANDING_SCHEMA, DATE_PARTS)
