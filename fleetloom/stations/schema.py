"""Column names and schemas for the station feed."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fleetloom.functions.dates import DATE_PARTS
from fleetloom.storage.partitioned import PartitionedFolder

# The forecourt system's id and the accounting (ERP) system's number form the composite key of the mapping.
VENDOR_ID = "vendor_station_id"
ERP_NUMBER = "erp_station_number"
ID_PAIR_COLUMNS = (VENDOR_ID, ERP_NUMBER)
DETAIL_COLUMNS = ("station_name", "sales_area")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_INGEST_TIMESTAMP = StructField("ingest_timestamp", TimestampNTZType())

FILE_SCHEMA = StructType(
    [
        *_string_fields("file_path"),
        StructField("arrived_at", TimestampNTZType()),
        *_string_fields("file_text"),
    ]
)
LANDING_SCHEMA = StructType(
    [
        *_string_fields(*ID_PAIR_COLUMNS, *DETAIL_COLUMNS),
        _INGEST_TIMESTAMP,
        *_string_fields(*DATE_PARTS),
    ]
)
PUBLISHED_SCHEMA = StructType([*_string_fields(*ID_PAIR_COLUMNS), _INGEST_TIMESTAMP])


def landing_folder(spark: SparkSession, path: str) -> PartitionedFolder:
    """Return the station landing folder at ``path``, partitioned by the date in the drop file paths."""
    return PartitionedFolder(spark, path, LANDING_SCHEMA, DATE_PARTS)
