"""Profiling queries for the vehicle landing data, each run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from fleetloom.functions.text import tidy_code
from fleetloom.profiling import sketches
from fleetloom.storage.snapshot import write_and_read_back
from fleetloom.vehicles.dataset import LANDING, read_all_deliveries
from fleetloom.vehicles.deliveries import get_dated_records
from fleetloom.vehicles.schema import MEASURE_FIELDS, SOURCE_COLUMNS, vehicle_key

IDENTIFIER_COLUMNS = ("vehicle_key", "companyid", "registrationnumber", "chassisnumber")
HEAVY_HITTER_SHARE = 0.0015


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column, to size warehouse columns and detect constant or empty ones."""
    return sketches.profile_columns(LANDING.read(spark, data_dir), SOURCE_COLUMNS)


def approx_fleet_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery, rolling 90-day and cumulative distinct vehicles from one stored sketch per delivery."""
    records_df = get_dated_records(read_all_deliveries(spark, data_dir))
    sketches_df = write_and_read_back(
        sketches.build_daily_sketches(records_df, "delivery_date", "vehicle_key"),
        "delivery_summaries",
    )
    return sketches.estimate_distinct_counts(
        sketches_df, "delivery_date", days=90
    ).withColumnsRenamed(
        {
            "on_day": "vehicles_in_delivery",
            "recently": "vehicles_90_days",
            "ever": "vehicles_ever",
        }
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each numeric column per vehicle type, as a basis for validation thresholds."""
    vehicle_type = coalesce(tidy_code("vehicletype"), lit("UNKNOWN"))
    landing_df = LANDING.read(spark, data_dir).withColumn("vehicle_type", vehicle_type)
    return sketches.estimate_quantiles(
        landing_df, "vehicle_type", [field.source for field in MEASURE_FIELDS]
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find heavy-hitter identifiers (e.g. pool codes, placeholders) that cause skew and merge unrelated vehicles."""
    landing_df = LANDING.read(spark, data_dir).withColumn("vehicle_key", vehicle_key())
    return sketches.find_heavy_hitters(landing_df, IDENTIFIER_COLUMNS, share)
