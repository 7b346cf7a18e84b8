"""Queries that train a model on a dataset directory and apply it to the same data. Holdout scores are logged."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.learning.anomalies import rank_anomalies
from fleetloom.learning.duplicates import find_duplicates
from fleetloom.learning.electric_range import predict_range
from fleetloom.learning.power_supply import predict_power_supply
from fleetloom.learning.segments import segment_fleets
from fleetloom.vehicles.dataset import LANDING, STAGING


def learned_power_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged vehicle's power supply from the legacy columns, for imputing missing values."""
    return predict_power_supply(STAGING.read(spark, data_dir)).rows


def learned_wltp_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the electric range of each staged vehicle with a battery."""
    return predict_range(STAGING.read(spark, data_dir)).rows


def learned_fleet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer companies by fleet composition, for planning charging offers."""
    return segment_fleets(STAGING.read(spark, data_dir))


def learned_record_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all landing records by how anomalous they are for their vehicle model, for review before staging."""
    return rank_anomalies(LANDING.read(spark, data_dir))


def learned_duplicate_vehicles(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Find key pairs that are likely the same vehicle despite missing or mismatched chassis numbers and plates."""
    return find_duplicates(DIMENSION.read(spark, data_dir), min_probability)
