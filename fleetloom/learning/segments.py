"""Segment companies by fleet composition."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from fleetloom.functions.text import is_blank, tidy_code
from fleetloom.storage.workspace import checkpoint
from fleetloom.vehicles.schema import PLUG_IN_SUPPLIES

SHARE_COLUMNS = ("plug_in_share", "van_share", "truck_share", "leased_share")
NUM_SEGMENTS = 4
NUM_RESTARTS = 3
PROFILES_PER_TASK = 100_000


def compute_fleet_shares(staged_df: DataFrame) -> DataFrame:
    """Return each company's vehicle count and its shares of plug-in vehicles, vans, trucks and leased vehicles."""
    vehicle_type = tidy_code("vehicle_type")
    is_plug_in = tidy_code("power_supply").isin(*PLUG_IN_SUPPLIES)
    conditions = (
        is_plug_in,
        vehicle_type == "VAN",
        vehicle_type == "TRUCK",
        ~is_blank("leasing_company"),
    )
    shares = (
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    )
    return (
        staged_df.dropna(subset="company_id")
        .groupBy("company_id")
        .agg(count("*").alias("vehicles"), *shares)
    )


def segment_fleets(staged_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return :func:`compute_fleet_shares` with a k-means ``segment``, numbered from least to most electrified."""
    companies_df = checkpoint(compute_fleet_shares(staged_df)).withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )
    num_companies = companies_df.count()
    if not num_companies:
        return companies_df.drop("features").withColumn("segment", lit(0))

    model = _fit_best_kmeans(
        companies_df, num_segments, math.ceil(num_companies / PROFILES_PER_TASK)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        model.transform(companies_df)
        .withColumn("segment", segment_ids[col("prediction")])
        .drop("features", "prediction")
    )


def _fit_best_kmeans(
    companies_df: DataFrame, num_segments: int, num_partitions: int
) -> KMeansModel:
    """Fit k-means to the distinct profiles, weighted by company count, and return the lowest-cost restart.

    K-means samples its initial centroids per partition, so partitioning and sort order are fixed for reproducibility.
    """
    profiles_df = companies_df.groupBy(*SHARE_COLUMNS).agg(
        count("*").alias("companies")
    )
    partitioned_df = profiles_df.repartition(
        num_partitions, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    points_df = checkpoint(
        partitioned_df.select(
            array_to_vector(array(*SHARE_COLUMNS)).alias("features"), "companies"
        )
    )
    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, weightCol="companies", solver="row")
    models = (k_means.setSeed(seed).fit(points_df) for seed in range(NUM_RESTARTS))
    return min(models, key=lambda model: model.summary.trainingCost)
