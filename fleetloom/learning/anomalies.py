"""Multivariate anomaly scoring and ranking of landing records.

Features are a record's raw measures plus derived ones, such as range per kWh. Baselines are learned per model and power
supply, so a large fuel tank is normal for a diesel van but anomalous for an electric car.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    asinh,
    coalesce,
    col,
    concat_ws,
    datediff,
    desc,
    element_at,
    greatest,
    hypot,
    lit,
    nullifzero,
    regexp_substr,
    signum,
    transform,
    when,
    zip_with,
)

from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import is_blank
from fleetloom.learning.peers import percentile_with_min_count, with_peer_statistics
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.ordered import add_global_row_number
from fleetloom.vehicles.schema import RECENCY_COLUMNS
from fleetloom.vehicles.staging import conform_records

PEER_GROUPINGS = (
    ("vehicle_type", "model", "drive"),
    ("vehicle_type", "drive"),
    ("drive",),
    (),
)
MIN_VEHICLES = 12

# Floor on the log-scale spread: values this close to the median are normal even if the peer group has zero variance.
MIN_SPREAD = 0.25


def rank_anomalies(landing: DataFrame) -> DataFrame:
    """Return each distinct record with its ``anomaly_score``, 1-based ``review_rank`` and ``oddest_trait``.

    A feature's deviation is 1 at its peer group's 5th or 95th percentile. The score is the L2 norm of the deviations,
    and ``oddest_trait`` names the feature with the largest one.
    """
    records_df = conform_records(landing)
    features = _feature_columns()
    # Deduplicate by vehicle so that repeated deliveries don't bias the baselines.
    vehicles_df = _describe(
        keep_latest(records_df, ["vehicle_key"], RECENCY_COLUMNS), features.values()
    )
    baselines = {
        name: percentile_with_min_count(
            col("traits")[index], [0.05, 0.5, 0.95], MIN_VEHICLES
        )
        for index, name in enumerate(features)
    }
    with_stats_df = with_peer_statistics(
        _describe(records_df, features.values()), vehicles_df, PEER_GROUPINGS, baselines
    )

    deviations = col("deviations")
    max_deviation = array_max("deviations")
    top_feature = element_at(
        lit(list(features)), array_position(deviations, max_deviation).cast("int")
    )
    scored_df = with_stats_df.withColumn(
        "deviations", zip_with("traits", array(*baselines), _deviation)
    ).select(
        "record_id",
        "vehicle_key",
        "model",
        aggregate(deviations, lit(0.0), lambda acc, x: hypot(acc, x)).alias(
            "anomaly_score"
        ),
        when(max_deviation > 0, top_feature).alias("oddest_trait"),
    )
    return add_global_row_number(
        scored_df.distinct(), [desc("anomaly_score"), "record_id"], "review_rank"
    )


def _feature_columns() -> dict[str, Column]:
    age_years = datediff("ingest_timestamp", "vehicle_date") / 365.25
    odometer_decrease_km = col("initial_odometer").cast("bigint") - col("last_odometer")
    measures = (
        "tank_capacity",
        "battery_capacity",
        "co2",
        "wltp_range",
        "max_power_ac",
        "max_power_dc",
    )
    return {
        **{name: col(name) for name in measures},
        "horse_power": regexp_substr("horse_power", lit(r"\d{1,9}")).cast("int"),
        "age_years": age_years,
        "km_per_kwh": col("wltp_range") / nullifzero("battery_capacity"),
        "thousand_km_per_year": when(
            age_years >= 0, col("last_odometer") / 1000 / (age_years + 1)
        ),
        "thousand_km_lost": greatest(odometer_decrease_km / 1000, lit(0)),
    }


def _describe(df: DataFrame, features: Iterable[Column]) -> DataFrame:
    """Return each record's peer group columns and its log-scaled features in a ``traits`` array."""
    raw_values = evaluate_once(array(*(feature.cast("double") for feature in features)))
    features_df = df.withColumn("values", raw_values).withColumn(
        "traits", transform("values", _signed_log)
    )
    return features_df.withColumn("drive", _drive_type()).select(
        "record_id", "vehicle_key", *PEER_GROUPINGS[0], "traits"
    )


def _drive_type() -> Column:
    """Return the power supply or, if blank, a label based on tank and battery presence so peers stay comparable."""
    storage_types = (
        when(col(f"{storage}_capacity") > 0, storage) for storage in ("tank", "battery")
    )
    return when(is_blank("power_supply"), concat_ws(" and ", *storage_types)).otherwise(
        col("power_supply")
    )


def _signed_log(value: Column) -> Column:
    """Apply a log-like transform defined for all reals. Spark's asinh() alone is infinite for large negative values."""
    return signum(value) * asinh(F.abs(value))


def _deviation(trait: Column, norm: Column) -> Column:
    """Return a feature's distance from the peer median, scaled by the spread on that side; 0 if either is null."""
    p05, median, p95 = norm[0], norm[1], norm[2]
    spread = when(trait > median, p95 - median).otherwise(median - p05)
    return coalesce(F.abs(trait - median) / greatest(spread, lit(MIN_SPREAD)), lit(0.0))
