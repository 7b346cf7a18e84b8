"""Estimate the electric range of vehicles with a battery.

Range is battery capacity times efficiency in km per kWh, which depends on the vehicle model. Efficiency is estimated as
the median, which is robust to outliers, of the most specific peer group with enough training examples.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, percentile_approx, when

from fleetloom.learning.holdout import EvaluationResult, is_held_out
from fleetloom.learning.peers import percentile_with_min_count, with_peer_statistics

log = logging.getLogger(__name__)

PEER_GROUPINGS = (
    ("vehicle_type", "model"),
    ("company_brand", "model"),
    ("vehicle_type",),
)
MIN_EXAMPLES = 3

# An estimate above this multiple of the 99th percentile of known ranges indicates an incorrect battery capacity.
IMPLAUSIBLE_FACTOR = 1.5


def predict_range(staged: DataFrame) -> EvaluationResult:
    """Estimate the range of every vehicle with a battery, and measure the mean absolute error on held-out vehicles."""
    wltp_range = col("wltp_range")
    vehicles_df = staged.filter("battery_capacity > 0").withColumn(
        "known_range", when(wltp_range > 0, wltp_range)
    )
    known_range = col("known_range")
    vehicles_df = vehicles_df.withColumn(
        "held_out", known_range.isNotNull() & is_held_out("vehicle_key")
    )
    train_df = vehicles_df.filter(known_range.isNotNull() & ~col("held_out"))

    km_per_kwh = known_range / col("battery_capacity")
    global_stats_df = train_df.agg(
        percentile_approx(km_per_kwh, 0.5), percentile_approx(known_range, [0.5, 0.99])
    )
    global_km_per_kwh, range_percentiles = global_stats_df.first()
    output_cols = ("vehicle_key", "known_range", "held_out")
    if global_km_per_kwh is None:
        return EvaluationResult(
            vehicles_df.selectExpr(*output_cols, "double(NULL) AS predicted_range"),
            None,
            None,
        )

    median_range, p99_range = range_percentiles
    peer_aggs = {"km_per_kwh": percentile_with_min_count(km_per_kwh, 0.5, MIN_EXAMPLES)}
    efficiency_df = with_peer_statistics(
        vehicles_df, train_df, PEER_GROUPINGS, peer_aggs
    )
    estimate = col("battery_capacity") * coalesce("km_per_kwh", lit(global_km_per_kwh))
    predicted_range = when(
        estimate <= IMPLAUSIBLE_FACTOR * p99_range, estimate
    ).otherwise(float(median_range))
    scored_df = efficiency_df.select(
        *output_cols, predicted_range.alias("predicted_range")
    )

    mae_aggs = (
        avg(F.abs(known_range - prediction))
        for prediction in (col("predicted_range"), median_range)
    )
    mae, baseline = scored_df.filter("held_out").agg(*mae_aggs).first()
    log.info(
        "electric range: held-out error %s km, against %s km for always guessing %s",
        mae,
        baseline,
        median_range,
    )
    return EvaluationResult(scored_df, mae, baseline)
