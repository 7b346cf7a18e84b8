"""Sales reports on fuel card misuse and vehicle energy consumption."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullifzero,
    when,
)

from fleetloom.dimension.schema import VEHICLES
from fleetloom.functions.text import tidy_code
from fleetloom.operators.ordered import lag_scan, apply_window_scans
from fleetloom.sales.facts import (
    find_hot_vehicle_keys,
    clean_sales,
    with_vehicle_version,
)
from fleetloom.sales.schema import KILOWATT_HOURS, LITRES, additive_measures
from fleetloom.stations.schema import VENDOR_ID
from fleetloom.storage.workspace import materialize
from fleetloom.vehicles.deliveries import compute_odometer_deltas

# A vehicle should never need to refuel at two different stations within this interval.
MIN_TRAVEL_TIME = timedelta(minutes=30)
FUEL_ONLY_SUPPLIES = ("PETROL", "DIESEL", "GAS", "HYBRID")


def detect_suspected_misuse(
    sales_df: DataFrame,
    dimension_df: DataFrame,
    min_travel_time: timedelta = MIN_TRAVEL_TIME,
) -> DataFrame:
    """Return one row per sale and triggered rule, evaluated against the vehicle version valid at the time of sale.

    Refunds and sales without a vehicle key or timestamp are excluded. A rule that evaluates to null is not triggered.
    """
    purchases_df = clean_sales(sales_df.filter("quantity_milli > 0")).dropna(
        subset=[VEHICLES.key, "sold_at"]
    )
    purchases_df = materialize(purchases_df, "sales")
    hot_keys = find_hot_vehicle_keys(purchases_df, dimension_df)
    enriched_df = with_vehicle_version(
        purchases_df,
        dimension_df,
        ["power_supply", "tank_capacity", "battery_capacity"],
        hot_keys,
    )
    scans = {"before": lag_scan("sold_at", VENDOR_ID)}
    enriched_df = apply_window_scans(
        enriched_df, VEHICLES.key, ["sold_at", "sale_id"], scans, hot=hot_keys
    )

    is_fuel = tidy_code("unit") == LITRES
    is_electricity = tidy_code("unit") == KILOWATT_HOURS
    power_supply = tidy_code("power_supply")
    capacity = (
        when(is_fuel, col("tank_capacity"))
        .when(is_electricity, col("battery_capacity"))
        .cast("long")
    )
    within_travel_time = col("sold_at") <= col("before.sold_at") + lit(min_travel_time)
    rules = {
        "no_valid_version": col("matches") == 0,
        "wrong_energy": (is_fuel & (power_supply == "ELECTRIC"))
        | (is_electricity & power_supply.isin(*FUEL_ONLY_SUPPLIES)),
        "over_capacity": (capacity > 0) & (col("quantity_milli") > 1000 * capacity),
        "two_stations": within_travel_time
        & (col("before")[VENDOR_ID] != col(VENDOR_ID)),
    }
    triggered_rule = explode(
        array_compact(
            array(*(when(condition, name) for name, condition in rules.items()))
        )
    )
    return enriched_df.select(
        "sale_id",
        triggered_rule.alias("rule_name"),
        VEHICLES.key,
        "sold_at",
        "amount_cents",
    )


def compute_energy_consumption(sales_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Compute fuel, electricity and cost per distance by vehicle and month, from sales between valid odometer readings.

    Sales are pre-aggregated by day before the range join to the odometer intervals, so the work for any one key is
    bounded by the number of calendar days.
    """
    measures = additive_measures("cost_cents")
    month_keys = [VEHICLES.key, "month_start"]
    sales_by_day = clean_sales(sales_df).groupBy(
        col(VEHICLES.key).alias("buyer"), col("sold_at").cast("date").alias("day")
    )
    daily_df = sales_by_day.agg(
        *(F.sum(amount).alias(name) for name, amount in measures.items())
    )
    join_condition = expr(
        "buyer = vehicle_key AND accepted AND since <= day AND day < until"
    )
    sales_by_interval = (
        compute_odometer_deltas(landing_df)
        .join(daily_df, join_condition, "left")
        .groupBy(*month_keys, "until", "distance_km")
    )
    interval_totals_df = sales_by_interval.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in measures)
    )
    monthly_df = interval_totals_df.groupBy(*month_keys).agg(
        *(F.sum(name).alias(name) for name in ("distance_km", *measures))
    )

    distance = when(col("sale_count") > 0, nullifzero("distance_km"))
    return monthly_df.withColumns(
        {
            "litres_per_100km": col("millilitres") / (10 * distance),
            "kwh_per_100km": col("watt_hours") / (10 * distance),
            "cents_per_km": col("cost_cents") / distance,
        }
    )
