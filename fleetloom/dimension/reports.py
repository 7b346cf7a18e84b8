"""Reporting views of the vehicle dimension. All tolerate inconsistent current flags and validity intervals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from fleetloom.dimension.schema import VEHICLES
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import serial_number, tidy_code
from fleetloom.operators.components import connected_components
from fleetloom.operators.intervals import as_of_join
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.ordered import lag_scan, running_sum_scan, apply_window_scans
from fleetloom.operators.skew import find_hot_keys
from fleetloom.operators.timeline import current_rows
from fleetloom.vehicles.schema import PLUG_IN_SUPPLIES, RECENCY_COLUMNS, vehicle_key

LOOKUP_COLUMNS = ("registration_number", "power_supply", "leasing_company")


def current_snapshot(dimension_df: DataFrame) -> DataFrame:
    """Return one current row for each vehicle that has any, with its version count and earliest ``valid_from``."""
    history_stats_df = dimension_df.groupBy(VEHICLES.key).agg(
        count("*").alias("version_count"), F.min("valid_from").alias("first_valid_from")
    )
    return (
        current_rows(dimension_df, VEHICLES)
        .drop("valid_to", "is_current")
        .join(history_stats_df, VEHICLES.key)
    )


def as_of_lookup(
    landing_df: DataFrame,
    dimension_df: DataFrame,
    columns: tuple[str, ...] = LOOKUP_COLUMNS,
) -> DataFrame:
    """Join each distinct landed record to the version valid at its ingest timestamp, using the latest if several match."""
    records_df = landing_df.select(
        "record_id", vehicle_key().alias(VEHICLES.key), "ingest_timestamp"
    )
    hot_keys = find_hot_keys(
        records_df.select(VEHICLES.key).union(dimension_df.select(VEHICLES.key)),
        VEHICLES.key,
    )
    lookup_cols = [*VEHICLES.order, *columns]
    joined_df = as_of_join(
        records_df.distinct(),
        dimension_df,
        VEHICLES.key,
        "ingest_timestamp",
        "record_id",
        lookup_cols,
        hot=hot_keys,
    )
    return joined_df.withColumnRenamed("matches", "matching_versions")


def reconcile(landing_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Compare current rows with the latest landed records and return a status for each vehicle in either table."""
    records_df = landing_df.select(
        vehicle_key().alias(VEHICLES.key),
        *RECENCY_COLUMNS,
        "lastmodifieddate",
        "lastodometer",
    )
    latest_df = keep_latest(
        records_df.dropna(subset=VEHICLES.key), [VEHICLES.key], RECENCY_COLUMNS
    )
    current_row = F.max(
        when(col("is_current"), struct(*VEHICLES.order, "last_odometer"))
    )
    by_vehicle = dimension_df.dropna(subset=VEHICLES.key).groupBy(VEHICLES.key)
    current_df = by_vehicle.agg(current_row.alias("row"), count("*").alias("versions"))
    status = (
        when(col("record_id").isNull(), "not_in_landing")
        .when(col("versions").isNull(), "not_in_dimension")
        .when(col("row").isNull(), "no_current_row")
        .when(
            ~col("lastmodifieddate").eqNullSafe(col("row.last_modified_date")),
            "version_differs",
        )
        .when(
            ~col("lastodometer").eqNullSafe(col("row.last_odometer")),
            "odometer_differs",
        )
        .otherwise("in_sync")
    )
    return latest_df.join(current_df, VEHICLES.key, "full").select(
        VEHICLES.key,
        col("lastmodifieddate").alias("landed_modified"),
        col("row.last_modified_date").alias("current_modified"),
        status.alias("status"),
    )


def month_end_mix(
    dimension_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Summarize the fleet by power supply as of each month end from ``first_month`` through ``last_month``."""
    start, end = (
        trunc(lit(month.isoformat()), "month") for month in (first_month, last_month)
    )
    next_month_start = add_months("month_start", 1).cast("timestamp_ntz")
    active_df = (
        dimension_df.dropna(subset=VEHICLES.key)
        .withColumn(
            "month_start", explode(sequence(start, end, expr("INTERVAL 1 MONTH")))
        )
        .filter(
            (col("valid_from") < next_month_start)
            & (col("valid_to") >= next_month_start)
        )
    )
    mix_df = (
        keep_latest(active_df, [VEHICLES.key, "month_start"], VEHICLES.order)
        .groupBy(
            "month_start",
            coalesce(tidy_code("power_supply"), lit("UNKNOWN")).alias("power_supply"),
        )
        .agg(
            count("*").alias("vehicles"),
            count_distinct("company_id").alias("companies"),
            avg(when(col("co2") >= 0, col("co2"))).alias("mean_co2"),
        )
    )
    share = col("vehicles") / F.sum("vehicles").over(Window.partitionBy("month_start"))
    return mix_df.select(
        "month_start",
        "power_supply",
        "vehicles",
        "companies",
        share.alias("fleet_share"),
        "mean_co2",
    )


def electrification_summary(dimension_df: DataFrame) -> DataFrame:
    """Roll up plug-in vehicle counts and charging needs by company and vehicle type, with subtotals and a grand total."""
    vehicles_df = current_rows(dimension_df, VEHICLES).withColumns(
        {
            "vehicle_type": tidy_code("vehicle_type"),
            "plugs_in": tidy_code("power_supply").isin(*PLUG_IN_SUPPLIES),
        }
    )
    total_battery, total_ac_power = (
        F.sum(when(col("plugs_in") & (col(name) > 0), col(name)).otherwise(0))
        for name in ("battery_capacity", "max_power_ac")
    )
    totals_df = vehicles_df.rollup("company_id", "vehicle_type").agg(
        when(grouping_id() == 0, "type")
        .when(grouping_id() == 1, "company")
        .otherwise("total")
        .alias("grain"),
        count("*").alias("vehicles"),
        count_if("plugs_in").alias("plug_in_vehicles"),
        (count_if("plugs_in") / count("*")).alias("plug_in_share"),
        total_battery.alias("battery_kwh"),
        total_ac_power.alias("ac_power_kw"),
    )
    return totals_df.selectExpr("grain", "* EXCEPT (grain)")


def find_transfers(dimension_df: DataFrame) -> DataFrame:
    """Return one row for each transfer of a chassis number from one company to another."""
    versions_df = dimension_df.withColumn(
        "chassis", evaluate_once(serial_number("chassis_number"))
    )
    versions_df = versions_df.dropna(subset=["chassis", "vehicle_key", "company_id"])
    ownership_df = versions_df.groupBy("chassis", "company_id", "vehicle_key").agg(
        F.min("valid_from").alias("since")
    )

    is_transfer = coalesce(col("before.company_id") != col("company_id"), lit(False))
    scans = {"before": lag_scan("company_id", "vehicle_key")}, {
        "number": running_sum_scan(is_transfer.cast("int"))
    }
    order_cols = ["since", "vehicle_key", "company_id"]
    hot_keys = find_hot_keys(versions_df, "chassis")
    transfers_df = apply_window_scans(
        ownership_df, "chassis", order_cols, *scans, hot=hot_keys
    ).filter(is_transfer)
    return transfers_df.selectExpr(
        "chassis",
        "int(number) AS transfer_number",
        "before.company_id AS from_company",
        "before.vehicle_key AS from_key",
        "company_id AS to_company",
        "vehicle_key AS to_key",
        "since AS transferred_at",
    )


def find_identity_groups(dimension_df: DataFrame) -> DataFrame:
    """Group vehicle keys into connected components linked by shared chassis or registration numbers.

    Returns each key with its component's minimum key and size.
    """
    identifiers = (
        concat(lit(f"{name}:"), serial_number(name))
        for name in ("chassis_number", "registration_number")
    )
    edges_df = dimension_df.select(
        col(VEHICLES.key).alias("member"), explode(array(*identifiers)).alias("link")
    )
    components_df = connected_components(edges_df)
    return components_df.selectExpr(
        "member AS vehicle_key", "component AS group_key", "members AS group_size"
    )
