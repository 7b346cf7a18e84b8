"""Reports that compare successive deliveries (full snapshots). Rows without a valid delivery date are ignored.

Each job first reduces the landing data to one row per delivery and vehicle or company. Window partitions are therefore
bounded by the number of deliveries, even for a hot key, such as a pool key, that holds a large share of all records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    trunc,
    when,
)

from fleetloom.functions.text import empty_to_null
from fleetloom.operators.conform import empty_strings_to_null
from fleetloom.operators.diff import changed_field_names
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.skew import HOT_KEY_SETTING, find_hot_keys
from fleetloom.session import overridden
from fleetloom.vehicles.schema import SOURCE_COLUMNS, delivery_date, vehicle_key

MAX_KM_PER_DAY = 1000
BASELINE_DELIVERIES = 3

# Hot key threshold, set above five years of daily records for one vehicle. Affects performance only, not results.
POOL_KEY_MIN_RECORDS = 2000


def get_dated_records(landing_df: DataFrame) -> DataFrame:
    """Add ``vehicle_key`` and ``delivery_date``, and drop rows without a valid delivery date."""
    keyed_df = landing_df.withColumns(
        {"vehicle_key": vehicle_key(), "delivery_date": delivery_date()}
    )
    return keyed_df.filter("delivery_date IS NOT NULL")


def changes(landing_df: DataFrame) -> DataFrame:
    """Diff consecutive deliveries and return the added, removed and changed vehicles, with the changed columns."""
    dated_df = get_dated_records(landing_df)
    values_df = empty_strings_to_null(
        dated_df.filter("vehicle_key IS NOT NULL")
    ).select(
        "vehicle_key",
        "delivery_date",
        "record_id",
        struct(*SOURCE_COLUMNS).alias("new"),
    )
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("delivery_date")
    snapshots_df = (
        _latest_per_vehicle_delivery(values_df)
        .join(_build_delivery_calendar(dated_df), "delivery_date")
        .withColumns(
            {
                "old": lag("new").over(vehicle_window),
                "stayed": lag("turn").over(vehicle_window).eqNullSafe(col("turn") - 1),
                "stays": lead("delivery_date")
                .over(vehicle_window)
                .eqNullSafe(col("next_date")),
            }
        )
    )
    # Each row can emit an event for its own delivery, plus a removal if the vehicle is missing from the next one.
    is_changed = col("stayed") & (col("old") != col("new"))
    change_type = when(is_changed, "changed").when(
        ~col("stayed") & (col("turn") > 0), "added"
    )
    stacked_events = stack(
        lit(2),
        *(
            "delivery_date",
            change_type,
            when(is_changed, changed_field_names("old", "new", SOURCE_COLUMNS)),
        ),
        *("next_date", when(~col("stays"), "removed"), lit(None)),
    )
    events_df = snapshots_df.select(
        "vehicle_key",
        stacked_events.alias("delivery_date", "change_type", "changed_columns"),
    )
    return events_df.filter("change_type IS NOT NULL")


def find_volume_drops(
    landing_df: DataFrame, lookback: int = BASELINE_DELIVERIES
) -> DataFrame:
    """Find deliveries where a company's vehicle count is below half its mean over the previous ``lookback`` ones."""
    dated_df = get_dated_records(landing_df)
    calendar_df = _build_delivery_calendar(dated_df)
    fleet_sizes_df = (
        dated_df.filter("companyid <> ''")
        .groupBy(col("companyid").alias("company_id"), "delivery_date")
        .agg(count_distinct(empty_to_null("code")).alias("size"))
        .join(calendar_df, "delivery_date")
        .withColumn("first_turn", F.min("turn").over(Window.partitionBy("company_id")))
    )
    # Explode each count to the deliveries whose baseline includes it, so those missing the company also get a row.
    exploded_df = fleet_sizes_df.withColumn(
        "ahead", explode(sequence(lit(0), lit(lookback)))
    )
    totals_df = exploded_df.groupBy(
        "company_id", "first_turn", (col("turn") + col("ahead")).alias("turn")
    ).agg(
        F.sum(when(col("ahead") == 0, col("size")).otherwise(0)).alias("vehicles"),
        F.sum(when(col("ahead") > 0, col("size"))).alias("recent"),
    )
    num_baseline_deliveries = least(lit(lookback), col("turn") - col("first_turn"))
    return (
        totals_df.filter(2 * col("vehicles") * num_baseline_deliveries < col("recent"))
        .join(calendar_df, "turn")
        .select(
            "company_id",
            "delivery_date",
            "vehicles",
            (col("recent") / num_baseline_deliveries).alias("baseline"),
        )
    )


def compute_fill_rate_drift(landing_df: DataFrame) -> DataFrame:
    """Compute each source column's fill rate per delivery and flag changes of more than 20 percentage points."""
    counts_df = (
        empty_strings_to_null(get_dated_records(landing_df))
        .groupBy("delivery_date")
        .agg(
            count("*").alias("row_count"),
            *(count(name).alias(name) for name in SOURCE_COLUMNS),
        )
        .unpivot(
            ["delivery_date", "row_count"],
            list(SOURCE_COLUMNS),
            "column_name",
            "filled_rows",
        )
    )
    column_window = Window.partitionBy("column_name").orderBy("delivery_date")
    lagged_df = counts_df.withColumns(
        {
            "rows_before": lag("row_count").over(column_window),
            "filled_before": lag("filled_rows").over(column_window),
        }
    )
    # Cross-multiply to avoid floating-point error when the difference is exactly at the threshold.
    row_count, previous_row_count = (
        col(name).cast("decimal(17,0)") for name in ("row_count", "rows_before")
    )
    scaled_difference = F.abs(
        col("filled_rows") * previous_row_count - col("filled_before") * row_count
    )
    return lagged_df.select(
        "delivery_date",
        "column_name",
        "row_count",
        "filled_rows",
        (col("filled_rows") / col("row_count")).alias("fill_rate"),
        (col("filled_before") / col("rows_before")).alias("previous_rate"),
        coalesce(
            scaled_difference * 5 > row_count * previous_row_count, lit(False)
        ).alias("drifted"),
    )


def find_modified_date_regressions(landing_df: DataFrame) -> DataFrame:
    """Find deliveries where a vehicle's modification date was unset, reverted to an earlier value or backdated."""
    modified_dates_df = _latest_value_per_delivery(
        landing_df, "lastmodifieddate", "last_modified_date"
    )
    preceding_window = Window.orderBy("delivery_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    modified_date = col("last_modified_date")
    seen_before = (
        count("*").over(
            preceding_window.partitionBy("vehicle_key", "last_modified_date")
        )
        > 0
    )
    classified_df = modified_dates_df.withColumns(
        {
            "highest_before": F.max(modified_date).over(
                preceding_window.partitionBy("vehicle_key")
            ),
            "kind": when(modified_date.isNull(), "unset")
            .when(seen_before, "reverted")
            .otherwise("backdated"),
        }
    )
    return classified_df.dropna(subset="highest_before").filter(
        modified_date.isNull() | (modified_date < col("highest_before"))
    )


def compute_monthly_distance(
    landing_df: DataFrame, max_km_per_day: int = MAX_KM_PER_DAY
) -> DataFrame:
    """Sum odometer deltas per vehicle and month, excluding those that are negative or exceed ``max_km_per_day``."""
    monthly_groups = compute_odometer_deltas(landing_df, max_km_per_day).groupBy(
        "vehicle_key", "month_start"
    )
    return monthly_groups.agg(
        F.sum("distance_km").alias("distance_km"),
        count_if("accepted").alias("accepted_steps"),
        count_if(~col("accepted")).alias("rejected_steps"),
    )


def compute_odometer_deltas(
    landing_df: DataFrame, max_km_per_day: int = MAX_KM_PER_DAY
) -> DataFrame:
    """Compute the deltas between each vehicle's consecutive odometer readings, dated ``since`` and ``until``.

    Each delta is attributed to the month of ``until``. A delta that isn't ``accepted`` has a ``distance_km`` of 0.
    """
    readings_df = _latest_value_per_delivery(
        landing_df.filter("lastodometer IS NOT NULL"), "lastodometer", "reading"
    )
    vehicle_window = Window.partitionBy("vehicle_key").orderBy("delivery_date")
    delta_km = col("reading").cast("bigint") - lag("reading").over(vehicle_window)
    deltas_df = readings_df.withColumns(
        {"rise": delta_km, "since": lag("delivery_date").over(vehicle_window)}
    ).dropna(subset="since")
    is_accepted = col("rise").between(
        0, datediff("delivery_date", "since").cast("bigint") * max_km_per_day
    )
    return deltas_df.select(
        "vehicle_key",
        "since",
        col("delivery_date").alias("until"),
        trunc("delivery_date", "month").alias("month_start"),
        is_accepted.alias("accepted"),
        when(is_accepted, col("rise")).otherwise(0).alias("distance_km"),
    )


def _latest_per_vehicle_delivery(records_df: DataFrame) -> DataFrame:
    """Return the latest record per vehicle and delivery. ``vehicle_key`` must not be null.

    The result is partitioned by ``vehicle_key`` alone, so a window over that key needs no extra shuffle. Hot keys are
    deduplicated before repartitioning, as all of a key's records would otherwise go to a single task.
    """
    dedup_keys = ["vehicle_key", "delivery_date"]
    with overridden(
        records_df.sparkSession, {HOT_KEY_SETTING: str(POOL_KEY_MIN_RECORDS)}
    ):
        hot_keys = find_hot_keys(records_df, "vehicle_key")
    if hot_keys:
        is_hot_key = col("vehicle_key").isin(hot_keys)
        records_df = records_df.filter(~is_hot_key).union(
            keep_latest(records_df.filter(is_hot_key), dedup_keys, ["record_id"])
        )
    # A vehicle's records are nearly identical, so sorting by key first improves shuffle compression.
    repartitioned_df = records_df.sortWithinPartitions("vehicle_key").repartition(
        "vehicle_key"
    )
    return keep_latest(repartitioned_df, dedup_keys, ["record_id"])


def _latest_value_per_delivery(
    landing_df: DataFrame, source_column: str, output_column: str
) -> DataFrame:
    """Return the value of ``source_column`` from the latest record per vehicle and delivery."""
    keyed_df = get_dated_records(landing_df).filter("vehicle_key IS NOT NULL")
    return keyed_df.groupBy("vehicle_key", "delivery_date").agg(
        max_by(source_column, "record_id").alias(output_column)
    )


def _build_delivery_calendar(dated_df: DataFrame) -> DataFrame:
    """Return each delivery date with its zero-based index (``turn``) and the next delivery date (``next_date``).

    The result has at most one row per day, so it is safe to broadcast.
    """
    dates_df = (
        dated_df.select("delivery_date")
        .distinct()
        .agg(sort_array(collect_list("delivery_date")).alias("dates"))
    )
    indexed_df = dates_df.select(
        "dates", posexplode("dates").alias("turn", "delivery_date")
    )
    return broadcast(
        indexed_df.select(
            "delivery_date", "turn", get("dates", col("turn") + 1).alias("next_date")
        )
    )
