"""Station id mappings and feed metrics derived from the append-only landing table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    ltrim,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    trim,
    unix_date,
    when,
)

from fleetloom.functions.dates import (
    DATE_PARTS,
    date_from_string_parts,
    timestamp_literal,
)
from fleetloom.functions.evaluation import evaluate_once
from fleetloom.functions.text import empty_to_null, is_blank, tidy_code
from fleetloom.operators.components import connected_components
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.scd import OPEN_END_DATE
from fleetloom.stations.schema import (
    DETAIL_COLUMNS,
    ERP_NUMBER,
    LANDING_SCHEMA,
    ID_PAIR_COLUMNS,
    VENDOR_ID,
)
from fleetloom.storage.workspace import materialize


def get_current_mapping(landing_df: DataFrame) -> DataFrame:
    """Return the latest row per id pair by feed date and ingest time, with the pair's row count as ``landed_rows``."""
    latest_record = F.max(struct(*DATE_PARTS, "ingest_timestamp", *DETAIL_COLUMNS))
    pairs_df = landing_df.groupBy(*ID_PAIR_COLUMNS).agg(
        latest_record.alias("latest"), count("*").alias("landed_rows")
    )
    return pairs_df.select("*", "latest.*").select(*LANDING_SCHEMA.names, "landed_rows")


def number_lookup(landing_df: DataFrame) -> DataFrame:
    """Return one normalized ERP number per normalized vendor id, using rows with a valid feed date and both ids.

    The most recently listed number is selected, with ties broken by most days listed and then by the greatest number.
    ``numbers`` counts the vendor id's distinct ERP numbers, and ``is_contested`` flags ids with more than one on their
    latest feed date.
    """
    pairs_df = (
        _with_valid_feed_date(landing_df)
        .select(*_normalize_id_pair(), "feed_date")
        .groupBy(*ID_PAIR_COLUMNS)
        .agg(
            F.max("feed_date").alias("last_listed"),
            count_distinct("feed_date").alias("listings"),
        )
        .dropna()
    )
    min_number_on_latest_date = min_by(
        ERP_NUMBER, struct(-unix_date("last_listed"), ERP_NUMBER)
    )
    vendors_df = pairs_df.groupBy(VENDOR_ID).agg(
        F.max(struct("last_listed", "listings", ERP_NUMBER)).alias("best"),
        count("*").alias("numbers"),
        (
            min_number_on_latest_date
            != max_by(ERP_NUMBER, struct("last_listed", ERP_NUMBER))
        ).alias("is_contested"),
    )
    return vendors_df.select("*", "best.*").select(
        *ID_PAIR_COLUMNS, "last_listed", "listings", "numbers", "is_contested"
    )


def number_timelines(landing_df: DataFrame) -> DataFrame:
    """Return the history of :func:`number_lookup` results per normalized vendor id.

    ``numbers`` holds each ERP number with its effective date. An id has at most one entry per calendar day, regardless
    of its row or number count. Most ids only ever have one number, so only their first feed date is evaluated.
    """
    listings_df = _with_valid_feed_date(landing_df).select(
        *_normalize_id_pair(), "feed_date"
    )
    pairs_df = listings_df.groupBy(*ID_PAIR_COLUMNS).agg(
        sort_array(collect_set("feed_date")).alias("days")
    )
    pairs_df = materialize(pairs_df, "listed_days").dropna()
    pairs_df = join_null_safe(
        pairs_df,
        pairs_df.groupBy(VENDOR_ID).agg(count("*").alias("numbers")),
        [VENDOR_ID],
    )
    candidate_dates = when(col("numbers") == 1, F.slice("days", 1, 1)).otherwise(
        col("days")
    )
    running_counts_df = pairs_df.select(
        *ID_PAIR_COLUMNS, posexplode(candidate_dates).alias("listings", "feed_date")
    )
    most_listed_number = F.max(struct("listings", ERP_NUMBER))[ERP_NUMBER]
    daily_numbers_df = running_counts_df.groupBy(VENDOR_ID, "feed_date").agg(
        most_listed_number.alias("number")
    )
    previous_number = lag("number").over(
        Window.partitionBy(VENDOR_ID).orderBy("feed_date")
    )
    changes_df = daily_numbers_df.withColumn("before", previous_number).filter(
        "before IS DISTINCT FROM number"
    )
    timeline_entry = struct(col("feed_date").alias("since"), "number")
    return changes_df.groupBy(VENDOR_ID).agg(
        sort_array(collect_list(timeline_entry)).alias("numbers")
    )


def find_mapping_conflicts(landing_df: DataFrame) -> DataFrame:
    """Return the ids mapped to multiple counterparts on the same day, with details of their latest conflict."""
    both_directions = stack(
        lit(2),
        lit(VENDOR_ID),
        VENDOR_ID,
        ERP_NUMBER,
        lit(ERP_NUMBER),
        ERP_NUMBER,
        VENDOR_ID,
    )
    daily_conflicts_df = (
        _distinct_daily_pairs(landing_df)
        .select(
            both_directions.alias("id_column", "id_value", "counterpart"),
            col("feed_date").alias("last_conflict_date"),
        )
        .groupBy("id_column", "id_value", "last_conflict_date")
        .agg(
            count("*").alias("counterparts"),
            F.min("counterpart").alias("least_counterpart"),
            F.max("counterpart").alias("greatest_counterpart"),
        )
        .filter("counterparts > 1")
    )
    latest_conflict = F.max(
        struct(
            "last_conflict_date",
            "counterparts",
            "least_counterpart",
            "greatest_counterpart",
        )
    )
    conflicts_df = daily_conflicts_df.groupBy("id_column", "id_value").agg(
        count("*").alias("conflict_days"), latest_conflict.alias("last_day")
    )
    return conflicts_df.select("id_column", "id_value", "conflict_days", "last_day.*")


def history(landing_df: DataFrame) -> DataFrame:
    """Return validity periods per id pair, each a run of the vendor id's feed dates that all list the pair.

    Both windows have one row per date in each partition, so a vendor id with many ERP numbers does not cause skew.
    """
    listings_df = _distinct_daily_pairs(landing_df)
    vendor_window = Window.partitionBy(VENDOR_ID).orderBy("feed_date")
    vendor_dates_df = (
        listings_df.select(VENDOR_ID, "feed_date")
        .distinct()
        .withColumns(
            {
                "turn": row_number().over(vendor_window),
                "next_date": lead("feed_date").over(vendor_window),
            }
        )
    )
    # Gaps and islands: the number of the vendor id's feed dates that a pair has missed is constant within a period.
    island_id = col("turn") - row_number().over(
        Window.partitionBy(*ID_PAIR_COLUMNS).orderBy("feed_date")
    )
    periods_df = join_null_safe(
        listings_df, vendor_dates_df, [VENDOR_ID, "feed_date"]
    ).withColumn("missed", island_id)
    return (
        periods_df.groupBy(*ID_PAIR_COLUMNS, "missed")
        .agg(
            F.min("feed_date").alias("valid_from"),
            F.max(
                coalesce("next_date", timestamp_literal(OPEN_END_DATE).cast("date"))
            ).alias("valid_to"),
            count("*").alias("listings"),
            bool_or(col("next_date").isNull()).alias("is_current"),
        )
        .drop("missed")
    )


def build_feed_calendar(landing_df: DataFrame) -> DataFrame:
    """Return daily row, pair, run and late-row counts over the feed's date range, including days with no data."""
    dated_df = _with_valid_feed_date(landing_df)
    volume_df = dated_df.groupBy("feed_date").agg(
        count("*").alias("row_count"),
        count_distinct("ingest_timestamp").alias("run_count"),
        count_if(col("ingest_timestamp").cast("date") > col("feed_date")).alias(
            "late_rows"
        ),
    )
    pair_counts_df = (
        dated_df.groupBy(*ID_PAIR_COLUMNS)
        .agg(sort_array(collect_set("feed_date")).alias("dates"))
        .select(posexplode("dates").alias("earlier_dates", "feed_date"))
        .groupBy("feed_date")
        .agg(
            count("*").alias("distinct_pairs"),
            count_if(col("earlier_dates") == 0).alias("new_pairs"),
        )
    )
    daily_stats_df = materialize(
        volume_df.join(pair_counts_df, "feed_date"), "feed_days"
    )
    date_spine_df = daily_stats_df.select(
        explode(sequence(F.min("feed_date"), F.max("feed_date"))).alias("feed_date")
    )
    count_columns = (
        "row_count",
        "distinct_pairs",
        "new_pairs",
        "run_count",
        "late_rows",
    )
    return date_spine_df.join(daily_stats_df, "feed_date", "left").select(
        "feed_date",
        *(coalesce(name, lit(0)).alias(name) for name in count_columns),
        col("row_count").isNull().alias("is_missing"),
    )


def assign_site_ids(landing_df: DataFrame) -> DataFrame:
    """Assign a ``site_id`` to each connected component of normalized vendor ids linked by shared ERP numbers.

    The all-zero placeholder number does not link ids.
    """
    sites_df = connected_components(
        landing_df.select(*_normalize_id_pair()).toDF("member", "link")
    )
    return sites_df.toDF(VENDOR_ID, "site_id", "vendor_ids", "erp_numbers")


def _normalize_id_pair() -> tuple[Column, Column]:
    """Trim both ids, normalize the vendor id's case and strip the ERP number's leading zeros.

    The all-zero placeholder number becomes null.
    """
    erp_number = empty_to_null(ltrim(trim(ERP_NUMBER), lit("0")))
    return tidy_code(VENDOR_ID).alias(VENDOR_ID), erp_number.alias(ERP_NUMBER)


def _with_valid_feed_date(landing_df: DataFrame) -> DataFrame:
    feed_date = evaluate_once(date_from_string_parts(*map(col, DATE_PARTS)))
    return landing_df.withColumn("feed_date", feed_date).filter("feed_date IS NOT NULL")


def _distinct_daily_pairs(landing_df: DataFrame) -> DataFrame:
    """Return the distinct id pairs per feed date, excluding pairs with a blank id."""
    has_both_ids = ~is_blank(VENDOR_ID) & ~is_blank(ERP_NUMBER)
    return (
        _with_valid_feed_date(landing_df)
        .filter(has_both_ids)
        .select(*ID_PAIR_COLUMNS, "feed_date")
        .distinct()
    )
