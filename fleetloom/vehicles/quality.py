"""Data quality checks for issues in vehicle landing records that the staging load would mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    count_distinct,
    lower,
    max_by,
    struct,
    trim,
)

from fleetloom.functions.dates import DATE_PARTS
from fleetloom.functions.text import serial_number
from fleetloom.operators.conform import empty_strings_to_null
from fleetloom.operators.skew import join_salted
from fleetloom.operators.spelling import with_most_frequent_neighbour
from fleetloom.storage.workspace import materialize
from fleetloom.vehicles.schema import (
    VEHICLE_KEY,
    RECENCY_COLUMNS,
    SOURCE_COLUMNS,
    vehicle_key,
)


def find_key_collisions(landing_df: DataFrame) -> DataFrame:
    """Find vehicle keys that map to multiple (company, code) pairs or multiple chassis numbers."""
    keyed_df = landing_df.withColumn("vehicle_key", vehicle_key())
    # Deduplicate across deliveries first, so chassis numbers are normalized once per vehicle, not once per record.
    vehicles_df = keyed_df.select(
        "vehicle_key", *VEHICLE_KEY.parts, "chassisnumber"
    ).distinct()
    key_counts_df = vehicles_df.groupBy("vehicle_key").agg(
        count_distinct(struct(*VEHICLE_KEY.parts)).alias("source_pairs"),
        count_distinct(serial_number("chassisnumber")).alias("chassis_numbers"),
    )
    collisions_df = materialize(
        key_counts_df.filter("source_pairs > 1 OR chassis_numbers > 1"),
        "colliding_keys",
    )
    colliding_records_df = join_salted(keyed_df, collisions_df, ["vehicle_key"])
    return colliding_records_df.groupBy(*collisions_df.columns).agg(
        count_distinct("record_id").alias("record_count")
    )


def find_latest_record_ties(landing_df: DataFrame) -> DataFrame:
    """Find keys with conflicting records on their latest day, where only the tiebreaker decides which is staged."""
    keyed_df = landing_df.withColumn("vehicle_key", vehicle_key())
    vehicle_day_keys = ["vehicle_key", *DATE_PARTS]
    # Find the few ties using only the key and recency columns, so that only tied rows are compared on all columns.
    latest_days_df = keyed_df.groupBy("vehicle_key").agg(
        F.max(struct(*RECENCY_COLUMNS)).alias("last"),
        max_by("record_id", struct(*DATE_PARTS, bitwise_not("record_id"))).alias(
            "first_id"
        ),
    )
    tied_days_df = (
        latest_days_df.filter("first_id < last.record_id")
        .select("vehicle_key", "last.*")
        .select(*vehicle_day_keys)
    )
    tied_records_df = empty_strings_to_null(
        join_salted(
            keyed_df, materialize(tied_days_df, "ties"), vehicle_day_keys, "left_semi"
        )
    )
    tie_counts_df = tied_records_df.groupBy(*vehicle_day_keys).agg(
        count_distinct("record_id").alias("tied_records"),
        count_distinct(struct(*SOURCE_COLUMNS)).alias("variants"),
        count_distinct(struct("lastmodifieddate")).alias("modified_dates"),
    )
    return tie_counts_df.filter("variants > 1")


def brand_spellings(landing_df: DataFrame) -> DataFrame:
    """Map each trimmed, lowercased brand spelling to the most frequent spelling within an edit distance of 2."""
    spellings_df = landing_df.select(
        lower(trim("companybrand")).alias("word"), "record_id"
    ).filter("word <> ''")
    frequencies_df = spellings_df.groupBy("word").agg(
        count_distinct("record_id").alias("frequency")
    )
    return with_most_frequent_neighbour(frequencies_df).toDF(
        "spelling", "record_count", "standard_spelling", "edit_distance"
    )
