"""Profiling functions that shuffle sketches instead of raw values, so their cost is independent of cardinality.

Aggregations with few groups merge the per-task sketches in two stages, so that no single task merges them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField

from fleetloom.functions.text import quote_name
from fleetloom.session import get_shuffle_partitions

# A HyperLogLog sketch of 2^14 registers takes at most 16 kB and has a standard error of 0.8 percent.
SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of at most 0.04 percent, with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Ratio of the heavy-hitter threshold to the row count of an average hash bucket.
BUCKET_MARGIN = 10


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null and empty-string counts, max byte length and approximate cardinality in one pass."""
    profiles = array(*(_partial_profile(df.schema[name]) for name in columns))
    partial_df = (
        _group_by_salted_keys(df)
        .agg(profiles.alias("profiles"))
        .select(inline("profiles"))
    )
    # An empty table produces no partial aggregates, but its columns must still appear in the result.
    column_names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return (
        partial_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("row_count", "null_rows", "empty_rows")
            ),
            F.max("max_bytes").alias("max_bytes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def build_daily_sketches(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Return each day's ``row_count`` and an HLL ``sketch`` of the string or integer column ``value_col``."""
    return df.groupBy(date_col).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(value_col, SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_counts(
    sketches_df: DataFrame, date_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts using only the output of :func:`build_daily_sketches`.

    ``on_day`` is the daily count, ``recently`` the rolling count over ``days`` days, and ``ever`` the cumulative count.
    The windows aren't partitioned, but they process only one sketch per calendar day.
    """
    date_window = Window.orderBy(unix_date(date_col))
    return sketches_df.select(
        date_col,
        "row_count",
        hll_sketch_estimate("sketch").alias("on_day"),
        hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(1 - days, 0))
        ).alias("recently"),
        hll_sketch_estimate(hll_union_agg("sketch").over(date_window)).alias("ever"),
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact count, min and max, and approximate ``QUANTILES``, per group and ``int`` column.

    A column that is entirely null within a group is omitted for that group.
    """
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for name in columns
    )
    partial_df = (
        _group_by_salted_keys(df, group_col)
        .agg(array(*column_stats).alias("spreads"))
        .select(group_col, inline("spreads"))
    )
    merged_df = (
        partial_df.filter("value_count > 0")
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return merged_df.withColumns(
        {name: value.cast("int") for name, value in estimates.items()}
    ).drop("sketch")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each string column's non-empty values that occur in at least ``share`` of all rows, with exact counts.

    The first pass counts rows per hash bucket. A heavy hitter's bucket always reaches the threshold, and a column has
    at most ``1 / share`` such buckets, so they are safe to broadcast. The second pass counts only the values in them.
    """
    total_rows = df.count()
    bucket = pmod(xxhash64("id_value"), lit(math.ceil(BUCKET_MARGIN / share)))
    unpivoted_df = df.unpivot([], list(columns), "column_name", "id_value").filter(
        "id_value <> ''"
    )
    unpivoted_df = unpivoted_df.withColumn("bucket", bucket)
    heavy_buckets_df = (
        unpivoted_df.groupBy("column_name", "bucket")
        .count()
        .filter(col("count") >= share * total_rows)
    )
    return (
        unpivoted_df.join(
            broadcast(heavy_buckets_df), ["column_name", "bucket"], "left_semi"
        )
        .groupBy("column_name", "id_value")
        .agg(
            count("*").alias("estimated_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(col("estimated_rows") >= share * total_rows)
    )


def _group_by_salted_keys(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and a salt: the input partition ID modulo the number of shuffle partitions."""
    salt = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    return df.withColumn("_part", salt).groupBy(*keys, "_part")


def _partial_profile(field: StructField) -> Column:
    """Build the struct of partial aggregates for one column.

    The HLL sketch accepts integers and strings directly, ignoring nulls and empty strings. Other types are hashed first.
    """
    quoted_name = quote_name(field.name)
    string_expr = (
        quoted_name if isinstance(field.dataType, StringType) else "string(NULL)"
    )
    is_hll_supported = isinstance(field.dataType, (IntegerType, LongType, StringType))
    sketch_input = (
        quoted_name
        if is_hll_supported
        else f"if({quoted_name} IS NULL, NULL, xxhash64({quoted_name}))"
    )
    agg_exprs = (
        "count(*) AS row_count",
        f"count(*) - count({quoted_name}) AS null_rows",
        f"count_if({string_expr} = '') AS empty_rows",
        f"max(octet_length({string_expr})) AS max_bytes",
        f"hll_sketch_agg({sketch_input}, {SKETCH_BITS}) AS sketch",
    )
    return struct(lit(field.name).alias("column_name"), *map(expr, agg_exprs))
