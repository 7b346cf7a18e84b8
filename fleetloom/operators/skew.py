"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetloom.functions.text import quote_name
from fleetloom.operators.joins import join_null_safe
from fleetloom.session import get_shuffle_partitions

# Row count threshold above which a key is considered hot. The session config overrides the default.
HOT_KEY_SETTING = "spark.fleetloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys whose row count exceeds the hot key threshold, largest first.

    The result is capped at the number of shuffle partitions, since any further key fits in an average-sized partition.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    hot_key_counts = (
        df.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > threshold)
    )
    return [
        row[key]
        for row in hot_key_counts.orderBy(desc("_rows")).take(
            get_shuffle_partitions(spark)
        )
    ]


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Run :func:`find_hot_keys` on the hash of one or more key columns, for use with :func:`join_salted`."""
    return find_hot_keys(df.select(_hash_keys(keys).alias("digest")), "digest")


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_hashes: list[int] | None = None,
) -> DataFrame:
    """Run :func:`join_null_safe` against a ``lookup`` with one row per key, salting the hot keys of ``df``.

    Use this when ``df`` may contain many duplicate rows: adaptive query execution detects skew by compressed size, so
    it misses them. The salt is derived from the input partition ID, so it is deterministic across task retries. The
    join keys must have the same types on both sides. Hot keys are detected by counting rows unless ``hot_hashes``
    provides the result of :func:`find_hot_key_hashes`.
    """
    hot_hashes = find_hot_key_hashes(df, keys) if hot_hashes is None else hot_hashes
    if not hot_hashes:
        return join_null_safe(df, lookup, keys, how)
    num_salts = when(
        _hash_keys(keys).isin(hot_hashes), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*map(quote_name, keys))
