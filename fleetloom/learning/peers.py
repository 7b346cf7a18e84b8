"""Peer group statistics, falling back to coarser groups when the most specific one is too small."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    to_json,
    when,
)

from fleetloom.functions.text import tidy_code
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.skew import join_salted
from fleetloom.storage.workspace import materialize

PERCENTILE_ACCURACY = 1000


def percentile_with_min_count(
    value: Column | str, percentage: float | list[float], min_count: int
) -> Column:
    """Aggregate to one or more approximate percentiles, or to null with fewer than ``min_count`` non-null values."""
    return when(
        count(value) >= min_count,
        percentile_approx(value, percentage, PERCENTILE_ACCURACY),
    )


def with_peer_statistics(
    df: DataFrame,
    train_df: DataFrame,
    groupings: Sequence[Sequence[str]],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add each of ``aggregates``, computed over ``train_df`` for the row's first peer group with a non-null result.

    ``groupings`` lists sets of string columns, from most to least specific; an empty set matches all rows. Values are
    normalised with ``tidy_code``. All groupings are aggregated in one pass, and the fallback is resolved once per
    distinct combination of grouping values, so the full ``df`` is joined only once.
    """
    group_keys = (
        to_json(array(lit(str(level)), *map(tidy_code, cols)))
        for level, cols in enumerate(groupings)
    )
    exploded_groups = posexplode(array(*group_keys)).alias("_level", "_group")
    grouped = train_df.select("*", exploded_groups).groupBy("_group")
    group_stats_df = grouped.agg(*(agg.alias(name) for name, agg in aggregates.items()))

    join_keys = list(dict.fromkeys(chain(*groupings)))
    candidates_df = join_null_safe(
        df.select(*join_keys).distinct().select("*", exploded_groups),
        group_stats_df,
        ["_group"],
    )
    fallback_aggs = (
        min_by(name, when(col(name).isNotNull(), col("_level"))).alias(name)
        for name in aggregates
    )
    peer_stats_df = materialize(
        candidates_df.groupBy(*join_keys).agg(*fallback_aggs), "peer_statistics"
    )
    return join_salted(df, peer_stats_df, join_keys, "left")
