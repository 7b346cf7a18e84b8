"""Skew-tolerant window functions for groups that may be too large for a single task.

A regular window shuffles all rows of a key to one task. Here, hot keys are range-partitioned into slices that are
scanned independently, and state is propagated between slices through one summary row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.skew import find_hot_keys
from fleetloom.session import get_shuffle_partitions
from fleetloom.storage.workspace import checkpoint


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per slice and then merged.

    ``within`` evaluates the function over the ordered rows of one slice. ``summary`` aggregates a slice, given each
    row's position. ``carry`` computes a slice's carry-over value from the ordered summaries, and ``merge`` combines a
    row's local result with that value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


WindowScans = Mapping[str, WindowScan]


def lag_scan(*columns: Column | str) -> WindowScan:
    """Build a scan that returns the previous row's ``columns`` as a struct, or null for the first row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lag(value).over(window),
        summary=lambda position: max_by(value, position),
        carry=lambda summary, summary_window: lag(summary).over(summary_window),
        merge=coalesce,
    )


def lead_scan(*columns: Column | str) -> WindowScan:
    """Build a scan that returns the next row's ``columns`` as a struct, or null for the last row."""
    value = struct(*columns)
    return WindowScan(
        within=lambda window: lead(value).over(window),
        summary=lambda position: min_by(value, position),
        carry=lambda summary, summary_window: lead(summary).over(summary_window),
        merge=coalesce,
    )


def last_non_null_scan(value: Column) -> WindowScan:
    """Build a forward-fill scan that returns the last non-null ``value`` up to and including the current row."""
    return WindowScan(
        within=lambda window: last(value, ignorenulls=True).over(
            _cumulative_window(window, 0)
        ),
        summary=lambda position: max_by(value, when(value.isNotNull(), position)),
        carry=lambda summary, summary_window: last(summary, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        ),
        merge=coalesce,
    )


def running_sum_scan(value: Column) -> WindowScan:
    """Build a scan that sums ``value`` up to and including the current row. ``value`` must not be null."""
    return WindowScan(
        within=lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        summary=lambda position: F.sum(value),
        carry=lambda summary, summary_window: coalesce(
            F.sum(summary).over(_cumulative_window(summary_window, -1)), lit(0)
        ),
        merge=lambda local, carry: local + carry,
    )


def any_match_scan(condition: Column) -> WindowScan:
    """Build a scan that checks whether any row of the key satisfies ``condition``, which must not be null."""
    return WindowScan(
        within=lambda window: bool_or(condition).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        summary=lambda position: bool_or(condition),
        carry=lambda summary, summary_window: bool_or(summary).over(
            _cumulative_window(summary_window, Window.unboundedFollowing)
        ),
        merge=lambda local, carry: local | carry,
    )


def apply_window_scans(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *steps: WindowScans,
    hot: Sequence | None = None,
) -> DataFrame:
    """Add one column per scan, partitioned by ``key`` and sorted by ``order`` ascending.

    Nulls compare equal and sort first. Scans can reference columns added by earlier steps, and all steps share one
    shuffle. ``hot`` lists the keys to split into slices; if omitted, they are detected by counting rows. The choice of
    hot keys only affects performance, never the result.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return _scan(df, [key], order, *steps)

    in_hot_keys = col(key).isin([value for value in hot if value is not None])
    # Never null, and written so that predicate pushdown can skip files and pages with only the other branch's rows.
    is_hot = (
        (col(key).isNull() | in_hot_keys)
        if None in hot
        else (col(key).isNotNull() & in_hot_keys)
    )
    sliced_df = _checkpoint_slice_ids(
        df.filter(is_hot).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), key, *order
        )
    )
    for scans in steps:
        sliced_df = _apply_scans_by_slice(sliced_df, key, order, scans)
    return _scan(df.filter(~is_hot), [key], order, *steps).unionByName(
        sliced_df.drop("_slice")
    )


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order``, starting at ``after + 1``, without moving all rows to one partition.

    Each range partition is numbered independently and then offset. Only one offset per shuffle partition is broadcast.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = _checkpoint_slice_ids(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    slice_stats = sorted(
        indexed_df.groupBy("_slice").agg(count("*"), F.min("_id")).collect()
    )
    start_numbers = accumulate((size for _, size, _ in slice_stats), initial=after + 1)
    offset_values = ", ".join(
        f"({index}, {start - first_id}L)"
        for (index, _, first_id), start in zip(slice_stats, start_numbers)
    )
    offsets_df = df.sparkSession.sql(
        f"SELECT * FROM VALUES {offset_values or '(0, 0L)'} AS shifts(_slice, _shift)"
    )
    numbered_df = indexed_df.join(broadcast(offsets_df), "_slice").withColumn(
        name, col("_id") + col("_shift")
    )
    return numbered_df.drop("_slice", "_id", "_shift")


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _checkpoint_slice_ids(partitioned_df: DataFrame) -> DataFrame:
    """Tag rows with their partition ID and checkpoint, since sampled range bounds could change on recomputation."""
    return checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))


def _scan(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    *steps: WindowScans,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    for scans in steps:
        df = df.withColumns({name: scan.within(window) for name, scan in scans.items()})
    return df


def _apply_scans_by_slice(
    sliced_df: DataFrame, key: str, order: Sequence[str], scans: WindowScans
) -> DataFrame:
    partition_cols = [key, "_slice"]
    position = struct(*order)
    summaries_df = sliced_df.groupBy(*partition_cols).agg(
        *(scan.summary(position).alias(name) for name, scan in scans.items())
    )

    summary_window = Window.partitionBy(key).orderBy("_slice")
    carry_struct = struct(
        *(
            scan.carry(col(name), summary_window).alias(name)
            for name, scan in scans.items()
        )
    )
    # Safe to broadcast: slices start at a hot key or a range bound, so there are at most two per shuffle partition.
    carry_df = broadcast(
        summaries_df.select(*partition_cols, carry_struct.alias("_carried"))
    )

    scanned_df = join_null_safe(
        _scan(sliced_df, partition_cols, order, scans), carry_df, partition_cols
    )
    merged_cols = {
        name: scan.merge(col(name), col("_carried")[name])
        for name, scan in scans.items()
    }
    return scanned_df.withColumns(merged_cols).drop("_carried")
