"""Point-in-time (as-of) join against intervals that may overlap.

An equi-join on the key followed by a time filter would produce the cross product of each key's events and intervals.
Instead, the interval boundaries (starts and ends) are converted to a timeline with a sweep line, and the events are
sorted into that timeline, so the cost is O(n log n) for any key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
    when,
)

from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.ordered import (
    last_non_null_scan,
    running_sum_scan,
    apply_window_scans,
)
from fleetloom.operators.skew import find_hot_keys
from fleetloom.storage.workspace import materialize


def as_of_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    event_time: str,
    event_id: str,
    columns: Sequence[str],
    bounds: tuple[str, str] = ("valid_from", "valid_to"),
    hot: Sequence | None = None,
    hot_intervals: Sequence | None = None,
) -> DataFrame:
    """Add to each event the count of matching intervals for its key (``matches``) and the best match's ``columns``.

    Intervals are half-open: start inclusive, end exclusive. The best match has the latest start, with ties broken by
    the greatest values in ``columns`` (nulls sort lowest). A null key, time or bound never matches, and all events are
    retained. ``event_id`` is an integer column used to distribute events with the same timestamp across tasks. For
    ``hot``, see :func:`apply_window_scans`. ``hot_intervals`` lists the keys that are hot based on their interval count
    alone; it defaults to all hot keys.
    """
    start, end = map(col, bounds)
    valid_intervals = intervals.filter(col(key).isNotNull() & (start < end))
    hot = (
        find_hot_keys(events.select(key).union(valid_intervals.select(key)), key)
        if hot is None
        else hot
    )
    interval = struct(start.alias("_start"), *columns, end.alias("_end"))
    hot_intervals = hot if hot_intervals is None else hot_intervals
    timeline = _sweep_interval_boundaries(
        valid_intervals.select(key, interval.alias("_interval")),
        key,
        hot_intervals,
        swept_apart=bool(hot),
    )

    tagged_events = events.withColumns(
        {"_time": col(event_time), "_is_event": lit(True), "_position": col(event_id)}
    )
    combined = tagged_events.unionByName(
        timeline.withColumn("_is_event", lit(False)), allowMissingColumns=True
    )
    scans = {"_found": last_non_null_scan(col("_state"))}
    events_with_state = apply_window_scans(
        combined, key, ["_time", "_is_event", "_position"], scans, hot=hot
    ).filter("_is_event")
    best_match_cols = (col("_found._best")[name].alias(name) for name in columns)
    return events_with_state.select(
        *events.columns,
        coalesce("_found._open", lit(0)).alias("matches"),
        *best_match_cols
    )


def _sweep_interval_boundaries(
    intervals: DataFrame, key: str, hot: Sequence, swept_apart: bool
) -> DataFrame:
    """Return one row per boundary with the ``_state`` after it: the open interval count and the best open interval."""
    boundaries = intervals.selectExpr(
        "*", "stack(2, _interval._start, 1, _interval._end, -1) AS (_time, _change)"
    )
    scans = {
        "_position": running_sum_scan(lit(1)),
        "_open": running_sum_scan(col("_change")),
        "_newest": last_non_null_scan(when(col("_change") > 0, col("_interval"))),
    }
    boundaries = materialize(
        apply_window_scans(
            boundaries, key, ["_time", "_change", "_interval"], scans, hot=hot
        ),
        "edges",
    )

    # The latest interval is the best match until it ends. A search is only needed if an older one is still open then.
    needs_search = (col("_open") > 0) & (col("_newest._end") <= col("_time"))
    boundary_cols = [key, "_time", "_position", "_open"]
    resolved = boundaries.filter(~needs_search).select(
        *boundary_cols, when(col("_open") > 0, col("_newest")).alias("_best")
    )
    searched = _with_best_covering_interval(
        boundaries.filter(needs_search).select(*boundary_cols), boundaries, key
    )
    if swept_apart:
        # Hot and non-hot keys are scanned in separate branches, so materialize to avoid recomputing the search.
        searched = materialize(searched, "searched_edges")
    return resolved.union(searched).select(
        key, "_time", "_position", struct("_open", "_best").alias("_state")
    )


def _with_best_covering_interval(
    query_points: DataFrame, boundaries: DataFrame, key: str
) -> DataFrame:
    """Add the ``_best`` covering interval to each boundary in ``query_points``, using a segment tree.

    Block b at level l covers the positions [b * 2^l, (b + 1) * 2^l). A position belongs to one block per level, and a
    range decomposes into at most two blocks per level: those at either end that the next level's blocks don't cover.
    """
    ranges = boundaries.groupBy(key, "_interval").agg(
        F.min("_position").alias("_from"), F.max("_position").alias("_to")
    )
    first_block = expr("shiftright(_from - 1, _level) + 1")
    last_block = expr("shiftright(_to, _level) - 1")
    unpaired_blocks = array(
        when(first_block % 2 == 1, first_block), when(last_block % 2 == 0, last_block)
    )
    best_per_block = (
        ranges.filter("_to - _from > 1")
        .withColumn("_level", _explode_tree_levels(col("_to") - col("_from")))
        .filter(first_block <= last_block)
        .withColumn("_block", explode(unpaired_blocks))
        .dropna(subset="_block")
        .groupBy(key, "_level", "_block")
        .agg(F.max("_interval").alias("_best"))
    )
    enclosing_blocks = query_points.withColumn(
        "_level", _explode_tree_levels(col("_position"))
    )
    enclosing_blocks = enclosing_blocks.withColumn(
        "_block", expr("shiftright(_position, _level)")
    )
    candidates = join_null_safe(
        enclosing_blocks, best_per_block, [key, "_level", "_block"]
    )
    return candidates.groupBy(*query_points.columns).agg(F.max("_best").alias("_best"))


def _explode_tree_levels(size: Column) -> Column:
    """Generate one row per segment tree level whose block size is at most ``size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))
