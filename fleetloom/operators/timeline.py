"""Audit, repair and rewrite the version history of a dimension.

A key's versions are ordered by ``valid_from``, then by modification date with nulls first. The number of versions per
key is unbounded, so adjacent versions are found with :mod:`fleetloom.operators.ordered` rather than a regular window.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from fleetloom.functions.dates import timestamp_literal
from fleetloom.operators.diff import explode_changed_fields
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.ordered import (
    any_match_scan,
    lead_scan,
    last_non_null_scan,
    lag_scan,
    running_sum_scan,
    apply_window_scans,
)
from fleetloom.operators.scd import (
    OPEN_END_DATE,
    VALIDITY_COLUMNS,
    DimensionSpec,
    is_live,
)


def current_rows(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the current row for each non-null key that has one, keeping the latest if there are several."""
    return keep_latest(dimension.filter(is_live(spec.key)), [spec.key], spec.order)


def audit_history(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per key with an invalid history, with a count per violation type. Null keys form one group."""
    intervals = dimension.select(*spec.version, *VALIDITY_COLUMNS)
    with_next = apply_window_scans(
        intervals, spec.key, spec.order, {"next": lead_scan("valid_from")}
    )
    valid_to = col("valid_to")
    next_start = col("next.valid_from")
    violations = {
        "bad_flags": ~col("is_current").eqNullSafe(
            valid_to.eqNullSafe(timestamp_literal(OPEN_END_DATE))
        ),
        "null_ends": valid_to.isNull(),
        "inverted": valid_to < col("valid_from"),
        "gap_count": valid_to < next_start,
        "overlap_count": valid_to > next_start,
    }
    key_stats = with_next.groupBy(spec.key).agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return key_stats.filter((col("current_rows") != 1) | (greatest(*violations) > 0))


def repair_validity_intervals(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Set each version's ``valid_to`` to the next version's ``valid_from``, leaving only the latest version open.

    Changed rows are flagged as ``repaired``. Rows with a null key are left unchanged.
    """
    with_next = apply_window_scans(
        dimension, spec.key, spec.order, {"_next": lead_scan("valid_from")}
    )
    expected = _validity_columns_where(col(spec.key).isNotNull())
    is_valid = expected["valid_to"].eqNullSafe(col("valid_to")) & expected[
        "is_current"
    ].eqNullSafe(col("is_current"))
    return with_next.withColumns({**expected, "repaired": ~is_valid}).drop("_next")


def splice(dimension: DataFrame, versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Insert staged ``versions`` that are missing from the dimension into its history, flagged as ``spliced``.

    Validity intervals are recomputed only for the affected keys.
    """
    inserted = versions.withColumns(
        {"valid_from": spec.valid_from(), "spliced": lit(True)}
    )
    combined = dimension.withColumn("spliced", lit(False)).unionByName(
        inserted, allowMissingColumns=True
    )
    scans = {
        "_next": lead_scan("valid_from"),
        "_gained": any_match_scan(col("spliced")),
    }
    return (
        apply_window_scans(combined, spec.key, spec.order, scans)
        .withColumns(_validity_columns_where(col("_gained")))
        .drop(*scans)
    )


def build_version_history(
    records: DataFrame, spec: DimensionSpec, recency: str
) -> DataFrame:
    """Build a valid history from unordered staged ``records``, keeping each version's latest record by ``recency``.

    Versions are ordered by modification date. All records of a version with a non-null date share the same start, so a
    single lead determines both whether a record is superseded and, if not, its ``valid_to``.
    """
    with_valid_from = records.withColumn("valid_from", spec.valid_from())
    scans = {"_next": lead_scan(spec.modified, "valid_from")}
    is_superseded = col("_next").isNotNull() & col("_next")[spec.modified].eqNullSafe(
        col(spec.modified)
    )
    versions = apply_window_scans(
        with_valid_from, spec.key, [spec.modified, recency], scans
    ).filter(~is_superseded)
    return versions.withColumns(_validity_columns()).drop("_next")


def collapse(
    dimension: DataFrame, spec: DimensionSpec, ignored_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each run of contiguous versions that differ only in the modification date and ``ignored_cols``.

    Each run is replaced by its last version, with the ``valid_from`` of its first and the run length in
    ``merged_versions``. Rows with a null key are never merged.
    """
    compared_cols = [
        name for name in spec.attributes(dimension) if name not in ignored_cols
    ]
    row_scans = {
        "_before": lag_scan("valid_to", *compared_cols),
        "_number": running_sum_scan(lit(1)),
    }

    mergeable_previous = struct(col("valid_from").alias("valid_to"), *compared_cols)
    starts_run = col(spec.key).isNull() | ~col("_before").eqNullSafe(mergeable_previous)
    run_scans = {
        "_start": last_non_null_scan(when(starts_run, struct("valid_from", "_number"))),
        "_next": lead_scan(starts_run.alias("starts_run")),
    }
    scanned = apply_window_scans(dimension, spec.key, spec.order, row_scans, run_scans)
    collapsed = scanned.filter(coalesce("_next.starts_run", lit(True))).withColumns(
        {
            "valid_from": col("_start.valid_from"),
            "merged_versions": col("_number") - col("_start._number") + 1,
        }
    )
    return collapsed.drop(*row_scans, *run_scans)


def roll_back(dimension: DataFrame, spec: DimensionSpec, cutoff: datetime) -> DataFrame:
    """Remove versions loaded at or after ``cutoff`` and reopen the rows they closed, flagging those as ``reopened``.

    Type 1 overwrites and closes without a successor are not recorded in the history, so they can't be rolled back.
    """
    is_removed = coalesce(col(spec.loaded) >= timestamp_literal(cutoff), lit(False))
    first_removed_per_key = (
        dimension.filter(is_removed & col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(F.min(struct(spec.loaded, spec.modified)).alias("_first"))
    )
    first_removed = col("_first")
    closed_by_removed = col("is_current").eqNullSafe(False) & col(
        "valid_to"
    ).eqNullSafe(first_removed[spec.modified])
    should_reopen = first_removed.isNotNull() & closed_by_removed
    remaining = join_null_safe(
        dimension.filter(~is_removed), first_removed_per_key, [spec.key], "left"
    )
    return remaining.withColumns(
        {
            "valid_to": when(should_reopen, timestamp_literal(OPEN_END_DATE)).otherwise(
                col("valid_to")
            ),
            "is_current": should_reopen | col("is_current"),
            "reopened": should_reopen,
        }
    ).drop("_first")


def diff_versions(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per attribute changed between consecutive versions, with the old and new values as strings."""
    attributes = spec.attributes(dimension)
    versions = dimension.filter(col(spec.key).isNotNull())
    pairs = apply_window_scans(
        versions, spec.key, spec.order, {"old": lag_scan(*attributes)}
    )
    pairs = pairs.select(
        *spec.version, "valid_from", "old", struct(*attributes).alias("new")
    )
    return explode_changed_fields(pairs, "old", "new")


def _validity_columns() -> dict[str, Column]:
    """Return expressions for ``valid_to`` and ``is_current``, derived from the ``_next`` version."""
    return {
        "valid_to": coalesce("_next.valid_from", timestamp_literal(OPEN_END_DATE)),
        "is_current": col("_next").isNull(),
    }


def _validity_columns_where(condition: Column) -> dict[str, Column]:
    return {
        name: when(condition, expr).otherwise(col(name))
        for name, expr in _validity_columns().items()
    }
