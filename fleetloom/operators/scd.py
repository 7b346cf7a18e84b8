"""Slowly changing dimensions (SCD): Type 2 history for tracked columns, Type 1 overwrites for all others.

A dimension has the columns of its staging table plus ``valid_from``, ``valid_to`` and ``is_current``. Staged data must
have one row per key. Operations return new DataFrames; the caller is responsible for writing them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from fleetloom.functions.dates import timestamp_literal
from fleetloom.operators.diff import explode_changed_fields
from fleetloom.operators.joins import join_null_safe

OPEN_END_DATE = datetime(9999, 12, 31)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


@dataclass(frozen=True)
class DimensionSpec:
    """Column configuration for a slowly changing dimension.

    A version is identified by its ``key`` and ``modified`` timestamp. It is valid from ``modified``, or ``created`` if
    it was never modified, with ``floor`` as the lower bound. ``loaded`` holds the time the version was first loaded.
    """

    key: str
    modified: str
    created: str
    loaded: str
    floor: datetime

    @property
    def version(self) -> list[str]:
        """The columns that identify a version."""
        return [self.key, self.modified]

    @property
    def order(self) -> list[str]:
        """The columns used to sort a key's versions."""
        return ["valid_from", self.modified]

    def valid_from(self) -> Column:
        return greatest(
            coalesce(self.modified, self.created), timestamp_literal(self.floor)
        )

    def attributes(self, df: DataFrame) -> list[str]:
        """Return the columns that a merge overwrites."""
        return [
            name
            for name in df.columns
            if name not in (*self.version, self.loaded, *VALIDITY_COLUMNS)
        ]


def is_live(key: str) -> Column:
    """Return a null-safe predicate for live rows: current rows with a non-null key, the only ones a load can update."""
    return col("is_current").eqNullSafe(True) & col(key).isNotNull()


def merge(
    dimension: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    known: DataFrame | None = None,
) -> DataFrame:
    """Merge a staged load into the dimension and return the result.

    A live row with a staged key is closed at the staged modification date if the dates differ, even if the staged date
    is null or earlier; otherwise its attributes are overwritten. A staged version is inserted only if it is not already
    in the dimension's history, so reverting to a previous date closes the live row without a successor. Keys missing
    from ``staged`` stay open.

    ``dimension`` may be a subset containing all live rows, provided ``known`` lists the versions of the full dimension.
    """
    # Closed rows are immutable and make up most of a dimension, so they bypass the join and its shuffle.
    history = dimension.filter(~is_live(spec.key))
    merged = _apply_scd_changes(
        dimension, staged, spec, known=dimension if known is None else known
    )
    return history.unionByName(merged.drop("change_type"))


def build_change_feed(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return only the rows :func:`merge` changes or adds, with a ``change_type`` of closed, overwritten or inserted."""
    changes = _apply_scd_changes(dimension, staged, spec, known=dimension).filter(
        col("change_type").isNotNull()
    )
    return changes.select("change_type", *dimension.columns)


def apply_change_feed(
    copy: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Idempotently upsert the output of :func:`build_change_feed` into a dimension replica, matching on version."""
    unchanged = join_null_safe(
        copy, changes.select(*spec.version), spec.version, "left_anti"
    )
    return unchanged.unionByName(changes.select(*copy.columns))


def merge_tracked(
    dimension: DataFrame,
    staged: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_time: datetime,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Merge a staged load with Type 2 history for the ``tracked`` columns only, and return the full dimension.

    Versions are closed and opened at ``load_time``, and the values of a closed version may reappear as a new version.
    All other columns are overwritten, except those in ``kept``. Staged rows with a null key are ignored.
    """
    staged = staged.filter(col(key).isNotNull())
    live_rows = dimension.filter(is_live(key))
    updated = _close_or_overwrite(
        live_rows, staged, key, tracked, kept, timestamp_literal(load_time)
    )
    known = live_rows.select(key, *tracked).distinct()
    inserted = _build_inserts(
        known, staged, known.columns, timestamp_literal(load_time)
    )
    return dimension.filter(~is_live(key)).unionByName(
        updated.unionByName(inserted).drop("change_type")
    )


def preview_merge(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Dry-run :func:`merge`, returning each staged row's ``outcome`` and its closed and overwritten row counts."""
    versions = dimension.select(
        *spec.version, is_live(spec.key).cast("bigint").alias("_same")
    )
    live_counts = versions.groupBy(spec.key).agg(F.sum("_same").alias("_live"))
    joined = join_null_safe(
        staged.select(*spec.version), live_counts, [spec.key], "left"
    )
    joined = join_null_safe(joined, versions, spec.version, "left")

    overwritten_count = coalesce("_same", lit(0))
    closed_count = coalesce("_live", lit(0)) - overwritten_count
    outcome = (
        when(col("_live").isNull(), "new_key")
        .when(col("_same").isNull(), "new_version")
        .when(overwritten_count > 0, "same_version")
        .when(closed_count > 0, "closed_without_successor")
        .otherwise("ignored")
    )
    return joined.select(
        *spec.version,
        closed_count.alias("rows_closed"),
        overwritten_count.alias("rows_overwritten"),
        outcome.alias("outcome"),
    )


def overwritten_values(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return one row per attribute value that :func:`merge` would change, with the old and new values as strings."""
    attributes = struct(*spec.attributes(staged))
    live_rows = dimension.filter(is_live(spec.key)).select(
        *spec.version, attributes.alias("old")
    )
    pairs = join_null_safe(
        live_rows, staged.select(*spec.version, attributes.alias("new")), spec.version
    )
    return explode_changed_fields(pairs, "old", "new")


def close_missing_keys(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec, closing_time: datetime
) -> DataFrame:
    """Close live rows whose key is missing from ``staged``, flag them as ``retired``, and return the full dimension."""
    live_rows = dimension.filter(is_live(spec.key))
    joined = live_rows.join(
        staged.select(spec.key, lit(False).alias("retired")), spec.key, "left"
    )
    is_retired = col("retired").isNull()
    updated = joined.withColumns(
        {
            "valid_to": when(is_retired, timestamp_literal(closing_time)).otherwise(
                col("valid_to")
            ),
            "is_current": ~is_retired,
            "retired": is_retired,
        }
    )
    return (
        dimension.filter(~is_live(spec.key))
        .withColumn("retired", lit(False))
        .unionByName(updated)
    )


def _apply_scd_changes(
    dimension: DataFrame, staged: DataFrame, spec: DimensionSpec, known: DataFrame
) -> DataFrame:
    """Return the live rows with updates applied, plus the inserted rows.

    Updates never change the key or modification date, so inserts can be computed against the pre-merge dimension.
    """
    live_rows = dimension.filter(is_live(spec.key))
    updated = _close_or_overwrite(
        live_rows, staged, spec.key, [spec.modified], [spec.loaded], col(spec.modified)
    )
    return updated.unionByName(
        _build_inserts(known, staged, spec.version, spec.valid_from())
    )


def _close_or_overwrite(
    live_rows: DataFrame,
    staged: DataFrame,
    key: str,
    tracked: Sequence[str],
    kept: Sequence[str],
    closing_time: Column,
) -> DataFrame:
    """Apply Type 2 closes and Type 1 overwrites in a single left join. ``change_type`` is null for unchanged rows."""
    updatable_cols = [name for name in staged.columns if name not in (key, *kept)]
    values = struct(*updatable_cols)
    tracked_values = struct(*tracked)
    incoming = staged.select(
        key,
        values.alias("_values"),
        tracked_values.alias("_marks"),
        closing_time.alias("_closing_time"),
    )

    # Struct comparison is null-safe per field. Both conditions are null for keys missing from the staged data.
    should_overwrite = col("_marks") == tracked_values
    should_close = col("_marks") != tracked_values
    updated = live_rows.join(incoming, key, "left").select(
        key,
        *kept,
        "valid_from",
        when(should_close, col("_closing_time"))
        .otherwise(col("valid_to"))
        .alias("valid_to"),
        coalesce(should_overwrite, lit(True)).alias("is_current"),
        when(should_close, "closed")
        .when(col("_values") != values, "overwritten")
        .alias("change_type"),
        when(should_overwrite, col("_values")).otherwise(values).alias("_result"),
    )
    return updated.select("*", "_result.*").drop("_result")


def _build_inserts(
    known: DataFrame, staged: DataFrame, join_keys: Sequence[str], valid_from: Column
) -> DataFrame:
    new_versions = join_null_safe(
        staged, known.select(*join_keys), join_keys, "left_anti"
    )
    return new_versions.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": timestamp_literal(OPEN_END_DATE),
            "is_current": lit(True),
            "change_type": lit("inserted"),
        }
    )
