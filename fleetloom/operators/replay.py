"""Backfill multiple dimension loads in a single pass, with the same result as merging them sequentially.

``loads`` has one staged row per key and load date, so each key's window is bounded by the number of dates. A run is a
sequence of consecutive loads of a key with the same modification date. A version is current only during its first run:
it takes its load time and ``valid_from`` from the run's first load and its attributes from the last, and the load that
follows the run closes it permanently.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, last, lead, struct, unix_date, when

from fleetloom.functions.dates import timestamp_literal
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.scd import OPEN_END_DATE, DimensionSpec, is_live
from fleetloom.storage.workspace import materialize


def replay(loads: DataFrame, spec: DimensionSpec, load_date: str) -> DataFrame:
    """Return the result of merging all ``loads`` in date order into an empty dimension."""
    return _build_initial_version_states(loads, spec, load_date).drop("_leads")


def catch_up(
    dimension: DataFrame,
    loads: DataFrame,
    spec: DimensionSpec,
    load_date: str,
    known_versions: DataFrame | None = None,
) -> DataFrame:
    """Return the result of merging all ``loads`` in date order into ``dimension``.

    Only a key's first run affects its existing live rows: it updates the row with the same modification date and closes
    the others. ``dimension`` may be a subset containing all live rows, provided ``known_versions`` lists the versions
    of the full dimension.
    """
    known_versions = dimension if known_versions is None else known_versions
    runs = materialize(
        _build_initial_version_states(loads, spec, load_date), "replayed_versions"
    )
    first_runs = runs.filter("_leads").select(spec.key, struct("*").alias("_run"))

    run = col("_run")
    is_same_version = run.isNotNull() & run[spec.modified].eqNullSafe(
        col(spec.modified)
    )
    attributes = {
        name: when(is_same_version, run[name]).otherwise(col(name))
        for name in spec.attributes(dimension)
    }
    stays_current = run.isNull() | (is_same_version & run["is_current"])
    valid_to = (
        when(stays_current, col("valid_to"))
        .when(is_same_version, run["valid_to"])
        .otherwise(run[spec.modified])
    )
    live_rows = dimension.filter(is_live(spec.key)).join(first_runs, spec.key, "left")
    updated = live_rows.withColumns(
        {**attributes, "valid_to": valid_to, "is_current": stays_current}
    ).drop("_run")

    inserted = join_null_safe(
        runs.drop("_leads"),
        known_versions.select(*spec.version),
        spec.version,
        "left_anti",
    )
    return (
        dimension.filter(~is_live(spec.key)).unionByName(updated).unionByName(inserted)
    )


def _build_initial_version_states(
    loads: DataFrame, spec: DimensionSpec, load_date: str
) -> DataFrame:
    """Return each version's state after its first run. ``_leads`` flags the earliest run of each key."""
    window = Window.partitionBy(spec.key).orderBy(load_date)
    version = struct(spec.modified)
    has_key = col(spec.key).isNotNull()
    # Null keys never match across loads, so each such row forms its own run and is never closed.
    with_adjacent = loads.withColumns(
        {
            "_previous": lag(version).over(window),
            "_next": when(has_key, lead(version).over(window)),
        }
    )
    continues_run = has_key & col("_previous").eqNullSafe(version)
    run_start = struct(
        spec.loaded,
        spec.valid_from().alias("valid_from"),
        col("_previous").isNull().alias("leads"),
    )
    runs = with_adjacent.withColumn(
        "_opening", last(when(~continues_run, run_start), ignorenulls=True).over(window)
    )
    run_ends = runs.filter(~col("_next").eqNullSafe(version)).withColumn(
        "_earliest", -unix_date(load_date)
    )

    is_closed = col("_next").isNotNull()
    versions = keep_latest(run_ends, spec.version, ["_earliest"]).withColumns(
        {
            spec.loaded: col("_opening")[spec.loaded],
            "valid_from": col("_opening.valid_from"),
            "valid_to": when(is_closed, col("_next")[spec.modified]).otherwise(
                timestamp_literal(OPEN_END_DATE)
            ),
            "is_current": ~is_closed,
            "_leads": col("_opening.leads"),
        }
    )
    return versions.drop(load_date, "_previous", "_next", "_opening", "_earliest")
