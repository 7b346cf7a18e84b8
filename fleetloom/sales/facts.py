"""Load the sales fact table, and restate it when station or vehicle history changes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_element_at

from fleetloom.dimension.load import extend_key_map
from fleetloom.dimension.schema import KEY_MAP_SCHEMA, VEHICLES
from fleetloom.functions.text import tidy_code
from fleetloom.operators.intervals import as_of_join
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.skew import find_hot_key_hashes, find_hot_keys, join_salted
from fleetloom.results import DONE, SKIPPED, JobResult
from fleetloom.stations.mapping import number_timelines
from fleetloom.stations.schema import ERP_NUMBER, VENDOR_ID
from fleetloom.storage.refresh import RefreshTarget
from fleetloom.storage.snapshot import BatchId, SnapshotTable
from fleetloom.storage.workspace import materialize, materialized
from fleetloom.vehicles.schema import vehicle_key

log = logging.getLogger(__name__)

MEASURE_COLUMNS = ("quantity_milli", "unit", "amount_cents")
REFERENCE_COLUMNS = (ERP_NUMBER, "version_id")
FACT_COLUMNS = (
    "sale_id",
    "sold_at",
    VENDOR_ID,
    ERP_NUMBER,
    VEHICLES.key,
    "version_id",
    *MEASURE_COLUMNS,
)


@dataclass(frozen=True)
class HotKeys:
    """Skewed station and vehicle keys with too many sales for one task. They affect performance, never the result."""

    station_digests: list[int]
    vehicles: list


def clean_sales(sales_df: DataFrame) -> DataFrame:
    """Normalize the station ID, derive ``vehicle_key`` and deduplicate. Rows sharing a ``sale_id`` are duplicates."""
    key_cols = tidy_code(VENDOR_ID).alias(VENDOR_ID), vehicle_key().alias(VEHICLES.key)
    return sales_df.select("sale_id", "sold_at", *key_cols, *MEASURE_COLUMNS).distinct()


def with_station_number(
    sales_df: DataFrame,
    timelines_df: DataFrame,
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Add the station's ERP number as of the sale date, looked up in the output of ``number_timelines``."""
    entries_to_date = F.filter(
        "numbers", lambda entry: entry.since <= col("sold_at").cast("date")
    )
    joined_df = join_salted(sales_df, timelines_df, [VENDOR_ID], "left", hot_key_hashes)
    return joined_df.withColumn(
        ERP_NUMBER, try_element_at(entries_to_date, lit(-1))["number"]
    ).drop("numbers")


def find_hot_vehicle_keys(sales_df: DataFrame, dimension_df: DataFrame) -> list:
    """Return the vehicle keys whose combined sales and dimension rows are too many for one task."""
    return find_hot_keys(
        sales_df.select(VEHICLES.key).union(dimension_df.select(VEHICLES.key)),
        VEHICLES.key,
    )


def with_vehicle_version(
    sales_df: DataFrame,
    dimension_df: DataFrame,
    columns: Sequence[str],
    hot_keys: Sequence,
    hot_dimension_keys: Sequence | None = None,
) -> DataFrame:
    """Add ``columns`` from the latest vehicle version valid at the time of sale, and the number of ``matches``."""
    version_cols = [VEHICLES.modified, *columns]
    return as_of_join(
        sales_df,
        dimension_df,
        VEHICLES.key,
        "sold_at",
        "sale_id",
        version_cols,
        hot=hot_keys,
        hot_intervals=hot_dimension_keys,
    )


def load_facts(
    sales_df: DataFrame,
    stations_df: DataFrame,
    dimension_df: DataFrame,
    key_map: SnapshotTable,
    facts: RefreshTarget,
) -> HotKeys:
    """Overwrite the fact table with each sale and its point-in-time station number and vehicle ``version_id``.

    ``stations_df`` is the station landing table. Missing versions are added to ``key_map`` first. Sales without a
    timestamp or a match are kept, with null references. Returns the hot keys, which :func:`restate_facts` can reuse.
    """
    with materialized(clean_sales(sales_df), "sales") as cleaned_df:
        hot_keys = _find_hot_keys(cleaned_df, dimension_df)
        facts.replace(
            _with_dimension_references(
                cleaned_df, stations_df, dimension_df, key_map, hot_keys
            ).select(*FACT_COLUMNS)
        )
    return hot_keys


def restate_facts(
    stations_df: DataFrame,
    dimension_df: DataFrame,
    key_map: SnapshotTable,
    facts: SnapshotTable,
    journal: SnapshotTable,
    hot_keys: HotKeys | None = None,
) -> JobResult:
    """Recompute each stored sale's station number and vehicle version from the current tables, and journal the changes.

    The journal is a write-ahead log: corrections are appended to it first and then applied from it, so the next run
    completes an interrupted one. Only fact files containing a corrected sale are rewritten. A stored sale's station ID
    and vehicle key never change, so the ``hot_keys`` from :func:`load_facts` stay valid; if omitted, they are recomputed.
    """
    _apply_journal(facts, journal)
    old_names = {name: f"old_{name}" for name in REFERENCE_COLUMNS}
    existing_df = facts.read().withColumnsRenamed(old_names)
    recomputed_df = _with_dimension_references(
        existing_df,
        stations_df,
        dimension_df,
        key_map,
        hot_keys or _find_hot_keys(existing_df, dimension_df),
    )
    changed_df = recomputed_df.filter(
        " OR ".join(
            f"{old_name} IS DISTINCT FROM {name}"
            for name, old_name in old_names.items()
        )
    )
    change_exprs = (
        expr
        for name, old_name in old_names.items()
        for expr in (old_name, f"{name} AS new_{name}")
    )
    entries_df = changed_df.selectExpr(
        "sale_id", "sold_at", "amount_cents", *change_exprs
    )
    with materialized(
        entries_df.withColumn("facts_version", lit(facts.latest_version())), "moved"
    ) as corrections_df:
        if corrections_df.isEmpty():
            log.info("no sale has moved; %s stays as it is", facts)
            return JobResult(SKIPPED)
        journal.append(corrections_df, _restatement_batch_id(facts))
    _apply_journal(facts, journal)
    return JobResult(DONE)


def _find_hot_keys(sales_df: DataFrame, dimension_df: DataFrame) -> HotKeys:
    return HotKeys(
        find_hot_key_hashes(sales_df, [VENDOR_ID]),
        find_hot_vehicle_keys(sales_df, dimension_df),
    )


def _with_dimension_references(
    sales_df: DataFrame,
    stations_df: DataFrame,
    dimension_df: DataFrame,
    key_map: SnapshotTable,
    hot_keys: HotKeys,
) -> DataFrame:
    extend_key_map(dimension_df, key_map)
    versions_df = dimension_df.select(*VEHICLES.version, "valid_from", "valid_to")
    versions_with_ids_df = join_null_safe(
        versions_df, key_map.read_or_empty(KEY_MAP_SCHEMA), VEHICLES.version
    )
    # Vehicles with many sales rarely have many versions, and only long version histories need to be sorted in slices.
    hot_dimension_keys = find_hot_keys(dimension_df, VEHICLES.key)
    hot_vehicle_keys = list(dict.fromkeys([*hot_keys.vehicles, *hot_dimension_keys]))
    # Materialize the timelines: hot and non-hot vehicle keys are joined separately, and both branches read them.
    timelines_df = materialize(number_timelines(stations_df), "number_timelines")
    enriched_df = with_station_number(sales_df, timelines_df, hot_keys.station_digests)
    return with_vehicle_version(
        enriched_df,
        versions_with_ids_df,
        ["version_id"],
        hot_vehicle_keys,
        hot_dimension_keys,
    )


def _restatement_batch_id(facts: SnapshotTable) -> BatchId:
    return BatchId("restatement", facts.latest_version())


def _apply_journal(facts: SnapshotTable, journal: SnapshotTable) -> None:
    """Apply any corrections journalled for the current version of the fact table."""
    if not journal.holds(_restatement_batch_id(facts)):
        return
    new_references = struct(
        *(col(f"new_{name}").alias(name) for name in REFERENCE_COLUMNS)
    ).alias("new")
    corrections_df = (
        journal.read()
        .filter(col("facts_version") == facts.latest_version())
        .select("sale_id", new_references)
    )

    def apply_corrections(df: DataFrame) -> DataFrame:
        updated_cols = {
            name: coalesce("new", struct(*REFERENCE_COLUMNS))[name]
            for name in REFERENCE_COLUMNS
        }
        return (
            df.join(corrections_df, "sale_id", "left")
            .withColumns(updated_cols)
            .drop("new")
        )

    facts.update(corrections_df, ["sale_id"], apply_corrections)
