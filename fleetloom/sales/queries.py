"""Sales jobs and reports, each run against a dataset directory.

The dataset is read-only. Jobs that write use their own tables in the shared workspace, then read back and return the
target table.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.dimension.queries import vehicle_dimension_merge
from fleetloom.sales import reports
from fleetloom.sales.dataset import SALES
from fleetloom.sales.facts import HotKeys, load_facts, restate_facts
from fleetloom.sales.schema import JOURNAL_SCHEMA
from fleetloom.stations import dataset as stations
from fleetloom.stations.queries import station_landing_backfill
from fleetloom.storage.snapshot import (
    SnapshotTable,
    create_workspace_table,
    write_and_read_back,
)
from fleetloom.vehicles import dataset as vehicles


def fuel_sales_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, enriching each sale with its ERP station number and vehicle version at the time of sale."""
    _, facts, _ = _load_fact_tables(spark, data_dir)
    return facts.read()


def fuel_sales_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the facts after loading late-arriving station files and staged vehicles, and return the journal."""
    key_map, facts, hot_keys = _load_fact_tables(spark, data_dir)
    landing_df = station_landing_backfill(spark, data_dir)
    dimension_df = vehicle_dimension_merge(spark, data_dir)
    journal = create_workspace_table(spark, "sales_journal")
    restate_facts(landing_df, dimension_df, key_map, facts, journal, hot_keys)
    return journal.read_or_empty(JOURNAL_SCHEMA).drop("facts_version")


def fuel_card_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales that are inconsistent with their vehicle or its previous sale, and store them for manual review."""
    findings_df = reports.detect_suspected_misuse(
        SALES.read(spark, data_dir), DIMENSION.read(spark, data_dir)
    )
    return write_and_read_back(findings_df, "card_findings")


def vehicle_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's actual fuel consumption, electricity consumption and cost per distance, by month."""
    return reports.compute_energy_consumption(
        SALES.read(spark, data_dir), vehicles.LANDING.read(spark, data_dir)
    )


def _load_fact_tables(
    spark: SparkSession, data_dir: str
) -> tuple[SnapshotTable, SnapshotTable, HotKeys]:
    key_map = create_workspace_table(spark, "version_ids")
    facts = create_workspace_table(spark, "sales_facts")
    hot_keys = load_facts(
        *(
            table.read(spark, data_dir)
            for table in (SALES, stations.LANDING, DIMENSION)
        ),
        key_map,
        facts
    )
    return key_map, facts, hot_keys
