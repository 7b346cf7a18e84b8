"""Tests for failure recovery and read volume in the sales jobs that write to two tables."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.operators.skew import HOT_KEY_SETTING
from fleetloom.sales.dataset import SALES
from fleetloom.sales.facts import load_facts, restate_facts
from fleetloom.session import overridden
from fleetloom.stations.dataset import LANDING
from fleetloom.storage.snapshot import SnapshotTable, create_workspace_table
from fleetloom.streaming.runner import StreamConfig, replay
from fleetloom.streaming.sales import maintain_turnover
from fleetloom.streaming.sql import STREAM_STATION_TURNOVER
from tests.support import SimulatedCrash, assert_matches_sql, to_multiset, stop, table


def test_restatement_retry_after_journal_write_does_not_duplicate_entries(
    spark, odd_data, monkeypatch
):
    sales, stations, dimension = (
        dataset.read(spark, odd_data) for dataset in (SALES, LANDING, DIMENSION)
    )
    key_map, facts, journal, reloaded = (
        create_workspace_table(spark, name)
        for name in ("keys", "facts", "journal", "reloaded")
    )
    load_facts(
        sales,
        stations.filter("ingest_day > '02'"),
        dimension.filter("is_current"),
        key_map,
        facts,
    )
    facts_before = to_multiset(facts.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SnapshotTable, "update", stop)
        restate_facts(stations, dimension, key_map, facts, journal)
    assert to_multiset(facts.read()) == facts_before

    restate_facts(stations, dimension, key_map, facts, journal)
    load_facts(sales, stations, dimension, key_map, reloaded)
    assert to_multiset(facts.read()) == to_multiset(reloaded.read())
    assert (
        journal.read().count() == (facts_before - to_multiset(facts.read())).total() > 0
    )
    assert (facts.versions(), journal.versions()) == ([1, 2], [1])


def test_turnover_retry_after_recording_batch_sales_counts_them_once(
    spark, odd_data, tmp_path, monkeypatch
):
    totals = create_workspace_table(spark, "turnover")
    original_upsert = SnapshotTable.upsert
    sales = replay(spark, SALES.location(odd_data), SALES.schema)
    job_args = (
        sales,
        LANDING.read(spark, odd_data),
        totals,
        create_workspace_table(spark, "counted"),
        StreamConfig(str(tmp_path)),
    )

    def crash_on_second_batch(self, *args):
        return stop() if self.latest_version() else original_upsert(self, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "upsert", crash_on_second_batch)
        maintain_turnover(*job_args)
    maintain_turnover(*job_args)
    assert_matches_sql(totals.read(), STREAM_STATION_TURNOVER, odd_data)


def test_load_and_restatement_each_scan_stations_once_despite_hot_keys(
    unusual_session, odd_data
):
    spark = unusual_session
    sales, stations, dimension = (
        dataset.read(spark, odd_data) for dataset in (SALES, LANDING, DIMENSION)
    )
    key_map, facts, journal = (
        create_workspace_table(spark, name) for name in ("keys", "facts", "journal")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tracked_stations = stations.mapInArrow(count_rows, stations.schema)
    load_facts(sales, tracked_stations, dimension, key_map, facts)
    assert rows_read.value == stations.count() > 0
    restate_facts(tracked_stations, dimension, key_map, facts, journal)
    assert rows_read.value == 2 * stations.count()


def track_rows_read(snapshot_table, monkeypatch):
    """Patch the table's ``read`` and return an accumulator that counts the rows subsequently read from it."""
    rows_read = snapshot_table.spark.sparkContext.accumulator(0)
    original_read = snapshot_table.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        snapshot_table,
        "read",
        lambda: original_read().mapInArrow(count_rows, original_read().schema),
    )
    return rows_read


def test_restatement_reuses_hot_keys_from_load_and_does_not_split_short_histories(
    unusual_session, monkeypatch
):
    spark, (march, may, june, december) = unusual_session, (
        datetime(2026, month, 1) for month in (3, 5, 6, 12)
    )
    # Synthetic sales: six for a pool vehicle (one duplicated, one with a null timestamp) and six with null keys.
    pool_keys = {"vendor_station_id": "S1", "companyid": "7", "code": "POOL"}
    sales = [
        pool_keys | {"sale_id": n, "sold_at": june if n else None}
        for n in (*range(6), 5)
    ]
    sales += [{"sale_id": n, "sold_at": june} for n in range(6, 12)]
    first_version = {"vehicle_key": "7-POOL", "valid_from": march, "valid_to": december}
    second_version = first_version | {"last_modified_date": may, "valid_from": may}
    stations = table(
        spark, LANDING.schema, [("S1", "042", None, None, june, "2026", "05", "01")]
    )
    old_dimension, new_dimension = (
        table(spark, DIMENSION.schema, rows)
        for rows in ([first_version], [first_version, second_version])
    )
    key_map, facts, journal = (
        create_workspace_table(spark, name) for name in ("keys", "facts", "journal")
    )

    with overridden(spark, {HOT_KEY_SETTING: "5"}):
        hot_keys = load_facts(
            table(spark, SALES.schema, sales),
            stations.limit(0),
            old_dimension,
            key_map,
            facts,
        )
        fact_rows_read = track_rows_read(facts, monkeypatch)
        key_rows_read = track_rows_read(key_map, monkeypatch)
        restate_facts(stations, new_dimension, key_map, facts, journal, hot_keys)

    assert (
        set(hot_keys.vehicles) == {"7-POOL", None}
        and len(hot_keys.station_digests) == 2
    )
    journal_entries = journal.read().drop("sold_at", "amount_cents", "facts_version")
    assert to_multiset(journal_entries) == to_multiset(
        (n, None, "42", 1, 2) for n in range(1, 6)
    )
    # Facts are scanned for hot keys and for the rest. The key map is scanned twice to extend it and once afterwards.
    assert fact_rows_read.value <= 2 * 12
    assert key_rows_read.value <= 2 * 1 + 2
