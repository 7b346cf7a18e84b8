"""Tests for stream restarts and for streaming deduplication, whose result cannot be expressed in SQL."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.session import overridden
from fleetloom.stations.dataset import DROP_FILES
from fleetloom.storage.snapshot import (
    SnapshotTable,
    create_workspace_table,
    write_and_read_back,
)
from fleetloom.streaming import monitoring, sql, stations, vehicles
from fleetloom.streaming.queries import stream_vehicle_dedupe
from fleetloom.streaming.runner import StreamConfig, read_stream, replay
from fleetloom.vehicles.dataset import LANDING
from fleetloom.vehicles.schema import LANDING_SCHEMA, vehicle_key
from tests.support import SimulatedCrash, assert_matches_sql, to_multiset, stop, table


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends records to the landing folder and reads the folder as a stream."""

    def append_and_read_stream(*records):
        table(spark, LANDING_SCHEMA, records).coalesce(1).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        return read_stream(spark, str(tmp_path / "landing"), LANDING_SCHEMA)

    return append_and_read_stream


@pytest.mark.parametrize("stored", [False, True])
def test_batch_is_applied_exactly_once_after_crash_before_or_after_commit(
    spark, odd_data, progress, monkeypatch, stored
):
    file_stream = replay(spark, DROP_FILES.location(odd_data), DROP_FILES.schema)
    mapping = create_workspace_table(spark, "mapping")
    original_commit = SnapshotTable._commit

    def crash_on_second_batch(self, base, *args):
        if base.number == 0 or stored:
            original_commit(self, base, *args)
        if base.number == 1:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "_commit", crash_on_second_batch)
        stations.maintain_mapping(file_stream, mapping, progress)
    stations.maintain_mapping(file_stream, mapping, progress)
    assert mapping.versions() == [1, 2, 3]
    assert_matches_sql(mapping.read(), sql.STREAM_STATION_MAPPING, odd_data)


def test_dedupe_emits_one_source_row_per_version(spark, odd_data):
    landing = LANDING.read(spark, odd_data)
    source_rows = landing.select(
        vehicle_key(), "lastmodifieddate", "record_id", "ingest_timestamp"
    ).collect()
    events = stream_vehicle_dedupe(spark, odd_data).collect()
    assert to_multiset(event[:2] for event in events) == to_multiset(
        {row[:2] for row in source_rows}
    )
    assert set(events) <= set(source_rows)


def test_versions_are_deduplicated_across_restarts_without_rewriting_events(
    spark, arrive, progress
):
    events = create_workspace_table(spark, "events")
    vehicles.emit_new_versions(arrive({"record_id": 1}), events, progress)
    initial_files = set(events.read().inputFiles())
    vehicles.emit_new_versions(
        arrive({"record_id": 2}, {"record_id": 3, "code": "a"}), events, progress
    )
    assert to_multiset(events.read()) == to_multiset(
        [(None, None, 1, None), ("a", None, 3, None)]
    )
    assert initial_files < set(events.read().inputFiles())


def test_staging_ignores_empty_batches_and_late_stale_records(spark, arrive, progress):
    staging = create_workspace_table(spark, "staging")
    vehicles.maintain_staging(
        arrive(dict(record_id=1, code="a", model="new", ingest_year=2026)),
        staging,
        progress,
    )
    vehicles.maintain_staging(arrive(), staging, progress)
    assert staging.versions() == [1]
    vehicles.maintain_staging(
        arrive(dict(record_id=2, code="a", model="old", ingest_year=2025)),
        staging,
        progress,
    )
    assert to_multiset(staging.read().select("vehicle_key", "model")) == to_multiset(
        [("a", "new")]
    )


def test_late_arriving_version_is_inserted_between_adjacent_versions(
    spark, arrive, progress
):
    april, may, june = (
        {"record_id": m, "code": "a", "lastmodifieddate": datetime(2026, m, 1)}
        for m in (4, 5, 6)
    )
    dimension = create_workspace_table(spark, "dimension")
    vehicles.maintain_history(
        arrive(june, april, {**april, "record_id": 9, "code": "b"}), dimension, progress
    )
    vehicles.maintain_history(arrive(may), dimension, progress)
    history = dimension.read().selectExpr(
        "vehicle_key", "month(valid_from)", "month(valid_to)", "is_current"
    )
    assert to_multiset(history) == to_multiset(
        [("a", 4, 5, False), ("a", 5, 6, False), ("a", 6, 12, True), ("b", 4, 12, True)]
    )


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the shuffle bytes it wrote, as reported by Spark's status store."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize(
    "job",
    ["maintain_staging", "maintain_history", "emit_new_versions", "pass_on_unloaded"],
)
def test_small_batch_writes_and_shuffles_small_fraction_of_large_table(
    spark, tmp_path, arrive, progress, job
):
    fleet = spark.range(100_000).selectExpr(
        "id AS record_id", "md5(string(id)) AS code"
    )
    fleet.write.parquet(str(tmp_path / "landing"))
    updates = [
        dict(code=row.code, lastmodifieddate=datetime(2026, 4, 1))
        for row in fleet.filter("id < 100").collect()
    ]
    loaded_versions = fleet.selectExpr(
        "code AS vehicle_key", "TIMESTAMP_NTZ '2026-03-01' AS last_modified_date"
    )
    target = create_workspace_table(spark, "large")
    dimension_args = (
        [write_and_read_back(loaded_versions, "known")]
        if job == "pass_on_unloaded"
        else []
    )

    def measure_batch_shuffle(*records):
        return measure_shuffle_bytes(
            spark,
            partial(
                getattr(vehicles, job),
                arrive(*records),
                *dimension_args,
                target,
                progress,
            ),
        )

    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "100k",
    }
    with overridden(spark, large_table_conf):
        full_load_bytes = measure_batch_shuffle()
        initial_files = set(target.read().inputFiles())
        assert measure_batch_shuffle(*updates) < full_load_bytes / 20
    assert len(initial_files) >= 8 and initial_files < set(target.read().inputFiles())
    assert (
        100
        <= spark.read.parquet(*set(target.read().inputFiles()) - initial_files).count()
        <= 200
    )


def test_hourly_counts_recover_from_failed_batch_and_include_late_rows(
    spark, arrive, progress, monkeypatch
):
    march = datetime(2026, 3, 1, 2)
    may = datetime(2026, 5, 1, 2)
    metrics = create_workspace_table(spark, "metrics")
    initial_stream = arrive({"ingest_timestamp": march}, {"ingest_timestamp": may})
    monitoring.maintain_hourly_metrics(initial_stream, metrics, progress)
    late_stream = arrive({"ingest_timestamp": march})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "_commit", stop)
        monitoring.maintain_hourly_metrics(late_stream, metrics, progress)
    monitoring.maintain_hourly_metrics(late_stream, metrics, progress)
    assert to_multiset(
        metrics.read().select("window_start", "row_count")
    ) == to_multiset([(march, 2), (may, 1)])


def test_late_row_merges_two_sessions(spark, arrive, progress):
    timestamps = [
        datetime(2026, 3, 1, 2),
        datetime(2026, 3, 1, 2, 30),
        datetime(2026, 3, 1, 3),
    ]
    first, middle, last = (
        {"record_id": n, "companyid": "7", "ingest_timestamp": ts}
        for n, ts in enumerate(timestamps)
    )
    sessions = create_workspace_table(spark, "sessions")
    monitoring.maintain_sessions(arrive(first, last), sessions, progress)
    assert sessions.read().count() == 2
    monitoring.maintain_sessions(arrive(middle), sessions, progress)
    assert to_multiset(sessions.read()) == to_multiset(
        [("7", timestamps[0], timestamps[2], 3)]
    )


def test_restarted_stream_emits_only_new_records(spark, odd_data, arrive, progress):
    unloaded = create_workspace_table(spark, "unloaded")
    dimension = DIMENSION.read(spark, odd_data)
    for record_id in (1, 2):
        vehicles.pass_on_unloaded(
            arrive({"record_id": record_id, "code": "unseen"}),
            dimension,
            unloaded,
            progress,
        )
    assert to_multiset(unloaded.read()) == to_multiset(
        (record_id, "unseen", None, "unknown_key") for record_id in (1, 2)
    )
