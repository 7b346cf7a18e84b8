"""Test SCD Type 2 merge rules, parity with an in-place reference merge, and rerun guarantees of the dimension jobs."""

import logging
import random
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from fleetloom.dimension import load, upkeep
from fleetloom.dimension.catch_up import catch_up
from fleetloom.dimension.dataset import DIMENSION
from fleetloom.dimension.schema import VEHICLES
from fleetloom.operators import replay, scd, timeline
from fleetloom.operators.latest import DuplicateKeyError
from fleetloom.operators.scd import OPEN_END_DATE, DimensionSpec
from fleetloom.storage.files import Folder
from fleetloom.storage.snapshot import create_workspace_table, write_and_read_back
from fleetloom.vehicles.dataset import LANDING, STAGING
from fleetloom.vehicles.schema import LANDING_SCHEMA
from tests.support import SimulatedCrash, to_multiset, stop, table

FLOOR_DATE = datetime(2026, 3, 1)
SPEC = DimensionSpec("key", "modified", "created", "loaded", FLOOR_DATE)
STAGED_SCHEMA = "key string, modified timestamp_ntz, created timestamp_ntz, loaded int, plate string"
VERSIONS_SCHEMA = f"{STAGED_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
EARLY = datetime(2026, 2, 1)
T0 = datetime(2026, 4, 1)
T1 = datetime(2026, 5, 1)
T2 = datetime(2026, 6, 1)


def old(key, modified, valid_to=OPEN_END_DATE, is_current=True, plate="old"):
    return key, modified, None, 1, plate, FLOOR_DATE, valid_to, is_current


def new(key, modified, valid_from, created=None):
    return key, modified, created, 2, "new", valid_from, OPEN_END_DATE, True


MERGE_CASES = {
    "date changed": (
        [old("K", T1)],
        ("K", T2, None),
        [old("K", T1, T2, False), new("K", T2, T2)],
    ),
    "date unchanged": ([old("K", T1)], ("K", T1, None), [old("K", T1, plate="new")]),
    "both dates null": (
        [old("K", None)],
        ("K", None, None),
        [old("K", None, plate="new")],
    ),
    "date turns null": (
        [old("K", T1)],
        ("K", None, T0),
        [old("K", T1, None, False), new("K", None, T0, T0)],
    ),
    "date before the floor": (
        [old("K", T1)],
        ("K", EARLY, None),
        [old("K", T1, EARLY, False), new("K", EARLY, FLOOR_DATE)],
    ),
    "back to an old date": (
        [old("K", T0, T1, False), old("K", T1)],
        ("K", T0, None),
        [old("K", T0, T1, False), old("K", T1, T0, False)],
    ),
    "new key without dates": (
        [old("K", T1)],
        ("L", None, None),
        [old("K", T1), new("L", None, FLOOR_DATE)],
    ),
    "null key, new date": (
        [old(None, T1)],
        (None, T2, None),
        [old(None, T1), new(None, T2, T2)],
    ),
    "null key, known date": ([old(None, T1)], (None, T1, None), [old(None, T1)]),
    "null flag": (
        [old("K", T1, is_current=None)],
        ("K", T2, None),
        [old("K", T1, is_current=None), new("K", T2, T2)],
    ),
}


@pytest.mark.parametrize("case", MERGE_CASES)
def test_merge_case(spark, case):
    initial_rows, staged_row, expected = MERGE_CASES[case]
    merged_df = scd.merge(
        table(spark, VERSIONS_SCHEMA, initial_rows),
        table(spark, STAGED_SCHEMA, [(*staged_row, 2, "new")]),
        SPEC,
    )
    assert to_multiset(merged_df) == to_multiset(expected)


def reference_merge_in_place(versions: dict, staged_rows: list[tuple]) -> None:
    """Merge staged rows one at a time into a dict of versions keyed by (key, modified date)."""
    for key, modified, created, loaded, plate in staged_rows:
        for (existing_key, existing_modified), row in versions.items():
            if key is not None and existing_key == key and row["is_current"]:
                is_same_version = existing_modified == modified
                row |= (
                    {"created": created, "plate": plate}
                    if is_same_version
                    else {"valid_to": modified, "is_current": False}
                )
        valid_from = max(modified or created or FLOOR_DATE, FLOOR_DATE)
        new_version = dict(
            created=created,
            loaded=loaded,
            plate=plate,
            valid_from=valid_from,
            valid_to=OPEN_END_DATE,
            is_current=True,
        )
        versions.setdefault((key, modified), new_version)


def test_sequential_merges_and_single_replay_match_reference_merge(spark):
    rng = random.Random(8)
    dates = [None, EARLY, T0, T1]
    dimension_df = table(spark, VERSIONS_SCHEMA, [])
    versions = {}
    loaded_rows = []
    for day in range(1, 7):
        keys = [None, *map(str, rng.sample(range(60), 45))]
        staged_rows = [
            (
                key,
                rng.choice(dates),
                rng.choice(dates),
                day,
                rng.choice([None, "a", "b"]),
            )
            for key in keys
        ]
        loaded_rows += [(*row, date(2026, 7, day)) for row in staged_rows]
        reference_merge_in_place(versions, staged_rows)
        dimension_df = write_and_read_back(
            scd.merge(dimension_df, table(spark, STAGED_SCHEMA, staged_rows), SPEC),
            "dimension",
        )
        assert to_multiset(dimension_df) == to_multiset(
            (*version_key, *row.values()) for version_key, row in versions.items()
        )
    assert to_multiset(
        replay.replay(
            table(spark, f"{STAGED_SCHEMA}, day date", loaded_rows), SPEC, "day"
        )
    ) == to_multiset(dimension_df)


def test_catch_up_matches_reference_merge_on_inconsistent_dimension(spark):
    rng = random.Random(10)
    dates = [None, EARLY, T0, T1]
    keys = [None, *map(str, range(150))]
    initial_rows = [
        old(
            key,
            modified,
            rng.choice([OPEN_END_DATE, T2, None]),
            rng.choice([True, True, False, None]),
        )
        for key in keys
        for modified in rng.sample(dates, rng.randint(0, 3))
    ]
    value_columns = ("created", "loaded", "plate", *scd.VALIDITY_COLUMNS)
    versions = {row[:2]: dict(zip(value_columns, row[2:])) for row in initial_rows}
    loaded_rows = []
    for day in range(2, 6):
        staged_rows = [
            (key, rng.choice(dates), rng.choice(dates), day, str(day))
            for key in keys
            if rng.random() < 0.6
        ]
        loaded_rows += [(*row, date(2026, 7, day)) for row in staged_rows]
        reference_merge_in_place(versions, staged_rows)
    result_df = replay.catch_up(
        table(spark, VERSIONS_SCHEMA, initial_rows),
        table(spark, f"{STAGED_SCHEMA}, day date", loaded_rows),
        SPEC,
        "day",
    )
    assert to_multiset(result_df) == to_multiset(
        (*version_key, *row.values()) for version_key, row in versions.items()
    )


def test_second_catch_up_is_skipped(spark, sample_data):
    landing_df = LANDING.read(spark, sample_data)
    dimension = DIMENSION.as_target(spark, sample_data)
    assert [catch_up(landing_df, dimension).status for _ in range(2)] == [
        "done",
        "skipped",
    ]


def make_october_record(record_id, code, delivery_day, ingest_day_hour, modified_day):
    timestamps = {
        "ingest_timestamp": datetime(2026, 10, *ingest_day_hour),
        "lastmodifieddate": datetime(2026, 10, modified_day),
    }
    return dict(
        record_id=record_id,
        code=code,
        ingest_year=2026,
        ingest_month=10,
        ingest_day=delivery_day,
        **timestamps,
    )


@pytest.mark.parametrize("first_load", [catch_up, load.rebuild])
def test_late_arriving_rows_are_loaded_without_skipping_next_delivery(
    spark, first_load
):
    dimension = create_workspace_table(spark, "dimension")
    landing_rows = []

    def append_and_load(*records, job=catch_up):
        landing_rows.extend(records)
        status = job(table(spark, LANDING_SCHEMA, landing_rows), dimension).status
        return status, sorted(
            dimension.read()
            .selectExpr("vehicle_key", "day(valid_from)", "day(valid_to)")
            .collect()
        )

    # A row for October 10 arrives two weeks late, one hour before the October 24 delivery.
    append_and_load(
        make_october_record(1, "a", 10, (10, 2), 5),
        make_october_record(2, "b", 10, (24, 1), 6),
        job=first_load,
    )
    assert append_and_load(make_october_record(3, "a", 24, (24, 2), 20)) == (
        "done",
        [("a", 5, 20), ("a", 20, 31), ("b", 6, 31)],
    )
    expected_history = [
        ("a", 5, 9),
        ("a", 9, 20),
        ("a", 20, 31),
        ("b", 6, 31),
        ("c", 7, 31),
    ]
    assert append_and_load(
        make_october_record(4, "a", 10, (30, 2), 9),
        make_october_record(5, "c", 10, (10, 3), 7),
    ) == ("done", expected_history)
    assert append_and_load() == ("skipped", expected_history)


def test_rebuild_from_empty_landing_leaves_dimension_unchanged(
    spark, odd_data, empty_data
):
    dimension = DIMENSION.as_target(spark, odd_data)
    assert load.rebuild(LANDING.read(spark, empty_data), dimension).status == "skipped"
    assert dimension.versions() == [1]


def read_closed_rows(dimension):
    return (
        dimension.read()
        .filter(~scd.is_live(VEHICLES.key))
        .select(*DIMENSION.schema.names)
    )


def read_untouched_files(previous_df, dimension):
    untouched_files = set(previous_df.inputFiles()) & set(dimension.read().inputFiles())
    return dimension.spark.read.schema(DIMENSION.schema).parquet(*untouched_files)


def test_subsequent_merges_do_not_rewrite_closed_history_files(spark, sample_data):
    staging = STAGING.as_target(spark, sample_data)
    dimension = DIMENSION.as_target(spark, sample_data)
    load.merge_staging(staging, dimension)
    first_run_df = dimension.read()
    closed_df = read_closed_rows(dimension)
    load.merge_staging(staging, dimension)
    assert to_multiset(read_untouched_files(first_run_df, dimension)) == to_multiset(
        closed_df
    )
    assert to_multiset(dimension.read()) == to_multiset(first_run_df)


def test_loads_after_repair_do_not_rewrite_closed_history_files(spark, odd_data):
    staging = STAGING.as_target(spark, odd_data)
    dimension = DIMENSION.as_target(spark, odd_data)
    upkeep.repair_timelines(dimension)
    for job in (
        partial(load.merge_staging, staging),
        partial(upkeep.retire_missing, staging.read()),
        partial(load.merge_tracked, staging.read(), tracked=["model"], load_time=T2),
        partial(
            catch_up,
            table(
                spark, LANDING_SCHEMA, [make_october_record(1, "7", 24, (24, 2), 20)]
            ),
        ),
    ):
        closed_df = read_closed_rows(dimension)
        previous_version = dimension.latest_version()
        job(dimension)
        assert dimension.latest_version() == previous_version + 1
        assert to_multiset(read_untouched_files(closed_df, dimension)) == to_multiset(
            closed_df
        )


REWRITE_OPERATIONS = {
    "merge": lambda df, staged_df: scd.merge(df, staged_df, VEHICLES),
    "tracked": partial(
        scd.merge_tracked,
        key=VEHICLES.key,
        tracked=["model"],
        load_time=T2,
        kept=[VEHICLES.loaded],
    ),
    "close missing": lambda df, staged_df: scd.close_missing_keys(
        df, staged_df, VEHICLES, T2
    ),
    "repair": lambda df, staged_df: timeline.repair_validity_intervals(df, VEHICLES),
    "rollback": lambda df, staged_df: timeline.roll_back(df, VEHICLES, T2),
}


@pytest.mark.parametrize("name", REWRITE_OPERATIONS)
def test_rewrite_operation_is_idempotent(spark, odd_data, name):
    initial_df = DIMENSION.read(spark, odd_data)
    staged_df = STAGING.read(spark, odd_data)
    first_run_df = write_and_read_back(
        REWRITE_OPERATIONS[name](initial_df, staged_df).select(initial_df.columns),
        "dimension",
    )
    assert (
        to_multiset(initial_df)
        != to_multiset(first_run_df)
        == to_multiset(
            REWRITE_OPERATIONS[name](first_run_df, staged_df).select(initial_df.columns)
        )
    )


def test_initial_load_creates_dimension_and_logs_start_and_finish(
    spark, odd_data, caplog
):
    staging = STAGING.as_target(spark, odd_data)
    dimension = create_workspace_table(spark, "dimension")
    with caplog.at_level(logging.INFO, "fleetloom"):
        result = load.merge_staging(staging, dimension)
    assert (result.status, result.rows_read) == ("done", staging.read().count())
    assert to_multiset(
        dimension.read().filter("is_current").drop(*scd.VALIDITY_COLUMNS)
    ) == to_multiset(staging.read())
    assert "started" in caplog.text and "finished" in caplog.text


def test_interrupted_merge_leaves_dimension_unchanged_and_retry_succeeds(
    spark, odd_data, monkeypatch
):
    staging = STAGING.as_target(spark, odd_data)
    dimension = DIMENSION.as_target(spark, odd_data)
    initial_df = dimension.read()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", stop)
        load.merge_staging(staging, dimension)
    assert to_multiset(dimension.read()) == to_multiset(initial_df)
    load.merge_staging(staging, dimension)
    assert to_multiset(dimension.read()) == to_multiset(
        scd.merge(initial_df, staging.read(), VEHICLES)
    )


def test_duplicate_staging_key_fails_merge_before_write(spark, odd_data):
    staging = STAGING.as_target(spark, odd_data)
    dimension = DIMENSION.as_target(spark, odd_data)
    staging.append(staging.read())
    with pytest.raises(DuplicateKeyError):
        load.merge_staging(staging, dimension)
    assert dimension.versions() == [1]


def test_retire_missing_is_skipped_when_staging_has_no_ingest_timestamp(
    spark, odd_data
):
    dimension = DIMENSION.as_target(spark, odd_data)
    null_timestamp_df = STAGING.read(spark, odd_data).filter(
        col("ingest_timestamp").isNull()
    )
    assert upkeep.retire_missing(null_timestamp_df, dimension).status == "skipped"
    assert dimension.versions() == [1]


def test_late_versions_are_inserted_once_and_next_merge_drops_spliced_column(
    spark, odd_data
):
    landing_df = LANDING.read(spark, odd_data)
    dimension = DIMENSION.as_target(spark, odd_data)
    upkeep.insert_late_versions(landing_df, dimension)
    first_run_df = dimension.read()
    upkeep.insert_late_versions(landing_df, dimension)
    assert (
        to_multiset(dimension.read())
        == to_multiset(first_run_df.withColumn("spliced", lit(False)))
        != to_multiset(first_run_df)
    )
    load.merge_staging(STAGING.as_target(spark, odd_data), dimension)
    assert dimension.read().schema == DIMENSION.schema


def test_extend_key_map_is_idempotent(spark, odd_data):
    key_map = create_workspace_table(spark, "ids")
    versions_df = DIMENSION.read(spark, odd_data)
    assert load.extend_key_map(versions_df, key_map) == 0
    assert load.extend_key_map(versions_df, key_map) == versions_df.count()
    assert key_map.versions() == [1]
