"""End-to-end CLI tests against the local filesystem."""

import os
from datetime import datetime

import pytest

from fleetloom import cli
from fleetloom.dimension import sql as dimension_sql
from fleetloom.dimension.dataset import DIMENSION
from fleetloom.sales.sql import FUEL_SALES_ENRICH
from fleetloom.stations import dataset as stations
from fleetloom.stations.sql import STATION_CURRENT_MAPPING
from fleetloom.storage.refresh import WarehouseTable
from fleetloom.storage.snapshot import SnapshotTable
from fleetloom.storage.workspace import unique_name
from fleetloom.streaming.sql import STREAM_LANDING_MONITOR
from fleetloom.vehicles.dataset import LANDING, STAGING
from fleetloom.vehicles.schema import landing_folder
from tests.support import assert_matches_sql, to_multiset, stop, write_files

MARCH_PARTITION = "year=2026/month=3/day=1"


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        cli.main(command.split())
        return capsys.readouterr().out.strip()

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "",
        "nightly --root r --environment dev",
        "ingest --source a --target b --separator ab",
        "publish --source a --target b --warehouse missing.toml",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(monkeypatch, line):
    monkeypatch.setattr(cli, "build_session", stop)
    with pytest.raises(SystemExit):
        cli.main(line.split())


def test_initial_nightly_load_and_individual_jobs(spark, odd_data, tmp_path, run):
    environment = unique_name("dev")
    env_dir = tmp_path / environment
    write_files(
        env_dir / "inbound/station_mapping",
        {f"{MARCH_PARTITION}/a.csv": "vendor_station_id\nV1"},
    )
    landing_folder(spark, f"{env_dir}/landing/vehicles").append(
        LANDING.read(spark, odd_data)
    )

    nightly_command = f"nightly --root {tmp_path} --environment {environment} --run-time 2026-11-30T01:00+01:00"
    assert run(nightly_command).count("done") == 5
    published_table = SnapshotTable(spark, f"{env_dir}/warehouse/station_mapping")
    assert published_table.read().collect() == [("V1", None, datetime(2026, 11, 30))]

    ingest_command = f"ingest --source {env_dir}/inbound --target {env_dir}/second --progress {env_dir}/progress"
    assert [
        run(ingest_command),
        run(ingest_command),
        run(f"compact --folder {env_dir}/second"),
    ] == ["done", "skipped", "done"]
    assert (
        run(
            f"backfill --source {env_dir}/inbound --target {env_dir}/second --run-time 2026-12-01"
        )
        == "done"
    )
    source = run(f"crawl --folder {env_dir}/second --database {environment}")
    assert run(f"publish --source {source} --target {environment}.pairs") == "done"
    assert spark.table(f"{environment}.pairs").collect() == [
        ("V1", None, datetime(2026, 12, 1))
    ]
    assert (
        run(f"stage --source {env_dir}/landing/vehicles --target {env_dir}/staging")
        == "done"
    )
    assert (
        run(f"merge --staging {env_dir}/staging --dimension {env_dir}/dimension")
        == "done"
    )
    assert "rows_purged" in run(
        f"purge --folder {env_dir}/landing/vehicles --before 2026-08-01"
    )


def test_incremental_nightly_skips_ingest_and_staging_without_new_files(
    spark, odd_data, tmp_path, run
):
    environment = unique_name("dev")
    layout = f"station_drop = 'mail'\nvehicle_landing = ['file:{LANDING.location(odd_data)}']"
    write_files(
        tmp_path,
        {"layout.toml": layout, f"{environment}/mail/a.csv": "vendor_station_id\nV1"},
    )
    nightly_command = f"nightly --root {tmp_path} --environment {environment} --layout {tmp_path}/layout.toml --incremental"
    assert run(f"{nightly_command} --run-time 2026-11-30").count("done") == 5
    skipped_lines = [
        line
        for line in run(f"{nightly_command} --run-time 2026-12-01").splitlines()
        if "skipped" in line
    ]
    assert sorted(line.split("|")[1].strip() for line in skipped_lines) == [
        "station_ingest",
        "vehicle_stage_load",
    ]


DIMENSION_COMMANDS = {
    "merge --staging {staging} --quarantine {scratch}": dimension_sql.DIMENSION_MERGE_VALIDATED,
    "catch-up --source {landing}": dimension_sql.DIMENSION_CATCH_UP,
    "rebuild --source {landing}": dimension_sql.DIMENSION_REPLAY,
    "splice --source {landing}": dimension_sql.DIMENSION_LATE_VERSIONS,
    "retire --staging {staging}": f"SELECT * EXCLUDE (retired) FROM ({dimension_sql.DIMENSION_CLOSE_MISSING})",
    "repair": dimension_sql.DIMENSION_TIMELINE_REPAIR,
    "collapse": dimension_sql.DIMENSION_COLLAPSE_VERSIONS,
    "roll-back --cutoff 2026-09-01": dimension_sql.DIMENSION_ROLLBACK,
}


@pytest.mark.parametrize("line", DIMENSION_COMMANDS)
def test_dimension_commands(spark, odd_data, tmp_path, run, line):
    staging = STAGING.as_target(spark, odd_data)
    dimension = DIMENSION.as_target(spark, odd_data)
    command = line.format(
        staging=staging, landing=LANDING.location(odd_data), scratch=tmp_path
    )
    run(f"{command} --dimension {dimension}")
    assert_matches_sql(dimension.read(), DIMENSION_COMMANDS[line], odd_data)


def test_adopts_and_merges_existing_tables_and_lists_unused_snapshots(
    spark, odd_data, tmp_path, run
):
    for name, source_table in (("staging", STAGING), ("dimension", DIMENSION)):
        run(
            f"adopt --source {source_table.location(odd_data)} --table {tmp_path}/{name}"
        )
    run(f"merge --staging {tmp_path}/staging --dimension {tmp_path}/dimension")
    merged_df = SnapshotTable(spark, f"{tmp_path}/dimension").read()
    assert_matches_sql(merged_df, dimension_sql.VEHICLE_DIMENSION_MERGE, odd_data)

    run(f"repair --dimension {tmp_path}/dimension")
    (unused_path,) = run(f"unused --table {tmp_path}/dimension --keep 1").splitlines()
    assert f"{tmp_path}/dimension/data/v2_" in unused_path


def test_validates_and_streams_drop_files_in_place(spark, tmp_path, run):
    csv_text = "vendor_station_id;erp_station_number\nV1;1\nV2\n"
    drop_dir = write_files(
        tmp_path / "in",
        {f"{MARCH_PARTITION}/sent.csv": csv_text, "resent.csv": csv_text},
    )
    for mtime, name in enumerate(
        [f"{MARCH_PARTITION}/sent.csv", "resent.csv"], 1_800_000_000
    ):
        os.utime(f"{drop_dir}/{name}", (mtime, mtime))

    assert "erp_station_number" in run(
        f"check --source {drop_dir} --output {tmp_path}/checks"
    )
    manifest, quarantine = (
        SnapshotTable(spark, f"{tmp_path}/checks/{name}")
        for name in ("manifest", "quarantine")
    )
    assert to_multiset(manifest.read().select("copy_of", "status")) == to_multiset(
        [(None, "ok"), (f"{MARCH_PARTITION}/sent.csv", "undated")]
    )
    assert to_multiset(quarantine.read().drop("file_path")) == to_multiset(
        [(3, "V2", "too_few_fields")] * 2
    )

    mapping_table = SnapshotTable(spark, f"{tmp_path}/mapping")
    run(
        f"stream mapping --source {drop_dir} --target {mapping_table} --progress {tmp_path}/progress --files-per-batch 1"
    )
    assert mapping_table.versions() == [1, 2]
    mapping_df = mapping_table.read().filter("vendor_station_id = 'V1'")
    arrival_times = datetime(2027, 1, 15, 8), datetime(2027, 1, 15, 8, 0, 1)
    assert mapping_df.collect() == [("V1", "1", "2026", "03", "01", *arrival_times, 2)]


def test_streams_partitioned_landing_folder(spark, odd_data, tmp_path, run):
    landing_folder(spark, f"{tmp_path}/landing").append(LANDING.read(spark, odd_data))
    run(
        f"stream metrics --source {tmp_path}/landing --target {tmp_path}/metrics --progress {tmp_path}/progress"
    )
    assert_matches_sql(
        SnapshotTable(spark, f"{tmp_path}/metrics").read(),
        STREAM_LANDING_MONITOR,
        odd_data,
    )


def test_export_passes_rows_and_options_to_warehouse(
    spark, odd_data, tmp_path, run, monkeypatch
):
    # The JDBC URL and user are dummy values.
    write_files(
        tmp_path, {"warehouse.toml": "url = 'jdbc:example://host/db'\nuser = 'loader'"}
    )
    replace_calls = []
    staging = STAGING.as_target(spark, odd_data)
    monkeypatch.setattr(
        WarehouseTable, "replace", lambda target, df: replace_calls.append((target, df))
    )
    assert (
        run(
            f"export --table {staging} --target staging.vehicles --warehouse {tmp_path}/warehouse.toml"
        )
        == "done"
    )
    ((target, exported_df),) = replace_calls
    assert (target.url, target.table) == ("jdbc:example://host/db", "staging.vehicles")
    assert target.options["user"] == "loader"
    assert to_multiset(exported_df) == to_multiset(staging.read())


def test_export_after_maintenance_includes_only_dimension_columns(
    spark, odd_data, tmp_path, run
):
    dimension = DIMENSION.as_target(spark, odd_data)
    run(f"repair --dimension {dimension}")
    run(f"export --table {dimension} --target {tmp_path}/exported")
    assert (
        SnapshotTable(spark, f"{tmp_path}/exported").read().schema == DIMENSION.schema
    )


def test_enrich_loads_sales_and_immediate_restate_is_skipped(
    spark, odd_data, tmp_path, run
):
    landing = stations.create_landing_folder(
        spark, stations.LANDING.read(spark, odd_data)
    )
    source_args = (
        f"--stations {landing.path} --dimension {DIMENSION.as_target(spark, odd_data)}"
    )
    table_args = f"{source_args} --keys {tmp_path}/keys --facts {tmp_path}/facts"
    run(f"enrich --sales {odd_data}/fuel_sales.parquet {table_args}")
    assert_matches_sql(
        SnapshotTable(spark, f"{tmp_path}/facts").read(), FUEL_SALES_ENRICH, odd_data
    )
    assert run(f"restate --journal {tmp_path}/journal {table_args}") == "skipped"


def test_runs_query_by_name(spark, odd_data, tmp_path, run):
    run(f"query station_current_mapping --data {odd_data} --output {tmp_path}/result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), STATION_CURRENT_MAPPING, odd_data
    )
