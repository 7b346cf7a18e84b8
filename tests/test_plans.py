"""End-to-end tests for the feeds and the nightly load."""

import pytest

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.plans import feeds, nightly, sql
from fleetloom.plans.dataset import create_environment
from fleetloom.plans.nightly import Layout, NightlyLoad
from fleetloom.stations import dataset as stations
from fleetloom.stations.dataset import RUN_TIME
from fleetloom.storage.snapshot import SnapshotTable, create_workspace_table
from fleetloom.vehicles.dataset import STAGING, get_landing_locations
from tests.support import SimulatedCrash, assert_matches_sql, stop


def test_restarted_station_feed_does_not_reingest_files(spark, odd_data, monkeypatch):
    landing = stations.create_landing_folder(
        spark, stations.LANDING.read(spark, odd_data)
    )
    drop_folder = stations.create_drop_folder(spark, odd_data)
    published = create_workspace_table(spark, "pairs")
    args = (
        spark,
        drop_folder,
        landing.path,
        published,
        RUN_TIME,
        stations.unique_table_prefix(),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(feeds, "publish", stop)
        feeds.run_station_feed(*args)
    feeds.run_station_feed(*args)
    assert_matches_sql(published.read(), sql.STATION_DROP_TO_PUBLISHED, odd_data)


def test_vehicle_feed_is_idempotent_across_restarts_and_reruns(
    spark, odd_data, monkeypatch
):
    dimension = DIMENSION.as_target(spark, odd_data)
    args = (
        spark,
        get_landing_locations(odd_data),
        STAGING.as_target(spark, odd_data),
        dimension,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(feeds, "merge_staging", stop)
        feeds.run_vehicle_feed(*args)
    for _ in range(2):
        feeds.run_vehicle_feed(*args)
        assert_matches_sql(dimension.read(), sql.VEHICLE_LANDING_TO_DIMENSION, odd_data)


def test_stale_staging_is_not_merged_when_landing_is_empty(spark, odd_data, empty_data):
    dimension = DIMENSION.as_target(spark, odd_data)
    result = feeds.run_vehicle_feed(
        spark,
        get_landing_locations(empty_data),
        STAGING.as_target(spark, odd_data),
        dimension,
    )
    assert (result.status, dimension.versions()) == ("skipped", [1])


def test_job_failure_is_isolated_to_its_feed_and_resume_skips_completed_jobs(
    spark, odd_data, monkeypatch
):
    environment, layout = create_environment(spark, odd_data)
    published, dimension = (
        SnapshotTable(spark, layout.locate(environment, location))
        for location in (layout.station_published, layout.vehicle_dimension)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(nightly, "register_landing", stop)
        NightlyLoad(spark, environment, RUN_TIME, layout).run()
    assert (published.versions(), dimension.versions()) == ([1], [1, 2])

    for completed_job in ("ingest", "load_staging", "merge_staging"):
        monkeypatch.setattr(nightly, completed_job, stop)
    assert_matches_sql(
        NightlyLoad(spark, environment, RUN_TIME, layout).run(),
        sql.NIGHTLY_LOAD,
        odd_data,
    )
    assert_matches_sql(published.read(), sql.STATION_DROP_TO_PUBLISHED, odd_data)
    assert_matches_sql(dimension.read(), sql.VEHICLE_LANDING_TO_DIMENSION, odd_data)


def test_run_resumes_when_landing_table_is_missing_from_catalog(
    spark, odd_data, monkeypatch
):
    environment, layout = create_environment(spark, odd_data)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(nightly, "publish", stop)
        NightlyLoad(spark, environment, RUN_TIME, layout).run()
    spark.sql(f"DROP TABLE landing_{environment}.table_station_mapping")
    assert_matches_sql(
        NightlyLoad(spark, environment, RUN_TIME, layout).run(),
        sql.NIGHTLY_LOAD,
        odd_data,
    )


@pytest.mark.parametrize(
    "environment, run_time",
    [("", RUN_TIME), (None, RUN_TIME), ("../prod", RUN_TIME), ("dev", None)],
)
def test_invalid_arguments_are_rejected_before_any_write(
    spark, tmp_path, environment, run_time
):
    with pytest.raises(ValueError):
        NightlyLoad(spark, environment, run_time, Layout(str(tmp_path))).run()
    assert not list(tmp_path.iterdir())


def test_locations_resolve_under_environment_unless_absolute():
    layout = Layout("hdfs://lake/data")
    assert (
        layout.locate("dev", layout.station_drop)
        == "hdfs://lake/data/dev/inbound/station_mapping"
    )
    assert layout.locate("dev", "hdfs://other/inbound") == "hdfs://other/inbound"
