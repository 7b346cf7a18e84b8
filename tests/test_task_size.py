"""Jobs that sort full records scale their task count with input size, even with minimal session parallelism."""

import random
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fleetloom.session import overridden
from fleetloom.stations import schema as stations
from fleetloom.stations.ingest import ingest_new_files
from fleetloom.storage.task_size import packed_scans
from fleetloom.vehicles.schema import LANDING_SCHEMA, landing_folder
from fleetloom.vehicles.staging import load_new_files, load_staging
from tests.support import make_arrow_table, to_multiset, list_data_files, write_files

FILES, RECORDS = 20, 5000
SINGLE_CORE_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.shuffle.partitions": "1",
}


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    """Write 50 MB of synthetic records for a single partition, one per vehicle, and return the directory path."""
    landing_dir = tmp_path_factory.mktemp("landed")
    rng = random.Random(0)
    for file_index in range(FILES):
        record_ids = range(file_index, RECORDS, FILES)
        rows = [
            {"record_id": n, "code": str(n), "model": rng.randbytes(5000).hex()}
            for n in record_ids
        ]
        pq.write_table(
            make_arrow_table(LANDING_SCHEMA, rows),
            landing_dir / f"{file_index}.parquet",
            compression="none",
        )
    return str(landing_dir)


@pytest.fixture(autouse=True)
def one_core(spark):
    with overridden(spark, SINGLE_CORE_CONF):
        conf_before = spark.conf.getAll
        yield
        assert spark.conf.getAll == conf_before


def test_append_limits_rows_per_output_file(spark, landed, tmp_path):
    landing_folder(spark, str(tmp_path)).append(spark.read.parquet(landed))
    row_counts = [
        pq.read_metadata(tmp_path / file).num_rows for file in list_data_files(tmp_path)
    ]
    assert sum(row_counts) == RECORDS and max(row_counts) < 0.4 * RECORDS


@pytest.mark.parametrize("incremental", [False, True])
def test_staging_deduplication_limits_rows_per_partition(
    spark, landed, tmp_path, incremental
):
    row_counts = {}
    target = SimpleNamespace(
        replace=lambda df: row_counts.update(count_rows_per_partition(df))
    )
    if incremental:
        load_new_files(spark, [landed], target, str(tmp_path))
    else:
        load_staging(spark, [landed], target)
    assert (
        sum(row_counts.values()) == RECORDS and max(row_counts.values()) < 0.4 * RECORDS
    )


def test_incremental_ingest_packs_small_files_into_few_tasks(spark, tmp_path):
    # Synthetic source files that each contain the same ID pair and one record with null IDs, plus two with no records.
    csv_template = "vendor_station_id;erp_station_number;station_name\nS1;7;name {0:03}\n;;unknown {0:03}\n"
    files = {
        f"year=2026/month=5/day=1/{n}.csv": csv_template.format(n) for n in range(500)
    }
    source = write_files(
        tmp_path / "in", files | {"blank.csv": " \n", "header.csv": "vendor_station_id"}
    )
    target = str(tmp_path / "landing")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    sc.setLocalProperty("spark.jobGroup.id", source)
    try:
        with overridden(spark, {"spark.sql.files.openCostInBytes": "4m"}):
            result = ingest_new_files(
                spark, source, target, str(tmp_path / "progress"), datetime(2026, 6, 1)
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    landing_df = (
        stations.landing_folder(spark, target)
        .read()
        .select(*stations.ID_PAIR_COLUMNS, "station_name")
    )
    assert result.rows_read == 1000
    assert to_multiset(landing_df) == to_multiset(
        [("S1", "7", "name 499"), (None, None, "unknown 499")]
    )
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(source)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        == 2
    )


def test_packed_scans_still_distribute_larger_files_across_tasks(spark, landed):
    with packed_scans(spark):
        row_counts = count_rows_per_partition(spark.read.parquet(landed))
    assert (
        sum(row_counts.values()) == RECORDS and max(row_counts.values()) < 0.4 * RECORDS
    )


def count_rows_per_partition(df):
    return dict(df.localCheckpoint().groupBy(spark_partition_id()).count().collect())
