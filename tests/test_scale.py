"""Tests for query plans and hot-key handling, which keep jobs fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, spark_partition_id

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.dimension.schema import VEHICLES
from fleetloom.operators import scd
from fleetloom.operators.intervals import as_of_join
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import keep_latest
from fleetloom.operators.ordered import (
    add_global_row_number,
    lag_scan,
    running_sum_scan,
    apply_window_scans,
)
from fleetloom.operators.skew import join_salted
from fleetloom.operators.spelling import find_similar_pairs
from fleetloom.session import overridden
from fleetloom.sources.drop_files import get_field_value, split_records
from fleetloom.stations.dataset import DROP_FILES
from fleetloom.vehicles import deliveries
from fleetloom.vehicles.dataset import LANDING, STAGING
from fleetloom.vehicles.schema import RECENCY_COLUMNS, landing_folder
from fleetloom.vehicles.staging import conform_records, conform_dated_records
from tests.support import get_executed_plan, count_shuffled_rows, table


@pytest.fixture(autouse=True)
def nothing_counts_as_small(spark):
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, large_table_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(240_000, numPartitions=32).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 5) AS key"
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_keep_latest_drops_superseded_records_before_single_shuffle(spark, odd_data):
    plan = get_executed_plan(
        keep_latest(
            conform_records(LANDING.read(spark, odd_data)),
            ["vehicle_key"],
            RECENCY_COLUMNS,
        )
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, flags=re.DOTALL)


def test_scd_merge_uses_two_equi_joins_and_shuffles_only_keys_and_dates_of_closed_versions(
    spark, odd_data
):
    plan = get_executed_plan(
        scd.merge(
            DIMENSION.read(spark, odd_data), STAGING.read(spark, odd_data), VEHICLES
        )
    )
    assert re.findall(r"\w+Join|CartesianProduct", plan) == ["SortMergeJoin"] * 2
    assert "EqualNullSafe(is_current,true)" in plan
    assert (
        "ReadSchema: struct<vehicle_key:string,last_modified_date:timestamp_ntz>"
        in plan
    )


def test_monthly_distance_prunes_unused_columns(spark, odd_data):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            deliveries.compute_monthly_distance(LANDING.read(spark, odd_data))
        )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "companyid",
        "code",
        "lastodometer",
        *RECENCY_COLUMNS,
    }


@pytest.mark.parametrize("pool_size", [3, 3000])
def test_delivery_changes_shuffle_records_once_and_only_latest_for_hot_key(
    spark, pool_size
):
    # Synthetic deliveries: unchanged vehicles, a hot key (POOL), and a third day whose only record has a null key.
    records = [(str(n), day, 0) for day in (1, 2) for n in range(200)] + [
        (None, 3, 0),
        ("undated", 32, 0),
    ]
    records += [("POOL", day, n * day) for day in (1, 2) for n in range(pool_size)]
    rows = [
        {
            "record_id": record_id,
            "code": code,
            "co2": co2,
            "ingest_year": 2026,
            "ingest_month": 5,
            "ingest_day": day,
        }
        for record_id, (code, day, co2) in enumerate(records)
    ]
    landing = (
        table(spark, LANDING.schema, rows + rows[-1:] * pool_size)
        .repartition(2, "code")
        .localCheckpoint()
    )
    changes = deliveries.changes(landing)

    assert 400 <= count_shuffled_rows(changes) < 450
    removed = [(key, 3, "removed", None) for key in (*map(str, range(200)), "POOL")]
    actual = [
        (key, day.day, change, columns)
        for key, day, change, columns in changes.collect()
    ]
    assert sorted(actual) == sorted([("POOL", 2, "changed", "co2"), *removed])


def test_delivery_date_filter_prunes_partitions(spark, odd_data, tmp_path):
    folder = landing_folder(spark, str(tmp_path))
    folder.append(LANDING.read(spark, odd_data))
    plan = get_executed_plan(
        conform_dated_records(folder.read_declared()).filter(
            "delivery_date > DATE '2026-07-31'"
        )
    )
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


def test_line_is_parsed_once_with_multiple_filters(spark, odd_data):
    records = split_records(DROP_FILES.read(spark, odd_data))
    plan = get_executed_plan(
        records.filter(
            get_field_value("a").isNull() & get_field_value("b").isNull()
        ).select("fields")
    )
    assert len(re.findall(r"regexp_extract_all\(concat\(raw_line", plan)) == 1


def test_join_with_own_aggregate_splits_skewed_partition(spark, skewed):
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.shuffle.partitions": "32",
    }
    with overridden(spark, low_skew_threshold_conf):
        joined = join_null_safe(skewed, skewed.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in get_executed_plan(
            joined.agg(F.max(col("id") + col("count")))
        )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, skewed):
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        duplicates = skewed.select("key")
        assert (
            largest_partition_fraction(
                join_salted(duplicates, duplicates.distinct(), ["key"])
            )
            < 0.1
        )


def test_window_scan_spreads_hot_key_across_partitions(spark, skewed):
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        scanned = apply_window_scans(skewed, "key", ["id"], {"before": lag_scan("id")})
        assert largest_partition_fraction(scanned.filter("before IS NOT NULL")) < 0.1


@pytest.mark.parametrize("hot", [[0], [0, None]])
def test_hot_key_filter_is_pushed_down_and_preserves_null_keys(spark, tmp_path, hot):
    spark.range(30).selectExpr("id", "nullif(id % 3, 2) AS key").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    scanned = apply_window_scans(
        df, "key", ["id"], {"place": running_sum_scan(lit(1))}, hot=hot
    )
    assert re.search(
        r"PushedFilters: \[[^]]*Not\(EqualTo\(key,0\)\)", get_executed_plan(scanned)
    )
    assert sorted((row.id, row.place) for row in scanned.collect()) == [
        (n, n // 3 + 1) for n in range(30)
    ]


def test_row_numbers_stay_correct_after_executor_shuffle_output_is_lost(spark, skewed):
    numbered = add_global_row_number(skewed, ["id"], "number")
    scanned = apply_window_scans(
        numbered, "key", ["id"], {"place": running_sum_scan(lit(1))}
    )
    checks = (
        expr("number = id + 1"),
        expr("key = 0 AND id > 4 AND place = id / 3 + 4"),
    )
    correct_counts = scanned.agg(*map(count_if, checks))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        assert correct_counts.collect() == [(240_000, 79_998)]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_as_of_join_avoids_cross_product_of_events_and_overlapping_intervals(spark):
    size = 100_000
    events = spark.range(2 * size).selectExpr("id", "'pool' AS key", "id AS time")
    nested_intervals = spark.range(size).selectExpr(
        "'pool' AS key", "id AS valid_from", f"{2 * size} - id AS valid_to"
    )
    joined = as_of_join(events, nested_intervals, "key", "time", "id", ["valid_from"])
    innermost_start = least("time", 2 * size - 1 - col("time"))
    assert (
        joined.filter(
            (col("valid_from") == innermost_start)
            & (col("matches") == innermost_start + 1)
        ).count()
        == 2 * size
    )


@pytest.mark.parametrize("size", [300, 3000])
def test_find_similar_pairs_shuffle_grows_linearly_with_group_size(spark, size):
    # Synthetic chassis numbers with a common prefix, plus a copy of one with an extra character.
    identifiers = spark.range(size).selectExpr(
        "id % 5 AS day", "concat('WVWZZZ', left(md5(string(id)), 11)) AS word"
    )
    mistyped = (
        identifiers.orderBy("word")
        .limit(1)
        .withColumn("word", expr("concat(word, 'Q')"))
        .localCheckpoint()
    )
    assert (
        size
        < count_shuffled_rows(find_similar_pairs(identifiers.union(mistyped), "day"))
        < 15 * size
    )
