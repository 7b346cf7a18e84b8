"""Tests for sketch-based profiling, compared with exact counts computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fleetloom.profiling import queries, sketches
from fleetloom.vehicles.dataset import LANDING
from fleetloom.vehicles.schema import MEASURE_FIELDS, SOURCE_COLUMNS
from fleetloom.vehicles.sql import ALL_DELIVERIES, DELIVERY_DATE, VEHICLE_KEY
from tests.support import to_multiset, connect_duckdb, table


@pytest.fixture(params=["large_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def columns(data):
    return pq.read_table(LANDING.location(data)).to_pydict()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile(spark, data, columns):
    profiles = {
        row.column_name: row[1:]
        for row in queries.approx_column_profile(spark, data).collect()
    }
    assert profiles.keys() == set(SOURCE_COLUMNS)
    for name, profile in profiles.items():
        values = columns[name]
        max_bytes = max(
            (len(value.encode()) for value in values if isinstance(value, str)),
            default=None,
        )
        distinct_count = approx_count(len(set(values) - {None, ""}))
        assert profile == (
            len(values),
            values.count(None),
            values.count(""),
            max_bytes,
            distinct_count,
        )


def test_fleet_reach(spark, data):
    sql = f"SELECT {DELIVERY_DATE} AS day, list({VEHICLE_KEY}) FROM {ALL_DELIVERIES} WHERE day IS NOT NULL GROUP BY 1"
    with connect_duckdb(data) as connection:
        deliveries = dict(connection.sql(sql).fetchall())

    def count_distinct_vehicles(day, days):
        keys_in_window = (
            keys
            for other_day, keys in deliveries.items()
            if timedelta(0) <= day - other_day < timedelta(days)
        )
        return approx_count(len(set().union(*keys_in_window) - {None}))

    window_days = (1, 90, 10**7)
    expected = {
        day: (len(keys), *(count_distinct_vehicles(day, days) for days in window_days))
        for day, keys in deliveries.items()
    }
    assert {
        row.delivery_date: row[1:]
        for row in queries.approx_fleet_reach(spark, data).collect()
    } == expected


def test_measure_quantiles(spark, data, columns):
    groups = defaultdict(list)
    for field in MEASURE_FIELDS:
        for vehicle_type, value in zip(columns["vehicletype"], columns[field.source]):
            if value is not None:
                groups[
                    (vehicle_type or "").strip(" ").upper() or "UNKNOWN", field.source
                ].append(value)

    summaries = queries.approx_measure_quantiles(spark, data).collect()
    assert to_multiset(row[:2] for row in summaries) == to_multiset(groups)
    for row in summaries:
        values = sorted(groups[row[:2]])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        tolerance = 0.001 * len(values) + 1
        for quantile, estimate in zip((0.01, 0.5, 0.99), (row.p01, row.p50, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_keys(spark, data, columns):
    key_parts = zip(columns["companyid"], columns["code"])
    columns["vehicle_key"] = [
        "-".join(part for part in pair if part is not None) for pair in key_parts
    ]
    total = len(columns["record_id"])
    expected = (
        (name, value, count, total)
        for name in queries.IDENTIFIER_COLUMNS
        for value, count in Counter(columns[name]).items()
        if value and count >= queries.HEAVY_HITTER_SHARE * total
    )
    assert to_multiset(queries.approx_heavy_keys(spark, data)) == to_multiset(expected)


def test_heavy_hitter_is_not_evicted_by_later_rare_values(spark):
    df = table(
        spark, "id string", [("early",)] * 100 + [(f"rare {i}",) for i in range(1900)]
    )
    assert to_multiset(
        sketches.find_heavy_hitters(df, ["id"], share=0.05)
    ) == to_multiset([("id", "early", 100, 2000)])


def test_distinct_count_excludes_nulls_and_empty_strings(spark):
    df = table(spark, "note string", [("",), (None,), ("",)])
    assert to_multiset(sketches.profile_columns(df, ["note"])) == to_multiset(
        [("note", 3, 1, 2, 0, 0)]
    )


def test_quantiles_stay_accurate_when_many_large_sketches_are_merged(spark):
    size = 4_000_000
    df = spark.range(size, numPartitions=40).selectExpr(
        "'all' AS kind", f"int(id * 1234567 % {size}) AS value"
    )
    (summary,) = sketches.estimate_quantiles(df, "kind", ["value"]).collect()
    for name, quantile in sketches.QUANTILES.items():
        assert summary[name] == pytest.approx(quantile * size, abs=0.001 * size)
