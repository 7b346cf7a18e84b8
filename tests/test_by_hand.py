"""Boundary-case tests for queries, using small literal inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from fleetloom.operators.scd import OPEN_END_DATE
from fleetloom.registry import discover_queries
from tests.odd_tables import SCHEMAS, write_dataset
from tests.support import to_multiset

ONE_MICROSECOND = timedelta(microseconds=1)


def at(day, month=4):
    return datetime(2026, month, day)


def on(day, month=4):
    return date(2026, month, day)


def make_station_mapping(vendor_id, erp_number, day, ingested_at=None, **overrides):
    ingest_fields = dict(
        ingest_year="2026",
        ingest_month="04",
        ingest_day=f"{day:02}",
        ingest_timestamp=ingested_at or at(day),
    )
    return (
        dict(vendor_station_id=vendor_id, erp_station_number=erp_number)
        | ingest_fields
        | overrides
    )


def make_vehicle_record(code, day, month=4, **values):
    return (
        dict(code=code, ingest_year=2026, ingest_month=month, ingest_day=day) | values
    )


def staged(key, day, **values):
    return dict(vehicle_key=key, last_modified_date=day and at(day)) | values


def version(key, day, end_time=OPEN_END_DATE, **values):
    return (
        staged(
            key,
            day,
            valid_from=at(day),
            valid_to=end_time,
            is_current=end_time == OPEN_END_DATE,
        )
        | values
    )


def make_sale(sold_at, station="V", code="a", **values):
    return (
        dict(
            sold_at=sold_at,
            vendor_station_id=station,
            code=code,
            quantity_milli=1000,
            unit="L",
        )
        | values
    )


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares some or all columns. Row IDs start at 1."""

    def assert_query_result(query_name, expected, columns=("*",), **tables):
        tables_with_ids = {
            table: [
                dict(record_id=row_id, sale_id=row_id) | row
                for row_id, row in enumerate(tables.get(table, []), 1)
            ]
            for table in SCHEMAS
        }
        result_df = discover_queries()[query_name](
            spark, write_dataset(tmp_path, tables_with_ids)
        )
        assert to_multiset(result_df.selectExpr(*columns)) == to_multiset(expected)

    return assert_query_result


def test_publish_diff_is_null_safe_and_case_sensitive(check):
    check(
        "station_publish_diff",
        [("a", "1", "added", 2, at(1), at(3)), ("A", "1", "removed", 1, at(2), at(2))],
        station_landing=[
            make_station_mapping("a", "1", 1),
            make_station_mapping("a", "1", 3),
            make_station_mapping(None, None, 1),
        ],
        station_published=[
            make_station_mapping("A", "1", 2),
            make_station_mapping(None, None, 9),
        ],
    )


def test_schema_discovery_counts_header_only_files_and_deduplicates_column_names(check):
    text_by_day = {1: "ID;name;id\n7;;123456\né😀;", 2: "name;;Id"}
    check(
        "station_schema_discovery",
        [("id", 2, 1, 3, at(1), at(2), 2, 2), ("name", 2, 1, 2, at(1), at(2), 0, None)],
        station_drop_files=[
            dict(file_path=str(day), arrived_at=at(day), file_text=text_by_day[day])
            for day in text_by_day
        ],
    )


def test_current_mapping_prefers_latest_partition_over_late_or_undated_rows(check):
    rows = [
        make_station_mapping("V", "1", 5),
        make_station_mapping("V", "1", 5, at(6)),
        make_station_mapping("V", "1", 1, at(20)),
    ]
    check(
        "station_current_mapping",
        [("05", at(6), 4)],
        ["ingest_day", "ingest_timestamp", "landed_rows"],
        station_landing=[*rows, make_station_mapping("V", "1", 30, ingest_year=None)],
    )


def test_number_lookup_breaks_latest_day_ties_by_listing_count(check):
    rows = [
        make_station_mapping(" v", "001", 1),
        make_station_mapping("V", "1", 2),
        make_station_mapping("V", "9", 2),
        make_station_mapping("V", "000", 3),
    ]
    check(
        "station_number_lookup", [("V", "1", on(2), 2, 2, True)], station_landing=rows
    )


def test_conflicts_require_two_non_blank_mappings_on_same_valid_date(check):
    rows = [
        make_station_mapping("V", "1", 1),
        make_station_mapping("V", "2", 1),
        make_station_mapping("V", "3", 2),
        make_station_mapping("V", "10", 2),
    ]
    rows += [
        make_station_mapping("V", " ", 3),
        make_station_mapping("V", "1", 3),
        make_station_mapping("W", "1", 31, at(1)),
        make_station_mapping("X", "1", 31, at(1)),
    ]
    check(
        "station_mapping_conflicts",
        [("vendor_station_id", "V", 2, on(2), 2, "10", "3")],
        station_landing=rows,
    )


def test_mapping_history_starts_new_period_when_number_reappears(check):
    periods = [
        ("1", on(1), on(9), 2, False),
        ("2", on(9), on(20), 1, False),
        ("1", on(20), OPEN_END_DATE.date(), 1, True),
    ]
    rows = [
        make_station_mapping("V", "1", 1),
        make_station_mapping("V", "1", 5),
        make_station_mapping("V", "2", 9),
        make_station_mapping("V", "1", 20),
    ]
    check(
        "station_mapping_history",
        [("V", *period) for period in periods],
        station_landing=rows * 2,
    )


def test_feed_calendar_reports_missing_days_and_counts_rows_as_late_from_midnight(
    check,
):
    check(
        "station_feed_calendar",
        [
            (on(1), 2, 1, 1, 2, 1, False),
            (on(2), 0, 0, 0, 0, 0, True),
            (on(3), 2, 2, 1, 1, 0, False),
        ],
        station_landing=[
            *(
                make_station_mapping("V", None, 1, ingested_at)
                for ingested_at in (at(2) - ONE_MICROSECOND, at(2))
            ),
            *(make_station_mapping("V", erp_number, 3) for erp_number in (None, "1")),
        ],
    )


def test_newer_upload_takes_precedence_and_inherits_co2_from_latest_delivery(check):
    upload = dict(
        code="a",
        lastodometer=" 12.7",
        ingest_year="2026",
        ingest_month="4",
        ingest_day="10",
    )
    check(
        "vehicle_stage_with_uploads",
        [("a", 12, 99), ("b", 5, 80)],
        ["vehicle_key", "last_odometer", "co2"],
        vehicle_landing=[
            make_vehicle_record("a", 1, co2=120),
            make_vehicle_record("a", 9, co2=99),
            make_vehicle_record("b", 11, lastodometer=5, co2=80),
        ],
        vehicle_landing_text=[upload, upload | {"code": "b"}],
    )


def test_detects_key_collisions_by_key_components_or_valid_chassis_numbers(check):
    rows = [
        make_vehicle_record("2-9", 1, companyid="7"),
        make_vehicle_record("9", 1, companyid="7-2"),
    ]
    rows += [
        make_vehicle_record("same", 1, chassisnumber=number)
        for number in ("ab-1", "AB 1", "UNKNOWN")
    ]
    rows += [
        make_vehicle_record("two", 1, chassisnumber=number) for number in ("A1", "A2")
    ]
    check(
        "vehicle_key_collisions",
        [("7-2-9", 2, 0, 2), ("two", 1, 2, 2)],
        vehicle_landing=rows,
    )


def test_ties_include_only_conflicting_rows_on_latest_day(check):
    rows = [
        make_vehicle_record("a", 2),
        make_vehicle_record("a", 2, lastmodifieddate=at(1)),
        make_vehicle_record("a", 2, model=""),
    ]
    rows += [
        make_vehicle_record("b", 1, model="x"),
        make_vehicle_record("b", 1, model="y"),
        make_vehicle_record("b", 2),
        make_vehicle_record("b", 2, model=""),
    ]
    check("vehicle_latest_ties", [("a", 2026, 4, 2, 3, 2, 2)], vehicle_landing=rows)


def test_delivery_changes_report_reappearing_vehicle_as_added(check):
    rows = [
        make_vehicle_record("a", 1),
        make_vehicle_record("a", 3, model="new"),
        make_vehicle_record("b", 1, model=""),
        make_vehicle_record("b", 2),
    ]
    check(
        "vehicle_delivery_changes",
        [
            ("a", on(2), "removed", None),
            ("a", on(3), "added", None),
            ("b", on(3), "changed", "co2,model"),
        ],
        vehicle_landing=[
            *rows,
            make_vehicle_record("b", 3),
            make_vehicle_record("b", 3, model="m", co2=1),
        ],
    )


def test_exactly_half_of_baseline_is_not_a_shortfall(check):
    row_counts = {("half", 1): 4, ("half", 2): 2, ("half", 3): 1, ("gone", 2): 3}
    rows = [
        make_vehicle_record(str(n), day, companyid=company)
        for (company, day), count in row_counts.items()
        for n in range(count)
    ]
    check(
        "vehicle_delivery_shortfalls",
        [("half", on(3), 1, 3.0), ("gone", on(3), 0, 3.0)],
        vehicle_landing=rows,
    )


def test_fill_rate_change_of_exactly_20_points_is_not_drift(check):
    filled_counts = {1: 4, 2: 3, 3: 1}
    rows = [
        make_vehicle_record("a", day, model=" " if n < count else "")
        for day, count in filled_counts.items()
        for n in range(5)
    ]
    other_column_rows = [(None,)] * 75
    check(
        "vehicle_column_fill_drift",
        [
            ((on(1), 4, None, False),),
            ((on(2), 3, 0.8, False),),
            ((on(3), 1, 0.6, True),),
            *other_column_rows,
        ],
        [
            "if(column_name = 'model' OR drifted, struct(delivery_date, filled_rows, previous_rate, drifted), NULL)"
        ],
        vehicle_landing=rows[5:],
        vehicle_landing_early=rows[:5],
    )


def test_modified_date_regressions_are_classified_against_running_max(check):
    modified_dates = [None, at(2), at(5), at(5), at(2), at(3), None]
    regressions = [
        (on(5), at(2), at(5), "reverted"),
        (on(6), at(3), at(5), "backdated"),
        (on(7), None, at(5), "unset"),
    ]
    rows = [
        make_vehicle_record("a", day, lastmodifieddate=modified)
        for day, modified in enumerate(modified_dates, 1)
    ]
    check(
        "vehicle_modified_regressions",
        [("a", *regression) for regression in regressions],
        vehicle_landing=rows,
    )


ODOMETER_READINGS = [
    make_vehicle_record("a", day, month, lastodometer=km)
    for month, readings in {
        4: {1: 0, 3: 2000, 4: 3001, 30: 3001},
        5: {2: 3101, 3: 3100, 4: None},
    }.items()
    for day, km in readings.items()
]


def test_monthly_distance_accepts_exactly_1000_km_per_day(check):
    check(
        "vehicle_monthly_distance",
        [("a", on(1), 2000, 2, 1), ("a", on(1, 5), 100, 1, 1)],
        vehicle_landing=ODOMETER_READINGS,
    )


def test_sale_is_attributed_to_odometer_interval_starting_that_day_and_its_month(check):
    sales = [
        make_sale(at(1), quantity_milli=150_000, amount_cents=300),
        make_sale(at(3) - ONE_MICROSECOND, quantity_milli=-10_000),
    ]
    sales += [
        make_sale(at(3)),
        make_sale(at(30), unit=" kwh", quantity_milli=20_000),
        make_sale(None),
    ]
    check(
        "vehicle_energy_use",
        [
            ("a", on(1), 2000, 2, 300, 140_000, 0, 7.0, 0.0, 0.15),
            ("a", on(1, 5), 100, 1, 0, 0, 20_000, 0.0, 20.0, 0.0),
        ],
        vehicle_landing=ODOMETER_READINGS,
        fuel_sales=[*sales, sales[0] | {"sale_id": 1}],
    )


MERGE_INPUT = {
    "vehicle_dimension": [
        *(version(key, 1, model="old") for key in ("edited", "touched", "same")),
        *(version("back", 1, at(5)), version("back", 5), version("closed", 1, at(2))),
    ],
    "vehicle_staging": [
        *(
            staged("edited", 7),
            staged("touched", 1, co2=5),
            staged("same", 1, model="old", ingest_timestamp=at(9)),
        ),
        *(staged("back", 1), staged("closed", 1), staged("fresh", None)),
    ],
}
VALIDITY_COLUMNS = ["vehicle_key", "valid_from", "valid_to", "is_current"]


def test_merge_preview_reports_every_outcome(check):
    outcomes = [
        ("edited", 1, 0, "new_version"),
        ("touched", 0, 1, "same_version"),
        ("same", 0, 1, "same_version"),
    ]
    outcomes += [
        ("back", 1, 0, "closed_without_successor"),
        ("closed", 0, 0, "ignored"),
        ("fresh", 0, 0, "new_key"),
    ]
    check(
        "dimension_merge_preview",
        outcomes,
        ["* EXCEPT (last_modified_date)"],
        **MERGE_INPUT,
    )


def test_change_feed_excludes_unchanged_rows_and_syncs_replica(check):
    changes = [
        ("closed", "edited", at(1), at(7), False),
        ("inserted", "edited", at(7), OPEN_END_DATE, True),
        ("overwritten", "touched", at(1), OPEN_END_DATE, True),
        ("closed", "back", at(5), at(1), False),
        ("inserted", "fresh", at(1, 3), OPEN_END_DATE, True),
    ]
    check(
        "dimension_change_feed",
        changes,
        ["change_type", *VALIDITY_COLUMNS],
        **MERGE_INPUT,
    )
    unchanged = [
        ("same", at(1), OPEN_END_DATE, True),
        ("back", at(1), at(5), False),
        ("closed", at(1), at(2), False),
    ]
    check(
        "dimension_replica_sync",
        [change[1:] for change in changes] + unchanged,
        VALIDITY_COLUMNS,
        **MERGE_INPUT,
    )


def test_overwrite_audit_reports_in_place_updates_to_and_from_null(check):
    expected = [
        ("touched", at(1), "model", "old", None),
        ("touched", at(1), "co2", None, "5"),
    ]
    check("dimension_overwrite_audit", expected, **MERGE_INPUT)


def test_validated_merge_rejects_value_one_byte_over_limit(check):
    models = {"fits": "é" * 128, "long": "é" * 128 + "x"}
    check(
        "dimension_merge_validated",
        [
            ("fits", at(1), at(2), False),
            ("fits", at(2), OPEN_END_DATE, True),
            ("long", at(1), OPEN_END_DATE, True),
        ],
        VALIDITY_COLUMNS,
        vehicle_dimension=[version(key, 1) for key in models],
        vehicle_staging=[
            staged(key, 2, company_id="7", code=key, model=model)
            for key, model in models.items()
        ],
    )


def test_versions_collapse_across_odometer_changes_but_not_gaps_edits_or_null_keys(
    check,
):
    rows = [
        version("a", 1, at(2), last_odometer=1),
        version("a", 2, at(3), last_odometer=2),
        version("a", 4, at(5)),
    ]
    check(
        "dimension_collapse_versions",
        [
            ("a", at(1), 2, 2),
            ("a", at(4), None, 1),
            ("a", at(5), None, 1),
            *((None, at(n), None, 1) for n in (1, 2)),
        ],
        ["vehicle_key", "valid_from", "last_odometer", "merged_versions"],
        vehicle_dimension=[
            *rows,
            version("a", 5, model="new"),
            version(None, 1, at(2)),
            version(None, 2),
        ],
    )


def test_integrity_audit_detects_one_microsecond_gaps_and_overlaps(check):
    invalid_rows = [
        version("a", 1, at(2) - ONE_MICROSECOND),
        version("a", 2, at(3) + ONE_MICROSECOND),
        version("a", 3, None, is_current=None),
    ]
    check(
        "dimension_integrity_audit",
        [("a", 4, 0, 1, 1, 1, 1, 1)],
        vehicle_dimension=[
            *invalid_rows,
            version("a", 4, at(4) - ONE_MICROSECOND),
            version("sound", 1, at(2)),
            version("sound", 2),
        ],
    )


def test_version_changes_cast_values_to_strings(check):
    updates = dict(model="m ", vehicle_date=at(9) + ONE_MICROSECOND)
    check(
        "dimension_version_changes",
        [
            (at(2), "model", "m", "m "),
            (at(2), "vehicle_date", None, "2026-04-09 00:00:00.000001"),
        ],
        ["valid_from", "column_name", "old_value", "new_value"],
        vehicle_dimension=[
            version("a", 1, model="m"),
            version("a", 2, **updates),
            version("a", 3, **updates),
        ],
    )


def test_reconciliation_reports_every_status(check):
    statuses = "not_in_landing not_in_dimension no_current_row version_differs odometer_differs in_sync".split()
    dimension_rows = [
        version("not_in_landing", 1),
        version("no_current_row", 1, at(2)),
        version("version_differs", 2),
    ]
    check(
        "dimension_landing_reconcile",
        zip(statuses, statuses),
        ["vehicle_key", "status"],
        vehicle_landing=[
            *(
                make_vehicle_record(key, 5, lastmodifieddate=at(1))
                for key in statuses[1:]
            ),
            make_vehicle_record("in_sync", 4),
        ],
        vehicle_dimension=[
            *dimension_rows,
            version("odometer_differs", 1, last_odometer=0),
            version("in_sync", 1),
        ],
    )


def test_snapshot_selects_latest_of_multiple_current_rows(check):
    check(
        "dimension_current_snapshot",
        [("a", at(3), 3, at(1))],
        ["vehicle_key", "valid_from", "version_count", "first_valid_from"],
        vehicle_dimension=[
            version("a", 1),
            version("a", 3),
            version("a", 5, None),
            version("b", 1, is_current=None),
        ],
    )


def test_month_end_mix_includes_versions_ending_but_not_starting_at_month_boundary(
    check,
):
    may, june = at(1, 5), at(1, 6)
    rows = [
        version("a", 1, may, power_supply=" gas", co2=0),
        version("a", 2, june, valid_from=may, co2=-1),
    ]
    check(
        "fleet_month_end_mix",
        [(on(1), "GAS", 1, 0, 1.0, 0.0), (on(1, 5), "UNKNOWN", 1, 0, 1.0, None)],
        vehicle_dimension=[
            *rows,
            version("b", 1, may - ONE_MICROSECOND),
            version("c", 1, None),
        ],
    )


def test_electrification_rolls_up_across_grains(check):
    ev_attributes = dict(
        company_id="7",
        vehicle_type="van ",
        power_supply="electric",
        battery_capacity=60,
        max_power_ac=-1,
    )
    check(
        "fleet_electrification",
        [
            ("type", "7", "VAN", 1, 1, 1.0, 60, 0),
            ("type", "7", None, 1, 0, 0.0, 0, 0),
            ("company", "7", None, 2, 1, 0.5, 60, 0),
            ("total", None, None, 2, 1, 0.5, 60, 0),
        ],
        vehicle_dimension=[
            version("a", 1, **ev_attributes),
            version("b", 1, company_id="7", battery_capacity=2),
        ],
    )


def test_key_change_within_company_is_not_a_transfer(check):
    ownerships = [
        ("a", "7", "ab-1"),
        ("b", "7", "AB1"),
        ("c", "8", "AB 1"),
        ("d", "8", "TBD"),
        ("e", "9", "TBD"),
    ]
    rows = [
        version(key, day, company_id=owner, chassis_number=chassis)
        for day, (key, owner, chassis) in enumerate(ownerships, 1)
    ]
    check(
        "vehicle_transfers",
        [("AB1", 1, "7", "b", "8", "c", at(3))],
        vehicle_dimension=rows,
    )


SALES_INPUT = {
    "fuel_sales": [
        make_sale(at(2) - ONE_MICROSECOND),
        make_sale(at(2), " v"),
        make_sale(at(5) - ONE_MICROSECOND),
        make_sale(at(5), amount_cents=9),
        make_sale(None),
    ],
    "station_landing": [
        make_station_mapping("V", "01", 2),
        make_station_mapping("V", "2", 5),
    ],
    "vehicle_dimension": [version("a", 2, at(5)), version("a", 5)],
}


def test_sales_join_station_as_of_sale_date_and_version_as_of_sale_time(check):
    enriched_rows = [
        (1, None, None),
        (2, "1", 1),
        (3, "1", 1),
        (4, "2", 2),
        (5, None, None),
    ]
    check(
        "fuel_sales_enrich",
        enriched_rows,
        ["sale_id", "erp_station_number", "version_id"],
        **SALES_INPUT,
    )
    totals = [
        (on(1), None, 1, 0),
        (on(1), "1", 2, 0),
        (on(1), "2", 1, 9),
        (None, None, 1, 0),
    ]
    check(
        "stream_station_turnover",
        totals,
        ["* EXCEPT (millilitres, watt_hours)"],
        **SALES_INPUT,
    )


def test_late_file_and_backdated_version_restate_historical_sales(check):
    late_file = dict(
        file_path="year=2026/month=4/day=1/a.csv",
        file_text="vendor_station_id;erp_station_number\nV;7",
    )
    check(
        "fuel_sales_restate",
        [(1, None, "7", None, None), (3, "1", "1", 1, 3), (4, "2", "2", 2, 3)],
        ["* EXCEPT (sold_at, amount_cents)"],
        station_drop_files=[late_file | {"arrived_at": at(30)}],
        vehicle_staging=[staged("a", 3)],
        **SALES_INPUT,
    )


def test_card_misuse_allows_full_tank_but_flags_two_stations_exactly_30_minutes_apart(
    check,
):
    half_hour = timedelta(minutes=30)
    sales = [
        make_sale(at(1)),
        make_sale(at(2), quantity_milli=50_000),
        make_sale(at(2) + half_hour, "W", quantity_milli=50_001),
    ]
    sales += [
        make_sale(at(2) + 2 * half_hour + ONE_MICROSECOND, unit="kWh"),
        make_sale(at(1), "W", quantity_milli=0),
    ]
    check(
        "fuel_card_misuse",
        [
            (1, "no_valid_version"),
            (3, "over_capacity"),
            (3, "two_stations"),
            (4, "wrong_energy"),
        ],
        ["sale_id", "rule_name"],
        fuel_sales=sales,
        vehicle_dimension=[
            version("a", 2, tank_capacity=50, battery_capacity=0, power_supply="Diesel")
        ],
    )
