"""Tests for column expressions, run in the default session and in one with a different time zone and ANSI mode off."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fleetloom.functions import casts, dates, paths, text
from fleetloom.functions.delimited import Dialect
from tests.support import table


@pytest.fixture(params=["spark", "unusual_session"])
def check(request):
    session = request.getfixturevalue(request.param)

    def assert_results(expression, value_type, cases):
        df = table(session, f"value {value_type}", [(value,) for value in cases])
        results = [row[0] for row in df.select(expression(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_results


def test_empty_to_null_converts_only_empty_strings(check):
    check(text.empty_to_null, "string", {"": None, " ": " ", "x": "x", None: None})


def test_is_blank_never_returns_null(check):
    check(
        text.is_blank,
        "string",
        {"": True, "  ": True, None: True, "\t": False, " x": False},
    )


def test_serial_number_ignores_punctuation_and_placeholders(check):
    check(
        text.serial_number,
        "string",
        {"ab-1 é": "AB1", "UNKNOWN": None, "--": None, None: None},
    )


def test_composite_key_skips_null_parts_but_not_empty_ones(check):
    cases = {
        ("A", "1"): "A-1",
        (None, "1"): "1",
        ("A", None): "A",
        ("", "1"): "-1",
        ("", ""): "-",
        (None, None): None,
    }
    check(lambda parts: text.composite_key(parts[0], parts[1]), "array<string>", cases)


def test_extract_path_date_parts(check):
    cases = {
        "in/year=2026/month=3/day=1/f.csv": ["2026", "03", "01"],
        "in/f.csv": [None, "00", "00"],
        "year=26/month=09/f.csv": [None, "09", "00"],
        "year=2026/month=9/day=31/year=2001": ["2026", "09", "31"],
    }
    check(
        lambda path: array(*dates.extract_path_date_parts(path).values()),
        "string",
        cases,
    )


def test_date_from_parts_returns_null_for_invalid_dates(check):
    invalid = [
        (2026, 2, 29),
        (None, 1, 1),
        (0, 1, 1),
        (1, 13, 1),
        (1, 1, 0),
        (1, 1, -(2**31)),
        (2**31 - 1, 1, 1),
    ]
    cases = {
        (2024, 2, 29): date(2024, 2, 29),
        (9999, 12, 31): date.max,
    } | dict.fromkeys(invalid)
    check(
        lambda parts: dates.date_from_parts(parts[0], parts[1], parts[2]),
        "array<int>",
        cases,
    )


def test_date_from_string_parts_requires_zero_padding(check):
    invalid = [
        ("2026", "7", "01"),
        ("2026", "09", "31"),
        ("0000", "01", "01"),
        (None, "2026-07", "01"),
    ]
    cases = {("2024", "02", "29"): date(2024, 2, 29)} | dict.fromkeys(invalid)
    check(
        lambda parts: dates.date_from_string_parts(parts[0], parts[1], parts[2]),
        "array<string>",
        cases,
    )


def test_listable_path_escapes_minimally_and_round_trips(check):
    cases = {
        "day=1/a_b (2)+.csv": "day=1/a_b (2)+.csv",
        "_a/.b:100%": "%5Fa/%2Eb%3A100%25",
        "/a//b/": "%2Fa/%2Fb%2F",
    }
    check(paths.listable_path, "string", cases)
    check(
        paths.percent_decode,
        "string",
        {escaped: path for path, escaped in cases.items()},
    )


def test_timestamp_literal_converts_aware_datetime_to_utc(check):
    local_noon = datetime(
        2026, 3, 8, 12, tzinfo=timezone(timedelta(hours=9, minutes=30))
    )
    check(
        lambda _: dates.timestamp_literal(local_noon),
        "int",
        {0: datetime(2026, 3, 8, 2, 30)},
    )


def test_to_integer_from_string(check):
    valid = {
        "12": 12,
        " 5 ": 5,
        "+7": 7,
        "12.7": 12,
        "-12.7": -12,
        "0000012": 12,
        "-2147483648": -(2**31),
    }
    invalid = dict.fromkeys(
        ["abc", "", "12,5", "45 est", "1.2E+05", "99999999999", ".5", "1 2", None]
    )
    check(
        lambda value: casts.to_integer(value, StringType()), "string", valid | invalid
    )


def test_to_integer_from_double(check):
    check(
        lambda value: casts.to_integer(value, DoubleType()),
        "double",
        {12.7: 12, 1e12: None, None: None},
    )


def test_epoch_millis_from_long(check):
    cases = {
        1772323200123: datetime(2026, 3, 1, 0, 0, 0, 123000),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999000),
        casts.MIN_MILLIS: datetime.min,
        casts.MIN_MILLIS - 1: None,
        casts.END_MILLIS: None,
        2**63 - 1: None,
    }
    check(lambda value: casts.from_epoch_millis(value, LongType()), "bigint", cases)


def test_epoch_millis_from_string(check):
    valid = {
        " 1.7723232E12 ": datetime(2026, 3, 1),
        "1000.5": datetime(1970, 1, 1, 0, 0, 1, 500),
    }
    invalid = dict.fromkeys(["1e400", "NaN", "12d", "0x10", "01/01/1970", ""])
    check(
        lambda value: casts.from_epoch_millis(value, StringType()),
        "string",
        valid | invalid,
    )


def test_to_timestamp_from_string(check):
    valid = {
        "2026": datetime(2026, 1, 1),
        "2026-3": datetime(2026, 3, 1),
        " 2026-03-08 02:30:00 ": datetime(2026, 3, 8, 2, 30),
        "2026-03-01T10:20Z": datetime(2026, 3, 1, 10, 20),
        "2026-03-01T10:20:30.1234567Z": datetime(2026, 3, 1, 10, 20, 30, 123456),
        "2026-03-01T00:20:30+02:00": datetime(2026, 2, 28, 22, 20, 30),
        "2026-03-01 00:00:00-0330": datetime(2026, 3, 1, 3, 30),
        "2026-03-01 00:00:00-00:30": datetime(2026, 3, 1, 0, 30),
        "2026-03-01 12:00:00+05": datetime(2026, 3, 1, 7),
    }
    invalid = [
        "2026-02-30",
        "01/03/2026",
        "01-03-2026",
        "0000-01-01",
        "2026-03-01 25:00:00",
        "now",
        "10:20:30",
        "",
    ]
    check(
        lambda value: casts.to_timestamp(value, StringType()),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_to_timestamp_converts_instant_to_utc(check):
    instant = datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc)
    check(
        lambda value: casts.to_timestamp(value, TimestampType()),
        "timestamp",
        {instant: datetime(2026, 3, 8, 2, 30)},
    )


def test_to_text_formats_timestamps_with_microsecond_precision(check):
    cases = {
        datetime(2026, 3, 1): "2026-03-01 00:00:00.000000",
        datetime(2026, 3, 8, 2, 30, 0, 120000): "2026-03-08 02:30:00.120000",
        None: None,
    }
    check(
        lambda value: casts.to_text(value, TimestampNTZType()), "timestamp_ntz", cases
    )


@pytest.mark.parametrize("dialect", [Dialect(), Dialect("|", "'"), Dialect("\t")])
def test_fields_round_trip_through_stdlib_csv_writer(check, dialect):
    rng = random.Random(1)
    alphabet = ["a", "é", " ", ";", "|", '"', "'", "\\"]
    cases = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 5))
        ]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            line, delimiter=dialect.separator, quotechar=dialect.quote, quoting=quoting
        ).writerow(fields)
        cases[line.getvalue().removesuffix("\r\n")] = fields
    check(dialect.fields, "string", cases)


def test_long_quoted_field_is_not_truncated(check):
    check(
        Dialect().fields,
        "string",
        {'"' + 'x;""' * 50_000 + '";end': ['x;"' * 50_000, "end"]},
    )


def test_dialect_rejects_identical_separator_and_quote():
    with pytest.raises(ValueError):
        Dialect(";", ";")
