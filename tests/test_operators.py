"""Tests for the generic operators, compared with brute-force implementations on small random and edge-case inputs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache

import pytest
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from fleetloom.operators.components import connected_components
from fleetloom.operators.conform import (
    FieldMapping,
    CompositeKey,
    FieldType,
    find_lossy_casts,
    conform,
    empty_strings_to_null,
    require_schema,
)
from fleetloom.operators.intervals import as_of_join
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.latest import DuplicateKeyError, keep_latest, require_unique
from fleetloom.operators.ordered import (
    any_match_scan,
    lead_scan,
    last_non_null_scan,
    add_global_row_number,
    lag_scan,
    running_sum_scan,
    apply_window_scans,
)
from fleetloom.operators.sessions import merge_spans, events_to_spans
from fleetloom.operators.skew import find_hot_keys, join_salted
from fleetloom.operators.spelling import (
    find_similar_pairs,
    with_most_frequent_neighbour,
)
from fleetloom.session import overridden
from fleetloom.sources.parquet import SchemaConflictError
from tests.support import to_multiset, table

FIELDS = [
    FieldMapping("companyId", "company_id", FieldType.STRING),
    FieldMapping("co2", "co2", FieldType.INT),
    FieldMapping("size", "size", FieldType.INT),
]


def test_conform_normalizes_names_adds_missing_columns_and_drops_extras(spark):
    schema = "COMPANYID string, code int, size string, note string"
    df = table(spark, schema, [("", 1, "12.7", "x"), ("A", None, "?", "")])
    conformed_df = conform(df, FIELDS, CompositeKey("key", ("companyId", "code")))
    assert conformed_df.dtypes == [
        ("key", "string"),
        ("company_id", "string"),
        ("co2", "int"),
        ("size", "int"),
    ]
    assert to_multiset(conformed_df) == to_multiset(
        [("-1", None, None, 12), ("A", "A", None, None)]
    )


def test_conform_coalesces_column_renamed_between_files(spark):
    df = table(
        spark, "companyid string, company_id string", [("old", None), (None, "new")]
    )
    assert to_multiset(conform(df, FIELDS[:1])) == to_multiset([("old",), ("new",)])


def test_typed_columns_have_no_lossy_casts(spark):
    assert (
        find_lossy_casts(
            table(spark, "id int, size int", [(1, 2)]), FIELDS, "id"
        ).collect()
        == []
    )


def test_empty_strings_to_null_affects_only_string_columns(spark):
    df = table(
        spark,
        "`a.b` string, n int, at timestamp_ntz",
        [("", 0, datetime(2026, 1, 1)), (" ", 1, None)],
    )
    assert to_multiset(empty_strings_to_null(df)) == to_multiset(
        [(None, 0, datetime(2026, 1, 1)), (" ", 1, None)]
    )


def test_require_schema_reports_mismatched_columns(spark):
    df = table(spark, "b int, a string", [])
    require_schema(df, StructType.fromDDL("a string, b int"))
    with pytest.raises(SchemaConflictError, match="b:bigint.*b:int"):
        require_schema(df, StructType.fromDDL("a string, b bigint"))


def test_keep_latest_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [("a", 2026, 3, "old"), ("a", 2026, 11, "new"), ("a", None, 12, "undated")]
    rows += [(None, 1, 1, "x"), (None, 2, 1, "y")]
    latest_df = keep_latest(
        table(spark, "key string, year int, month int, note string", rows),
        ["key"],
        ["year", "month"],
    )
    assert to_multiset(latest_df) == to_multiset([rows[1], rows[4]])


def test_require_unique_rejects_duplicate_null_keys(spark):
    assert require_unique(table(spark, "key string", [("a",), (None,)]), ["key"]) == 2
    with pytest.raises(DuplicateKeyError):
        require_unique(table(spark, "key string", [(None,), ("a",), (None,)]), ["key"])


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left = table(spark, "key string, n int", [(None, 1), ("", 2), ("a", 3)])
    right = table(spark, "key string, m int", [(None, 10), ("a", 30)])
    assert to_multiset(join_null_safe(left, right, ["key"], "left")) == to_multiset(
        [(None, 1, 10), ("", 2, None), ("a", 3, 30)]
    )
    assert to_multiset(
        join_null_safe(left, right, ["key"], "left_anti")
    ) == to_multiset([("", 2)])


@pytest.mark.parametrize("hot", [[], ["big"], [None], ["big", None, "single"]])
def test_window_scans_are_independent_of_hot_key_splitting(spark, hot):
    rng = random.Random(2)
    sizes = {"big": 120, None: 40, "small": 5, "single": 1}
    groups = {
        key: [rng.choice([None] * 9 + [rng.randint(1, 9)]) for _ in range(size)]
        for key, size in sizes.items()
    }
    rows = [
        (key, position or None, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    rng.shuffle(rows)

    def expected_row(key, position, value):
        values, index = groups[key], position or 0
        non_null = [v for v in values[: index + 1] if v is not None]
        lag_value = (values[index - 1],) if index else None
        lead_value = (values[index + 1],) if index + 1 < len(values) else None
        lag_total = (sum(non_null) - (value or 0),) if index else None
        return (
            key,
            position,
            value,
            lag_value,
            lead_value,
            non_null[-1] if non_null else None,
            sum(non_null),
            any(values),
            lag_total,
        )

    scans = {
        "before": lag_scan("value"),
        "after": lead_scan("value"),
        "known": last_non_null_scan(col("value")),
        "total": running_sum_scan(coalesce("value", lit(0))),
        "has_value": any_match_scan(col("value").isNotNull()),
    }
    steps = scans, {"total_before": lag_scan("total")}
    actual_df = apply_window_scans(
        table(spark, "key string, place int, value int", rows),
        "key",
        ["place"],
        *steps,
        hot=hot,
    )
    assert to_multiset(actual_df) == to_multiset(expected_row(*row) for row in rows)


def test_find_hot_keys_returns_most_frequent_keys_up_to_partition_count(
    unusual_session,
):
    df = table(
        unusual_session, "key int", [(key,) for key in range(20) for _ in range(key)]
    )
    assert find_hot_keys(df, "key") == list(range(19, 11, -1))
    assert find_hot_keys(df.filter("key < 4"), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unusual_session, how):
    hot_keys = [("pool", None), (None, None), ("unlisted", 1)]
    df = table(
        unusual_session,
        "key string, part int",
        [*hot_keys * 20, ("pool", 1), ("", None)],
    ).repartition(11)
    lookup_df = table(
        unusual_session,
        "key string, part int, n int",
        [("pool", None, 1), (None, None, 2), ("pool", 1, 3)],
    )
    join_keys = ["key", "part"]
    assert to_multiset(join_salted(df, lookup_df, join_keys, how)) == to_multiset(
        join_null_safe(df, lookup_df, join_keys, how)
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(3).sample(range(10_000), 500)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_global_row_number(
            table(spark, "value int", [(None,), *zip(values)]),
            ["value"],
            "number",
            after=10,
        )
        assert to_multiset(numbered_df) == to_multiset(
            (value, number) for number, value in enumerate([None, *sorted(values)], 11)
        )


@pytest.mark.parametrize("hot", [[], ["pool", None]])
def test_as_of_join_matches_brute_force(spark, hot):
    rng = random.Random(4)
    keys = ["pool"] * 12 + ["a", "b", None]
    starts = [(rng.choice(keys), rng.randint(0, 100)) for _ in range(120)]
    intervals = [
        (
            key,
            start,
            rng.choice([None, start + rng.randint(-2, 4), start + rng.randint(0, 30)]),
            tag,
        )
        for tag, (key, start) in enumerate(starts)
    ]
    events = [
        (event_id, rng.choice([*keys, "other"]), rng.choice([None, *range(-2, 130)]))
        for event_id in range(600)
    ]

    def expected_row(event_id, key, time):
        matches = [
            (s, tag)
            for k, s, e, tag in intervals
            if None not in (key, time, e) and k == key and s <= time < e
        ]
        return event_id, key, time, len(matches), *max(matches, default=(None, None))

    joined_df = as_of_join(
        table(spark, "id bigint, key string, time int", events),
        table(spark, "key string, valid_from int, valid_to int, tag int", intervals),
        key="key",
        event_time="time",
        event_id="id",
        columns=["valid_from", "tag"],
        hot=hot,
    )
    assert to_multiset(joined_df) == to_multiset(
        expected_row(*event) for event in events
    )


def test_connected_components_match_brute_force(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *(
            (member, 5000 + position + offset)
            for position, member in enumerate(chain)
            for offset in (0, 1)
        ),
        *((member, 9000) for member in range(2000, 2150)),
        *(
            (rng.randrange(150), rng.choice([None, rng.randrange(120)]))
            for _ in range(330)
        ),
        *[(None, 9000), (None, 5000), (3000, None), (3000, None)],
    ]
    components = []
    for member, link in edges:
        if member is not None:
            nodes = {("member", member)} | (
                {("link", link)} if link is not None else set()
            )
            components = [
                component for component in components if not component & nodes
            ] + [nodes.union(*(c for c in components if c & nodes))]

    expected = []
    for component in components:
        members = [value for node_type, value in component if node_type == "member"]
        expected += [
            (member, min(members), len(members), len(component) - len(members))
            for member in members
        ]
    assert to_multiset(
        connected_components(table(spark, "member int, link int", edges))
    ) == to_multiset(expected)


@cache
def edit_distance(a: str, b: str, budget: int = 3) -> int:
    """Return the Levenshtein distance, capped at ``budget``."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or not budget:
        return min(len(a) + len(b), budget)
    return 1 + min(
        edit_distance(*suffixes, budget - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


@pytest.mark.parametrize(
    "alphabet, length, stems", [("ab", 6, 12), ("abcdé😀", 9, 40), ("abc", 600, 3)]
)
def test_most_frequent_neighbour_matches_brute_force(spark, alphabet, length, stems):
    rng = random.Random(6)
    frequencies = {}
    for stem in (
        "".join(rng.choices(alphabet, k=rng.randint(1, length))) for _ in range(stems)
    ):
        for _ in range(8):
            word = stem
            for position in (
                rng.randint(0, len(stem)) for _ in range(rng.randint(0, 3))
            ):
                word = (
                    word[:position]
                    + rng.choice(["", *alphabet])
                    + word[position + rng.randint(0, 1) :]
                )
            frequencies[word] = rng.randint(1, 30)

    def expected_row(word):
        neighbours = (other for other in frequencies if edit_distance(word, other) <= 2)
        best_match = min(neighbours, key=lambda other: (-frequencies[other], other))
        return word, frequencies[word], best_match, edit_distance(word, best_match)

    words_df = table(spark, "word string, frequency bigint", frequencies.items())
    assert to_multiset(with_most_frequent_neighbour(words_df)) == to_multiset(
        map(expected_row, frequencies)
    )


def test_similar_pairs_match_self_join_within_group(spark):
    rng = random.Random(0)
    rows = {
        (rng.randrange(3), "".join(rng.choices("abc", k=rng.randrange(9))))
        for _ in range(300)
    }
    words_df = table(spark, "lot int, word string", [*rows, (0, None)])
    expected_df = words_df.join(words_df.toDF("lot", "other"), "lot").filter(
        "levenshtein(word, other) IN (1, 2)"
    )
    assert to_multiset(find_similar_pairs(words_df, "lot")) == to_multiset(expected_df)


@pytest.mark.parametrize("crowd", [0, 4, 1000])
def test_similar_pairs_are_independent_of_skew_threshold(spark, crowd):
    rng = random.Random(1)

    def apply_random_edit(word):
        position = rng.randrange(len(word) + 1)
        return (
            word[:position]
            + rng.choice(["", *"abcdé"])
            + word[position + rng.randrange(2) :]
        )

    stems = ["".join(rng.choices("abcdé", k=length)) for length in range(20)]
    words_df = table(
        spark,
        "word string",
        {(apply_random_edit(apply_random_edit(stem)),) for stem in stems * 25}
        | set(zip(stems)),
    )
    expected_df = words_df.crossJoin(words_df.toDF("other")).filter(
        "levenshtein(word, other) IN (1, 2)"
    )
    assert to_multiset(find_similar_pairs(words_df, crowd=crowd)) == to_multiset(
        expected_df
    )


def test_long_words_are_matched_without_truncation(spark):
    word = "".join(random.Random(0).choices("abcdé", k=200_000))
    near_match = f"{word[:64]}x{word[65:150_000]}{word[150_001:]}"
    non_match = f"{word}xyz"
    words_df = table(
        spark,
        "word string, frequency bigint",
        [(word, 3), (near_match, 2), (non_match, 1)],
    )
    assert to_multiset(with_most_frequent_neighbour(words_df)) == to_multiset(
        [(word, 3, word, 0), (near_match, 2, word, 2), (non_match, 1, non_match, 0)]
    )


def test_incremental_sessionization_matches_single_batch(spark):
    rng, gap = random.Random(7), timedelta(minutes=30)
    offsets = (
        timedelta(minutes=15 * rng.randrange(90), microseconds=rng.randint(0, 1))
        for _ in range(90)
    )
    events = [
        (rng.choice("ab"), datetime(1969, 12, 31, 12) + offset) for offset in offsets
    ]
    sessions = defaultdict(list)
    for key, time in sorted(events):
        if not sessions[key] or time - sessions[key][-1][-1] > gap:
            sessions[key].append([])
        sessions[key][-1].append(time)

    first_df, second_df = (
        merge_spans(
            events_to_spans(
                table(spark, "key string, at timestamp_ntz", batch), "key", "at", gap
            ),
            "key",
            gap,
        )
        for batch in (events[:40], events[40:])
    )
    expected = (
        (key, times[0], times[-1], len(times))
        for key, key_sessions in sessions.items()
        for times in key_sessions
    )
    assert to_multiset(
        merge_spans(first_df.union(second_df), "key", gap)
    ) == to_multiset(expected)
