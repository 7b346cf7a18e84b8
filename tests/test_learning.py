"""Tests for the ML models, evaluated on holdout rows and injected data errors."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, lit, when

from fleetloom.dimension.dataset import DIMENSION
from fleetloom.dimension.schema import DIMENSION_SCHEMA
from fleetloom.learning import queries
from fleetloom.learning.anomalies import rank_anomalies
from fleetloom.learning.duplicates import find_duplicates, vehicle_profiles
from fleetloom.learning.electric_range import predict_range
from fleetloom.learning.holdout import is_held_out
from fleetloom.learning.power_supply import predict_power_supply
from fleetloom.learning.segments import SHARE_COLUMNS, segment_fleets
from fleetloom.registry import discover_queries
from fleetloom.vehicles.dataset import LANDING, STAGING
from fleetloom.vehicles.schema import LANDING_SCHEMA, STAGING_SCHEMA
from tests.support import to_multiset, table


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name.startswith("learned_")]
)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert getattr(queries, name)(spark, empty_data).collect() == []


def test_power_supply_beats_majority_class_baseline_on_holdout(spark, sample_data):
    staging_df = STAGING.read(spark, sample_data)
    result = predict_power_supply(staging_df)
    rows = result.rows.collect()
    held_out = [row for row in rows if row.held_out]
    train_counts = Counter(row.label for row in rows if row.label and not row.held_out)
    assert len(rows) == staging_df.count()
    assert len(held_out) / (len(held_out) + train_counts.total()) == pytest.approx(
        0.2, abs=0.05
    )
    assert all(
        row.predicted in train_counts and 0 <= row.confidence <= 1 for row in rows
    )
    assert result.score == pytest.approx(
        mean(row.predicted == row.label for row in held_out)
    )
    assert result.baseline == pytest.approx(
        mean(row.label == train_counts.most_common(1)[0][0] for row in held_out)
    )
    assert result.score > result.baseline + 0.15


def test_power_supply_is_accurate_with_enough_training_data(spark, large_data):
    assert predict_power_supply(STAGING.read(spark, large_data)).score > 0.9


@pytest.mark.parametrize("labels", [40, 150])
def test_power_supply_handles_high_cardinality_labels(spark, labels):
    def make_vehicle(vehicle_id, label):
        return {
            "vehicle_key": str(vehicle_id),
            "power_supply": f"FUEL {label}",
            "co2": 100 + label,
        }

    result = predict_power_supply(
        table(
            spark,
            STAGING_SCHEMA,
            [make_vehicle(n, n % labels) for n in range(40 * labels)],
        )
    )
    assert result.score > 0.97


def test_holdout_labels_do_not_leak_into_training(spark, sample_data):
    staging_df = STAGING.read(spark, sample_data)
    is_holdout = is_held_out("vehicle_key")
    corrupted_df = staging_df.withColumns(
        {
            "power_supply": when(is_holdout, "STEAM").otherwise(col("power_supply")),
            "wltp_range": when(is_holdout, 1).otherwise(col("wltp_range")),
        }
    )
    for predict, column in (
        (predict_power_supply, "predicted"),
        (predict_range, "predicted_range"),
    ):
        expected, actual = (
            to_multiset(predict(df).rows.select("vehicle_key", column))
            for df in (staging_df, corrupted_df)
        )
        assert expected == actual


@pytest.mark.parametrize(
    "supply, predicted, confidence", [(" diesel", "DIESEL", 1.0), (" ", None, None)]
)
def test_power_supply_with_at_most_one_label_and_no_features(
    spark, supply, predicted, confidence
):
    rows = [
        {"vehicle_key": key, "power_supply": supply} for key in (None, "a", "b", "c")
    ] + [{"vehicle_key": "d"}]
    result = predict_power_supply(table(spark, STAGING_SCHEMA, rows))
    assert to_multiset(result.rows.select("predicted", "confidence")) == to_multiset(
        [(predicted, confidence)] * 5
    )


def test_range_beats_median_baseline_on_holdout(spark, large_data):
    result = predict_range(STAGING.read(spark, large_data))
    rows = result.rows.collect()
    train_median = median(
        row.known_range for row in rows if row.known_range and not row.held_out
    )
    held_out = [row for row in rows if row.held_out]
    assert result.score == pytest.approx(
        mean(abs(row.known_range - row.predicted_range) for row in held_out)
    )
    assert result.baseline == pytest.approx(
        mean(abs(row.known_range - train_median) for row in held_out), rel=0.01
    )
    assert result.score < 0.3 * result.baseline


def test_range_is_finite_for_battery_vehicles_and_null_without_labels(spark, odd_data):
    staging_df = STAGING.read(spark, odd_data)
    estimates = [
        row.predicted_range for row in predict_range(staging_df).rows.collect()
    ]
    assert len(estimates) == staging_df.where("battery_capacity > 0").count()
    assert all(0 <= estimate < math.inf for estimate in estimates)
    unlabeled_df = predict_range(staging_df.withColumn("wltp_range", lit(0))).rows
    assert to_multiset(unlabeled_df.drop("vehicle_key")) == to_multiset(
        [(None, False, None)] * len(estimates)
    )


def test_segments_are_compact_and_independent_of_row_order(spark, large_data):
    staging_df = STAGING.read(spark, large_data)
    segments_df = segment_fleets(staging_df)
    companies = segments_df.toPandas()
    shares = companies[list(SHARE_COLUMNS)]
    within_cluster_sse = (
        ((shares - shares.groupby(companies.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse < 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert set(companies.segment) == {0, 1, 2, 3}
    assert companies.groupby(list(SHARE_COLUMNS)).segment.nunique().max() == 1
    assert to_multiset(segment_fleets(staging_df.repartition(5))) == to_multiset(
        segments_df
    )


def test_identical_fleets_form_one_segment(spark):
    fleet = [
        {"power_supply": " electric", "vehicle_type": "van", "leasing_company": "L"},
        {"leasing_company": " "},
    ]
    rows = [
        {"company_id": company, **vehicle}
        for company in ("a", " ", None)
        for vehicle in fleet
    ]
    assert to_multiset(
        segment_fleets(table(spark, STAGING_SCHEMA, rows))
    ) == to_multiset((c, 2, 0.5, 0.5, 0.0, 0.5, 0) for c in "a ")


def test_multivariate_anomalies_rank_first(spark):
    rng = random.Random(9)

    def make_record(record_id, model):
        van = {
            "powersupply": "DIESEL",
            "tankcapacity": rng.randint(70, 80),
            "co2": rng.randint(180, 200),
        }
        car = {
            "powersupply": "ELECTRIC",
            "tankcapacity": 0,
            "co2": 0,
            "batterycapacity": 60,
            "wltprange": 360,
        }
        common = {
            "record_id": record_id,
            "code": str(record_id),
            "model": model,
            "initialodometer": rng.randint(0, 50_000),
        }
        return (
            common
            | {"lastodometer": rng.randint(50_000, 90_000)}
            | {"van": van, "car": car}[model]
        )

    anomalies = {
        "tank_capacity": make_record(1001, "car") | {"tankcapacity": 75},
        "co2": make_record(1002, "van") | {"co2": 0},
        "thousand_km_lost": make_record(1003, "van")
        | {"initialodometer": 50_000, "lastodometer": 20_000},
    }
    rows = [
        *(
            make_record(record_id, rng.choice(["van", "car"]))
            for record_id in range(200)
        ),
        *anomalies.values(),
    ]
    top_ranked_df = rank_anomalies(table(spark, LANDING_SCHEMA, rows * 2)).where(
        "review_rank <= 3"
    )
    expected = {feature: record["record_id"] for feature, record in anomalies.items()}
    assert {
        row.oddest_trait: row.record_id for row in top_ranked_df.collect()
    } == expected


def test_electric_car_with_missing_power_supply_is_not_anomalous(spark):
    combustion = {"tankcapacity": 50, "co2": 120}
    electric = {"tankcapacity": 0, "co2": 0, "batterycapacity": 60}
    cars = [combustion] * 400 + [electric] * 15
    rows = [
        {"record_id": record_id, "code": str(record_id), "model": "M", **car}
        for record_id, car in enumerate(cars)
    ]
    assert (
        rank_anomalies(table(spark, LANDING_SCHEMA, rows))
        .where("anomaly_score > 0")
        .isEmpty()
    )


def test_each_edge_case_record_is_ranked_once_with_finite_score(spark, odd_data):
    ranked = sorted(
        queries.learned_record_anomalies(spark, odd_data).collect(),
        key=lambda row: row.review_rank,
    )
    scores = [row.anomaly_score for row in ranked]
    assert to_multiset((row.record_id,) for row in ranked) == to_multiset(
        LANDING.read(spark, odd_data).select("record_id").distinct()
    )
    assert [row.review_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


def test_resold_vehicles_are_matched_when_identifiers_are_masked(spark, large_data):
    dimension_df = DIMENSION.read(spark, large_data)
    is_holdout = is_held_out("vehicle_key")
    ground_truth = (
        vehicle_profiles(dimension_df)
        .dropna(subset="chassis")
        .select("vehicle_key", "chassis", is_holdout)
        .collect()
    )
    chassis_by_key = {key: chassis for key, chassis, _ in ground_truth}
    keys_per_chassis = Counter(chassis for _, chassis, _ in ground_truth)
    masked_keys = {key for key, _, is_masked in ground_truth if is_masked}

    identifier_columns = ("chassis_number", "registration_number")
    masked_df = dimension_df.withColumns(
        {name: when(~is_holdout, col(name)) for name in identifier_columns}
    )
    pairs = [set(row[:2]) for row in find_duplicates(masked_df).collect()]
    labeled_pairs = [
        pair for pair in pairs if pair & masked_keys and pair <= chassis_by_key.keys()
    ]
    true_positives = [
        pair
        for pair in labeled_pairs
        if len({chassis_by_key[key] for key in pair}) == 1
    ]
    resold_keys = {
        key for key in masked_keys if keys_per_chassis[chassis_by_key[key]] > 1
    }
    assert len(true_positives) / len(labeled_pairs) > 0.85
    assert len(resold_keys & set().union(*true_positives)) / len(resold_keys) > 0.8


def test_chassis_mismatch_lowers_probability_and_linked_keys_are_excluded(spark):
    def make_version(key, day, chassis, plate):
        attributes = {
            "model": "M",
            "vehicle_date": datetime(2020, 1, 1) + timedelta(day),
            "co2": 100,
        }
        return {
            "vehicle_key": key,
            "chassis_number": chassis,
            "registration_number": plate,
            **attributes,
        }

    resold = [
        make_version(f"{owner}-{n}", n, f"C{n}", f"P{n}")
        for n in range(100)
        for owner in "ab"
    ]
    others = [
        make_version("c-1", 1, "UNKNOWN", None),
        make_version("c-2", 2, "C999", "P999"),
        make_version(None, 3, None, None),
    ]
    missing, mismatched = sorted(
        find_duplicates(table(spark, DIMENSION_SCHEMA, resold + others), 0).collect()
    )
    assert (missing[:2], missing.chassis) == (("c-1", "a-1"), "missing")
    assert (mismatched[:2], mismatched.chassis) == (("c-2", "a-2"), "differ")
    assert mismatched.probability < 0.5 < 0.9 < missing.probability


def test_chassis_typos_match_but_unrelated_chassis_numbers_do_not(
    spark, large_data, tmp_path
):
    dimension_df = DIMENSION.read(spark, large_data)
    rng = random.Random(3)
    originals = rng.sample(
        sorted(vehicle_profiles(dimension_df).dropna().collect()), 200
    )

    # Both cases are synthetic: copy all attributes, then mistype one chassis character or replace the whole number.
    def make_copy(index, original):
        position = rng.randrange(len(original.chassis))
        attributes = original.asDict()
        mistyped = f"{original.chassis[:position]}Q{original.chassis[position + 1 :]}"
        chassis = mistyped if index % 2 else f"WLK{rng.randrange(10**14):014}"
        plate = rng.choice([None, f"ZZ{rng.randrange(10**5)}"])
        return attributes | {
            "vehicle_key": f"planted-{index}",
            "chassis_number": chassis,
            "registration_number": plate,
        }

    copies_df = table(
        spark,
        DIMENSION_SCHEMA,
        [make_copy(index, original) for index, original in enumerate(originals)],
    )
    dimension_df.union(copies_df).write.parquet(DIMENSION.location(str(tmp_path)))
    pairs_df = queries.learned_duplicate_vehicles(spark, str(tmp_path)).where(
        "vehicle_key LIKE 'planted%'"
    )
    matched_indices = {
        int(row.vehicle_key.removeprefix("planted-"))
        for row in pairs_df.where("chassis = 'differ'").collect()
    }
    typo_count = sum(index % 2 for index in matched_indices)
    assert typo_count / 100 >= 0.9 and typo_count / len(matched_indices) >= 0.95


def test_chance_matches_in_common_model_do_not_suppress_rare_model_matches(spark):
    def make_version(key, model, day, chassis):
        registered_at = datetime(2020, 1, 1) + timedelta(day)
        return {
            "vehicle_key": key,
            "model": model,
            "vehicle_date": registered_at,
            "co2": 100,
            "chassis_number": chassis,
        }

    non_duplicates = [
        make_version(f"common-{n}", "Common", n % 100, f"C{n}") for n in range(1500)
    ]
    resold = [
        make_version(f"{owner}-{n}", "Rare", n, f"R{n}")
        for n in range(30)
        for owner in "ab"
    ]
    missing_chassis = [
        make_version("x-common", "Common", 1, None),
        make_version("x-rare", "Rare", 1, None),
    ]
    pairs_df = find_duplicates(
        table(spark, DIMENSION_SCHEMA, non_duplicates + resold + missing_chassis)
    )
    assert to_multiset(pairs_df.select("vehicle_key", "duplicate_of")) == to_multiset(
        [("x-rare", "a-1")]
    )


def make_fleet_order(spark, identifiers):
    """Build a synthetic dimension in which the given keys share the same attributes and date.

    Resold vehicles with other dates are added as training data; half of them change registration number.
    """

    def make_version(key, day, chassis, plate):
        attributes = {
            "model": "M",
            "vehicle_date": datetime(2020, 1, 1) + timedelta(day),
            "co2": 100,
        }
        return {
            "vehicle_key": key,
            "chassis_number": chassis,
            "registration_number": plate,
            **attributes,
        }

    serials_by_day = enumerate(random.Random(0).sample(range(10**11, 10**12), 300), 1)
    resold = [
        make_version(
            f"{owner}-{day}", day, f"C{n}", f"{owner * 3 if day % 2 else 'P'}{n}"
        )
        for day, n in serials_by_day
        for owner in "xy"
    ]
    return table(
        spark,
        DIMENSION_SCHEMA,
        resold + [make_version(key, 0, *ids) for key, ids in identifiers.items()],
    )


def test_duplicates_are_found_when_smallest_key_in_block_is_a_non_match(spark):
    identifiers = {
        "a": ("ZZZ99999999", "AA111"),
        "b": ("WVW12345678", "BB222"),
        "c": ("WVW12Q45678", "CC333"),
        "d": ("WVW1234567", "DD444"),
    }
    pairs_df = find_duplicates(make_fleet_order(spark, identifiers)).select(
        "vehicle_key", "duplicate_of"
    )
    assert to_multiset(pairs_df) == to_multiset([("c", "b"), ("d", "b"), ("d", "c")])


def test_pairs_within_block_are_filtered_only_by_probability_threshold(spark):
    rng = random.Random(1)

    def random_id():
        return rng.choice(
            [None, *["1" + "".join(rng.choices("AB2", k=rng.randrange(2, 7)))] * 3]
        )

    identifiers = {
        f"k{n:02}": ids
        for n, ids in enumerate(
            dict.fromkeys((random_id(), random_id()) for _ in range(25))
        )
    }
    unlinked_pairs = [
        (key, other_key)
        for key, ids in identifiers.items()
        for other_key, other_ids in identifiers.items()
        if other_key < key
        and not any(left and left == right for left, right in zip(ids, other_ids))
    ]
    dimension_df = make_fleet_order(spark, identifiers)
    scored_pairs = find_duplicates(dimension_df, 0).collect()
    likely_pairs = [row for row in scored_pairs if row.probability >= 0.5]
    assert to_multiset(row[:2] for row in scored_pairs) == to_multiset(unlinked_pairs)
    assert {row.chassis for row in likely_pairs} == {"differ", "missing"} and len(
        likely_pairs
    ) < len(scored_pairs)
    assert sorted(find_duplicates(dimension_df).collect()) == sorted(likely_pairs)
