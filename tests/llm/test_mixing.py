from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetloom.llm.mixing import apply_mix, assign_cyclic_weights, fit_budget, plan_mix
from fleetloom.session import overridden
from tests.llm.support import assert_passed_through, with_colliding_columns
from tests.support import to_multiset, table

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_fit_budget_matches_brute_force_optimum():
    rng = Random(0)
    for seed in range(400):
        lengths = np.array(rng.sample(range(1, 40), rng.randint(1, 3))) * rng.choice(
            [1, 1, 6]
        )
        counts = np.array([rng.randint(1, 14) for _ in lengths])
        budget = rng.randrange(lengths @ counts)
        quotas = fit_budget(lengths, counts, budget, seed)
        min_error = np.abs(
            np.array(list(product(*map(range, counts + 1)))) @ lengths - budget
        ).min()
        assert (
            np.all((0 <= quotas) & (quotas <= counts))
            and abs(lengths @ quotas - budget) == min_error
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5001)
    counts = 10**10 // lengths
    budget = int(lengths @ counts * 0.37)
    quotas = fit_budget(lengths, counts, budget)
    assert lengths @ quotas == budget and np.allclose(quotas / counts, 0.37, atol=1e-4)


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(spark):
    rng = Random(1)
    sizes = {
        "a": [10] * 10,
        "b": [3] * 100,
        "c": [7] * 300 + rng.choices(range(1, 90), k=100),
        None: range(1, 80),
    }
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs_df = table(
        spark, DOCS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    assert to_multiset(weights_df) == to_multiset(
        [("a", 5), ("b", 2), ("c", 1), (None, 5)]
    )

    plan_rows = plan_mix(docs_df, weights_df, 0.6).collect()
    remaining_budget = 0.6 * sum(map(sum, sizes.values())) - 800
    targets = {
        "a": 200,
        "b": 600,
        "c": remaining_budget / 6,
        None: remaining_budget * 5 / 6,
    }
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in plan_rows if row.source == source) == round(
            target
        )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in plan_rows
    )

    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(
            plan_mix(docs_df.repartition(5), weights_df, 0.6)
        ) == to_multiset(plan_rows)
    assert to_multiset(plan_mix(docs_df, weights_df, 0.6, seed=1)) != to_multiset(
        plan_rows
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (3, "", "y"),
        (None, "c", "x"),
        (4, "d e f", "unlisted"),
    ]
    docs_df = with_colliding_columns(
        table(spark, DOCS_SCHEMA, [*rows, (5, "w " * 300_000, None)]), "epoch"
    )
    plan_df = plan_mix(
        docs_df,
        table(spark, WEIGHTS_SCHEMA, [("x", 0.0), ("x", 1.0), ("y", 1.0), (None, 1.0)]),
        1.4,
    )
    expected = [(1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 3, 0), (5, 300_000, 1)]
    assert to_multiset(plan_df.select("doc_id", "size", "copies")) == to_multiset(
        expected
    )
    mixed_rows = apply_mix(docs_df, plan_df).collect()
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == Counter(
        [(1, 1), (1, 2), (5, 1)]
    )
    assert_passed_through(mixed_rows)


def test_plan_mix_accepts_token_count_column_as_size(spark):
    docs_df = table(
        spark,
        f"{DOCS_SCHEMA}, tokens int",
        [(1, "", "x", 3), (2, "", "x", 5), (3, "", "x", 8), (4, "", "x", None)],
    )
    plan_df = plan_mix(
        docs_df, table(spark, WEIGHTS_SCHEMA, [("x", 1.0)]), 11 / 16, size=col("tokens")
    )
    assert dict(plan_df.select("doc_id", "taken").collect()) == {1: 3, 2: 0, 3: 8, 4: 0}


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
