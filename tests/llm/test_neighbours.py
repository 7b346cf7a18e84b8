import numpy as np
import pytest

from fleetloom.llm.neighbours import BLOCK_VALUES, nearest
from tests.llm.support import with_colliding_columns
from tests.support import get_executed_plan, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(
            vectors.astype(float) * vectors[query_id].astype(float), axis=1
        )[:, -1]
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores.tolist())
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize(
    ("dimensions", "block_values"), [(16, BLOCK_VALUES), (16, 200), (1100, 100_000)]
)
def test_nearest_matches_brute_force(spark, dimensions, block_values):
    """Cover exact duplicates, vectors that are identical after int8 quantization, and vectors with one dominant component."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, dimensions)) * rng.lognormal(size=(600, 1))
    vectors[:200] = vectors[0]
    vectors[200:300] = 3 * vectors[200] + rng.normal(size=(100, dimensions)) * 1e-4
    vectors[300:350, 0] *= 500
    vectors = rng.permutation(vectors).astype(np.float32)
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result_df = nearest(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, block_values
    )
    assert sorted(result_df.collect()) == list(brute_force(vectors, 20))
    assert not any(
        join_type in get_executed_plan(result_df)
        for join_type in ("Cartesian", "NestedLoop")
    )


def test_handles_edge_case_rows_and_colliding_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (4, [9.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_embeddings, 5)]
    vectors_df = with_colliding_columns(table(spark, VECTORS_SCHEMA, rows), "score")
    result_df = nearest(vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df, 20)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_candidates_return_no_rows(spark):
    assert (
        nearest(
            table(spark, VECTORS_SCHEMA, [(0, [1.0])]),
            table(spark, VECTORS_SCHEMA, []),
            3,
        ).collect()
        == []
    )
