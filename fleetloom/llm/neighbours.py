"""Exact k-nearest-neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a tile. Each tile multiplies the
int8-quantized vectors and bounds the error of every product. Only pairs that could be in a query's top k for the tile
are rescored in double precision. Heaps select the top k per tile and merge the results across tiles. The error bounds
are conservative, so the result is identical to an exact brute-force search.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from fleetloom.llm.corpus import deduplicate_by_key
from fleetloom.llm.tasks import map_groups
from fleetloom.operators.skew import join_salted
from fleetloom.session import get_shuffle_partitions
from fleetloom.storage.workspace import materialize

BLOCK_VALUES = 1 << 21
# Each vector is replicated per block of the other side, so blocks shrink only for parallelism, by at most this factor.
MAX_SHRINKAGE = 4
PRODUCTS_PER_BATCH = 1 << 19
# Up to this dimension, int8 dot products are exact in float32, which has a fast matmul kernel that integers lack.
MAX_EXACT_FLOAT32_DIMENSIONS = (1 << 24) // 127**2
TILE_KEYS = ("dimensions", "query_block", "candidate_block")
TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a long ``vec_id`` and an ``embedding``; other columns are ignored. The score is the inner product
    of the original vectors. Ties are broken by the smaller ``vec_id``, and a query never matches its own id. Each block
    holds up to roughly ``block_values`` vector components.

    Vectors that are null, empty, all zero, or have a null or non-finite component are dropped, as are rows with a null
    ``vec_id``. Duplicate ids are resolved by keeping the greatest vector. Only vectors of the same dimension are
    compared. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    grid = materialize(_plan_block_grid(queries, candidates, block_values), "grid")

    def assign_tiles(vectors: DataFrame, side: str, other_side: str) -> DataFrame:
        # Re-alias the columns to avoid self-join ambiguity when both sides come from the same DataFrame.
        return join_salted(vectors, grid, ["dimensions"]).select(
            *(col(name).alias(name) for name in vectors.columns),
            pmod(xxhash64("vec_id"), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        results = (
            _search_tile(_Block.of(left), _Block.of(right), k)
            if left.num_rows and right.num_rows
            else []
        )
        return pa.Table.from_struct_array(
            pa.array(list(results), pa.struct(TOP_K_SCHEMA))
        )

    def merge_top_k(rows: Iterable[tuple]) -> Iterator[tuple]:
        entries = (
            (-score, vec_id, query_id)
            for query_id, vec_ids, scores in rows
            for vec_id, score in zip(vec_ids, scores)
        )
        for rank, (neg_score, vec_id, query_id) in enumerate(
            heapq.nsmallest(k, entries), 1
        ):
            yield query_id, rank, vec_id, -neg_score

    left = assign_tiles(queries, "query", "candidate")
    right = assign_tiles(candidates, "candidate", "query")
    tiles = left.groupBy(*TILE_KEYS).cogroup(right.groupBy(*TILE_KEYS))
    tile_top_k = tiles.applyInArrow(
        search, "query_id long, vec_ids array<long>, scores array<double>"
    )
    keyed = tile_top_k.withColumn("query", col("query_id"))
    return map_groups(
        keyed,
        ["query"],
        merge_top_k,
        "query_id long, rank int, vec_id long, score double",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    vectors = deduplicate_by_key(
        vectors.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda component: component != 0
    )
    return vectors.filter(is_valid).withColumn("dimensions", size("embedding"))


def _plan_block_grid(
    queries: DataFrame, candidates: DataFrame, block_values: int
) -> DataFrame:
    """Compute the ``query_blocks`` and ``candidate_blocks`` counts for each ``dimensions`` value in both inputs."""
    totals = queries.groupBy("dimensions").agg(F.sum("dimensions").alias("query"))
    totals = totals.join(
        candidates.groupBy("dimensions").agg(F.sum("dimensions").alias("candidate")),
        "dimensions",
    )
    one_tile_per_task_size = sqrt(
        col("query") / get_shuffle_partitions(queries.sparkSession) * col("candidate")
    )
    block_size = least(
        lit(block_values),
        greatest(one_tile_per_task_size, lit(block_values / MAX_SHRINKAGE)),
    )
    block_counts = (
        ceil(col(side) / block_size).alias(f"{side}_blocks")
        for side in ("query", "candidate")
    )
    return totals.select("dimensions", *block_counts)


@dataclass(frozen=True)
class _Block:
    """A block of vectors with their int8 ``codes``, dequantization ``scales`` and quantization error norms (``errors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        components = table["embedding"].combine_chunks().flatten().to_numpy()
        vectors = components.astype(np.float64).reshape(table.num_rows, -1)
        scales = np.abs(vectors).max(axis=1) / 127
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1) * scales
        # The extra term accounts for floating-point rounding error.
        errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
        return cls(
            table["vec_id"].to_numpy(),
            np.asfortranarray(vectors),
            norms,
            codes,
            scales,
            errors,
        )


def _search_tile(
    queries: _Block, candidates: _Block, k: int
) -> Iterator[tuple[int, list[int], list[float]]]:
    """Yield each query's top ``k`` candidates within one tile."""
    exact_dtype = (
        np.float32
        if candidates.codes.shape[1] <= MAX_EXACT_FLOAT32_DIMENSIONS
        else np.float64
    )
    codes = candidates.codes.astype(exact_dtype).T
    batch_size = max(PRODUCTS_PER_BATCH // len(candidates.ids), 1)
    # Cauchy-Schwarz error bound: |query error| * |candidate| + |quantized query| * |candidate error|.
    # Bounds and estimates are in units of the query's scale, which does not affect the ranking of its candidates.
    query_terms = (
        np.column_stack([queries.errors, queries.norms + queries.errors])
        / queries.scales[:, None]
    )
    candidate_terms = np.stack([candidates.norms, candidates.errors])
    # Keep k + 1 candidates, since the query itself may be among the top matches.
    kth = max(len(candidates.ids) - k - 1, 0)
    for batch_start in range(0, len(queries.ids), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        estimates = (
            queries.codes[batch].astype(exact_dtype) @ codes
        ) * candidates.scales
        error_bounds = query_terms[batch] @ candidate_terms
        lower_bounds = estimates - error_bounds
        lower_bounds.partition(kth, axis=1)
        estimates += error_bounds
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(~(estimates < lower_bounds[:, kth, None])),
            len(candidates.ids),
        )
        not_self = queries.ids[batch][query_idx] != candidates.ids[candidate_idx]
        query_idx = query_idx[not_self]
        candidate_idx = candidate_idx[not_self]

        # Sum in a fixed component order so that identical vectors get exactly the same score in every tile.
        scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(
            queries.vectors[batch].T, candidates.vectors.T
        ):
            scores += query_values[query_idx] * candidate_values[candidate_idx]
        query_ranges = pairwise(
            np.searchsorted(query_idx, np.arange(len(estimates) + 1))
        )
        for query_id, (start, end) in zip(queries.ids[batch].tolist(), query_ranges):
            top_k = heapq.nsmallest(
                k,
                zip(
                    (-scores[start:end]).tolist(),
                    candidates.ids[candidate_idx[start:end]].tolist(),
                ),
            )
            yield query_id, [vec_id for _, vec_id in top_k], [
                -neg_score for neg_score, _ in top_k
            ]
