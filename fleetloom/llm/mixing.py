"""Mix data sources by target weight, sampling whole documents to meet exact token budgets.

Each source is repeated for as many full epochs as fit its target. Filling the remaining budget only requires a
histogram of document lengths: most of it is allocated proportionally across lengths, which preserves the source's length
distribution, and a bounded knapsack fills the rest. Each length's quota is then sampled in a seeded random order.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fleetloom.llm.corpus import deduplicate_by_key, with_joined_results, word_count
from fleetloom.llm.tasks import map_groups
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.ordered import add_global_row_number
from fleetloom.session import get_shuffle_partitions
from fleetloom.storage.workspace import materialize

# Limits the budget reserved for the knapsack, whose DP table uses a few bytes per token.
MAX_RESERVE = 1 << 21


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", after=-1
    )
    return sources.select(
        "source",
        lit(list(weight_cycle))[(col("place") % len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per document.

    The output columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    The total budget is ``budget_fraction`` times the corpus size, split across sources by ``weights``. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources. ``size`` is a
    document's token count and defaults to its word count. The result is deterministic for the same rows and ``seed``,
    regardless of row order or partitioning.

    A null source is treated like any other. A source without a positive weight gets no budget, and one listed more than
    once uses its maximum weight. Null and empty texts have size 0 and are never sampled; long texts are never
    truncated. Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text.
    Other columns are ignored. Empty input produces empty output.
    """
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    doc_sizes = materialize(
        deduplicate_by_key(docs).select("doc_id", "source", size.alias("size")), "sizes"
    )
    # Range-bucket the random hash into slices. This splits up skewed document lengths without changing the sort order.
    n_slices = get_shuffle_partitions(docs.sparkSession)
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    hashed = hashed.withColumn(
        "slice", shiftright(shiftright("draw", 32) * n_slices, 32)
    )
    slice_counts = materialize(
        hashed.groupBy("source", "size", "slice").agg(count("*").alias("documents")),
        "cells",
    )

    length_counts = slice_counts.groupBy("source", "size").agg(
        F.sum("documents").alias("documents")
    )
    sources = slice_counts.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    budgeted = join_null_safe(
        length_counts,
        _with_targets(sources, weights, budget_fraction, max_epochs),
        ["source"],
    )
    quotas = map_groups(
        budgeted.select(
            col("source").alias("key"),
            "source",
            "source_size",
            "target",
            "size",
            "documents",
        ),
        ["key"],
        lambda rows: _compute_quotas(rows, seed),
        "source string, source_size long, target double, size long, epochs long, quota long",
    )

    length_window = Window.partitionBy("source", "size").orderBy("slice")
    offsets = slice_counts.withColumn(
        "ahead", F.sum("documents").over(length_window) - col("documents")
    )
    plan = join_null_safe(
        hashed,
        join_null_safe(offsets, quotas, ["source", "size"]),
        ["source", "size", "slice"],
    )
    slice_rank = row_number().over(
        Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id")
    )
    plan = plan.withColumn(
        "copies",
        col("epochs") + (col("ahead") + slice_rank <= col("quota")).cast("long"),
    )
    sampled_tokens = col("copies") * col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens.alias("taken"),
        "copies",
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its number of ``copies`` in ``plan``, adding a 1-based ``epoch`` column."""
    copies = struct(col("copies").alias("epoch"))
    joined = with_joined_results(
        deduplicate_by_key(docs), plan.select("doc_id", "copies"), copies, "epoch"
    )
    return joined.filter("epoch > 0").withColumn(
        "epoch", explode(sequence(lit(1), "epoch"))
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to sample so that their total is closest to ``budget``.

    ``lengths`` must be positive, and ``counts`` holds the number of documents available for each. Twice the maximum
    length is initially reserved for the knapsack. If there is no exact fit, it is retried with larger reserves, up to
    the whole budget or ``MAX_RESERVE``. The total is never off by more than half a document.
    """
    gcd = np.gcd.reduce(lengths)
    lengths, budget = lengths // gcd, budget / gcd
    rng = np.random.default_rng(seed % 2**64)
    max_length = int(lengths.max())
    offset, reserve = rng.random(), 2 * max_length
    while True:
        # Round the cumulative count instead of each count so that rare lengths are sampled proportionally too.
        fraction = max(budget - reserve, 0) / (lengths @ counts)
        base_quotas = (
            np.diff(np.floor(np.cumsum(counts) * fraction + offset), prepend=0)
            .astype(np.int64)
            .clip(0, counts)
        )
        quotas = base_quotas + _solve_knapsack(
            lengths, counts - base_quotas, budget - lengths @ base_quotas, rng
        )
        if lengths @ quotas == round(budget) or reserve >= min(budget, MAX_RESERVE):
            return quotas
        reserve *= 4


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum: return the counts whose total is closest to ``budget``, preferring the lower on ties.

    Each count is split into bundles of 1, 2, 4 and so on (binary splitting). For backtracking, each total stores the
    bundle that first reached it.
    """
    capacity = int(budget + min(budget, lengths.max())) + 1
    bundles = []
    for length_idx, remaining in enumerate(
        np.minimum(counts, capacity // lengths).tolist()
    ):
        size = 1
        while remaining:
            bundles.append((length_idx, size := min(size, remaining)))
            remaining, size = remaining - size, 2 * size
    rng.shuffle(bundles)

    reachable = np.arange(capacity + 1) == 0
    backpointers = np.zeros(capacity + 1, np.int32)
    for bundle_idx, (length_idx, size) in enumerate(bundles):
        if reachable[round(budget)]:
            break
        weight = lengths[length_idx] * size
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], backpointers[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    selected_counts = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        length_idx, size = bundles[backpointers[total]]
        selected_counts[length_idx] += size
        total -= lengths[length_idx] * size
    return selected_counts


def _compute_quotas(rows: Iterable[tuple], seed: int) -> Iterator[tuple]:
    """Yield the number of full epochs and the sampling quota for each document length in one source.

    The rows fit in memory because a source of n tokens has fewer than sqrt(2n) distinct positive lengths.
    """
    rows = sorted(rows, key=lambda row: row[3])
    source, source_size, target, min_length, _ = rows[0]
    if min_length == 0:
        yield source, source_size, target, 0, 0, 0
    if source_size:
        lengths, counts = np.array([row[3:] for row in rows if row[3]]).T
        epochs, budget = divmod(round(target), source_size)
        for length, quota in zip(
            lengths.tolist(), fit_budget(lengths, counts, budget, seed).tolist()
        ):
            yield source, source_size, target, length, epochs, quota


def _with_targets(
    sources: DataFrame, weights: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the tokens per unit of weight until no more sources hit their cap."""
    valid_weights = weights.select("source", col("weight").cast("double")).filter(
        "weight > 0 AND NOT isnan(weight)"
    )
    max_weights = valid_weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = materialize(
        join_null_safe(sources, max_weights, ["source"], "left").fillna({"weight": 0}),
        "sources",
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget_fraction
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * tokens_per_weight))
        tokens_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped
