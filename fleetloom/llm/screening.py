"""Prune candidate pairs using each text's exclusive shingles, without any pairwise comparison.

A shingle is exclusive if no text in another component contains it, so it is in the union but not the intersection of
any pair that is still to be linked. With a Jaccard threshold ``t``, a text whose exclusive fraction exceeds ``1 - t``
therefore has no such match, and two texts whose fractions both exceed ``(1 - t) / (1 + t)`` cannot match each other.
These are the bounds behind prefix filtering (Xiao et al. 2008). They prune large groups of templated texts at linear
cost.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.hashing import run_start_mask
from fleetloom.llm.packets import (
    shuffle_packets,
    pack,
    shard_count,
    assign_shards,
    unpack,
)
from fleetloom.llm.tasks import slice_batch

# More frequent shingles in a slice are treated as shared. This avoids shuffling their postings and only loosens a bound.
MAX_RARE_SHINGLE_FREQUENCY = 4
SLICE_BYTES = 1 << 20
# A posting is a (shingle, component root, text id) triple. There is at most one per byte of text.
POSTING_BYTES = 24
HOLDINGS, SHARED, SIZES = range(3)


def estimate_exclusive_fractions(
    texts: DataFrame, shingle_fn: Callable[[pa.Array], list[np.ndarray]]
) -> DataFrame:
    """Return, per ``id``, a lower bound on the fraction of its shingles that are exclusive, as ``private``.

    ``texts`` has one row per ``id`` with its component's ``root``, its ``text`` and ``bytes``, and should be
    materialized. ``shingle_fn`` returns each text's distinct shingles as 64-bit hashes, at least one per text.
    """
    num_shards = shard_count(
        texts, (texts.agg(F.sum("bytes")).first()[0] or 0) * POSTING_BYTES
    )

    def map_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batch(batch, "text", SLICE_BYTES):
            shingle_sets, ids = shingle_fn(chunk["text"]), chunk["id"].to_numpy()
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            yield pack(ids % num_shards, np.column_stack([ids, sizes]), SIZES)

            roots_and_ids = np.repeat(
                np.column_stack([chunk["root"].to_numpy(), ids]), sizes, axis=0
            )
            postings, starts, doc_freqs = _group_by_shingle(
                np.column_stack([np.concatenate(shingle_sets), roots_and_ids])
            )
            frequent = postings[starts[doc_freqs > MAX_RARE_SHINGLE_FREQUENCY], 0]
            is_rare = np.repeat(doc_freqs <= MAX_RARE_SHINGLE_FREQUENCY, doc_freqs)
            yield pack(assign_shards(frequent, num_shards), frequent, SHARED)
            yield pack(
                assign_shards(postings[is_rare, 0], num_shards),
                postings[is_rare],
                HOLDINGS,
            )

    counts = shuffle_packets(
        texts.select("id", "root", "text"),
        map_batch,
        _count_shard_shingles,
        "id long, private long, size long",
    )
    return counts.groupBy("id").agg((F.sum("private") / F.sum("size")).alias("private"))


def _group_by_shingle(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the postings sorted by shingle, with each shingle's start offset and posting count."""
    postings = postings.take(np.argsort(postings[:, 0]), axis=0)
    starts = np.flatnonzero(run_start_mask(postings[:, 0]))
    return postings, starts, np.diff(starts, append=len(postings))


def _count_shard_shingles(packets: pa.Table) -> pa.Table:
    """Return one shard's partial counts of exclusive and total shingles per text."""
    postings, starts, doc_freqs = _group_by_shingle(
        unpack(packets, np.int64, HOLDINGS).reshape(-1, 3)
    )
    shingles, roots, ids = postings.T
    is_exclusive = np.minimum.reduceat(roots, starts) == np.maximum.reduceat(
        roots, starts
    )
    is_exclusive &= ~np.isin(shingles[starts], unpack(packets, np.int64, SHARED))
    exclusive_ids, exclusive_counts = np.unique_counts(
        ids[np.repeat(is_exclusive, doc_freqs)]
    )
    size_ids, sizes = unpack(packets, np.int64, SIZES).reshape(-1, 2).T
    return pa.table(
        {
            "id": np.append(exclusive_ids, size_ids),
            "private": np.append(exclusive_counts, np.zeros_like(sizes)),
            "size": np.append(np.zeros_like(exclusive_counts), sizes),
        }
    )
