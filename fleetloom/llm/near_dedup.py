"""Near-duplicate document detection using bottom-k MinHash (Broder 1997; Cohen and Kaplan 2007).

1. Hash each document's word shingles with a single hash function and keep the k smallest values as its sketch.
   Documents with identical shingle sets are collapsed into one representative.
2. Build an inverted index of the sketch values to find overlapping sketches.
3. Estimate each overlapping pair's similarity from the sketch of its union, and prune pairs well below the threshold.
4. Verify the remaining pairs on their full shingle sets and compute the connected components of the matches.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from fleetloom.llm import hashing
from fleetloom.llm.corpus import deduplicate_by_key, sanitize_text
from fleetloom.llm.linking import (
    BLOCK_BYTES,
    MEMBER_BYTES,
    Similarity,
    find_components_in_groups,
    overlaps,
)
from fleetloom.llm.packets import find_key_collisions
from fleetloom.llm.tasks import limit_arrow_batch_size, map_groups
from fleetloom.llm.union_find import find_component_roots, with_root
from fleetloom.operators.joins import join_null_safe
from fleetloom.operators.skew import join_salted
from fleetloom.storage.workspace import Materializer, intermediates, materialize

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, needed long, digest binary, sketch binary"
)


@dataclass(frozen=True)
class BottomKSketcher:
    """Similarity threshold and bottom-k sketch parameters for document deduplication.

    ``miss_chance`` bounds the false negative rate for a pair exactly at the ``threshold``. The rate falls quickly at
    higher similarities, and sets that fit entirely in a sketch are never missed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    size: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.size < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and size must be positive, and threshold above 0 and at most 1"
            )

    def least_estimate(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return a lower bound on a matching pair's estimated similarity per set size, using Serfling's inequality."""
        unsampled_fraction = np.maximum(
            1 - (self.size - 1) * self.threshold / np.maximum(set_sizes, 1), 0
        )
        return (
            self.threshold
            - np.sqrt(
                unsampled_fraction * math.log(1 / self.miss_chance) / (2 * self.size)
            )
            - 1e-9
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hashes of each text's distinct shingles in ascending order."""
        word_hashes, word_counts = hashing.words(pc.ascii_lower(texts))
        return hashing.window_hash_sets(word_hashes[0], word_counts, self.shingle_words)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``SKETCH_SCHEMA`` batches. A sketch is the set size followed by the bottom-k hashes in ascending order.

        ``needed`` is the minimum number of those hashes that a matching document's sketch must share.
        """
        for batch in batches:
            sets = self.shingles(batch["text"])
            sizes = np.array([len(values) for values in sets])
            min_overlap = np.ceil(
                self.least_estimate(sizes) * np.minimum(sizes, self.size)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "needed": np.maximum(min_overlap, 1).astype(np.int64),
                    "digest": [
                        xxhash.xxh3_128_digest(values.tobytes()) for values in sets
                    ],
                    "sketch": [
                        size.tobytes() + values[: self.size].tobytes()
                        for size, values in zip(sizes, sets)
                    ],
                }
            )

    def plausible(self, sketches: Sequence[bytes]) -> np.ndarray:
        """Return a boolean mask of the pairs whose estimated similarity is high enough for a possible match.

        Up to the smaller of their maximum values, two sketches contain every hash in the union of their sets. Those
        hashes are a random sample of the union, and the fraction found in both sketches is the estimate.
        """
        decoded = [np.frombuffer(sketch, np.int64) for sketch in sketches]
        sizes = np.array([values[0] for values in decoded])
        bottom_k = [values[1:] for values in decoded]
        cutoffs = np.where(
            sizes > self.size,
            [values[-1] for values in bottom_k],
            np.iinfo(np.int64).max,
        )
        n_sampled = np.array(
            [values.searchsorted(cutoffs, "right") for values in bottom_k]
        )
        n_shared = overlaps(bottom_k)
        bounds = self.least_estimate(sizes)
        size_mask = (
            np.minimum(sizes[:, None], sizes) / np.maximum(sizes[:, None], sizes)
            >= self.threshold
        )
        return size_mask & (
            n_shared
            >= np.maximum(bounds[:, None], bounds)
            * (n_sampled + n_sampled.T - n_shared)
        )

    def regroup(self, group: Iterable[tuple[int, bytes]]) -> Iterable[tuple[int, int]]:
        """Split a group into components of candidate pairs. Return (id, component's minimum id) for paired members."""
        ids, sketches = zip(*group)
        left, right = np.nonzero(self.plausible(sketches))
        ids, is_upper = np.array(ids), left < right
        return zip(
            *(
                column.tolist()
                for column in find_component_roots(
                    ids[left[is_upper]], ids[right[is_upper]]
                )
            )
        )


def near_duplicate_classes(
    docs: DataFrame,
    sketcher: BottomKSketcher = BottomKSketcher(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each document is represented by the distinct shingles of its whitespace-separated words, with A-Z lowercased; a text
    shorter than the shingle width is a single shingle. Two documents match if the Jaccard similarity of their shingle
    sets reaches the threshold. ``component_id`` is the component's minimum ``doc_id``, and only that document is kept.

    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored.
    Empty input produces empty output.
    """
    return _compute_classes(
        deduplicate_by_key(docs.select("doc_id", "text")), sketcher, block_bytes
    )


def drop_near_duplicates(
    docs: DataFrame, sketcher: BottomKSketcher = BottomKSketcher()
) -> DataFrame:
    """Return the documents that :func:`near_duplicate_classes` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_key(docs)
    duplicates = (
        _compute_classes(docs, sketcher, BLOCK_BYTES)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def numbered_words(texts: Sequence[str]) -> list[np.ndarray]:
    """Tokenize the texts into arrays of word ids, using one vocabulary for the whole batch."""
    get_word_id = defaultdict(count().__next__).__getitem__
    return [
        np.fromiter(map(get_word_id, text.encode().lower().split()), np.uint32)
        for text in texts
    ]


def _compute_classes(
    docs: DataFrame, sketcher: BottomKSketcher, block_bytes: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    with intermediates() as store:
        sketches = store(texts.mapInArrow(sketcher.sketch, SKETCH_SCHEMA), "sketches")
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        shared_columns = (first(name).alias(name) for name in ("needed", "sketch"))
        unique_sets = store(
            by_digest.agg(F.min("doc_id").alias("id"), *shared_columns), "sets"
        )

        groups = store(_find_candidate_groups(unique_sets, sketcher, store), "overlaps")
        members = store(
            _filter_groups_by_sketch(
                groups, unique_sets, sketcher, block_bytes // MEMBER_BYTES
            ),
            "candidates",
        )
        candidates = unique_sets.select("id", "sketch").join(members, "id", "left_semi")
        items = candidates.join(
            texts.withColumnRenamed("doc_id", "id"), "id"
        ).withColumn("bytes", octet_length("text"))
        similarity = Similarity(
            numbered_words,
            sketcher.shingle_words,
            sketcher.threshold,
            sketcher.shingles,
            sketcher.plausible,
        )
        roots = find_components_in_groups(
            members, store(items, "texts"), similarity, block_bytes
        )

        digest_roots = with_root(unique_sets.select("id", "digest"), roots).drop("id")
        labelled = join_salted(
            sketches.select("doc_id", "n_shingles", "digest"),
            digest_roots,
            ["digest"],
            "left",
        )
        result = labelled.select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )
        return materialize(result, "classes").withColumn(
            "kept", col("doc_id") == col("component_id")
        )


def _find_candidate_groups(
    unique_sets: DataFrame, sketcher: BottomKSketcher, store: Materializer
) -> DataFrame:
    """Return (``group``, ``id``) rows such that any two sketches with enough overlap share a group.

    Uses prefix filtering: a sketch that must share ``needed`` values can skip its ``needed - 1`` longest posting lists,
    because each match still appears in the shortest list they have in common. Boilerplate therefore generates no
    candidates unless it makes up most of the text. Posting lists with the same minimum id are merged into one group,
    since near-duplicates share dozens of lists.
    """
    postings = find_key_collisions(
        unique_sets.select("id", "sketch"),
        _build_postings,
        ["value"],
        ["id"],
        expected=unique_sets.count() * sketcher.size,
    )
    postings = store(postings.distinct(), "postings")
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("id").alias("group")
    )
    sorted_groups = sort_array(collect_list(struct("length", "value", "group")))[
        "group"
    ]
    groups_by_id = (
        join_null_safe(postings, list_stats, ["value"])
        .groupBy("id")
        .agg(sorted_groups.alias("groups"))
    )
    prefix = F.slice(
        "groups", 1, greatest(F.size("groups") - col("needed") + 1, lit(0)).cast("int")
    )
    group = explode(array_distinct(prefix)).alias("group")
    return groups_by_id.join(unique_sets.select("id", "needed"), "id").select(
        group, "id"
    )


def _build_postings(batch: pa.RecordBatch) -> np.ndarray:
    bottom_k = [
        np.frombuffer(sketch, np.uint64)[1:] for sketch in batch["sketch"].to_pylist()
    ]
    ids = np.repeat(batch["id"].to_numpy(), [len(values) for values in bottom_k])
    return np.column_stack(
        [hashing.mix64(np.concatenate(bottom_k)).view(np.int64), ids]
    )


def _filter_groups_by_sketch(
    groups: DataFrame,
    unique_sets: DataFrame,
    sketcher: BottomKSketcher,
    max_members: int,
) -> DataFrame:
    """Prune groups by sketch before fetching any text. Groups over ``max_members`` are filtered later, per tile."""
    group_sizes = (
        groups.groupBy("group").agg(F.count("*").alias("members")).filter("members > 1")
    )
    sized_groups = join_null_safe(groups, group_sizes, ["group"])
    is_small = col("members") <= max_members
    sketches = (
        sized_groups.filter(is_small)
        .join(unique_sets, "id")
        .select("group", "id", "sketch")
    )
    pruned = map_groups(sketches, ["group"], sketcher.regroup, "id long, group long")
    return pruned.unionByName(
        sized_groups.filter(~is_small).select("id", "group")
    ).distinct()
