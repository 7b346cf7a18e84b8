"""Corpus-wide removal of duplicate and near-duplicate lines using MinHash LSH (Broder 1997; Indyk and
Motwani 1998).

Candidate generation shuffles only line hashes. A line's text is fetched for exact verification only if it shares an
LSH bucket with another line. A distributed union-find then groups the verified pairs into connected components.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetloom.functions.evaluation import evaluate_once
from fleetloom.llm import hashing
from fleetloom.llm.corpus import let, deduplicate_by_key, with_joined_results
from fleetloom.llm.linking import BLOCK_BYTES, Similarity, find_components_in_groups
from fleetloom.llm.packets import find_key_collisions
from fleetloom.llm.tasks import slice_batch
from fleetloom.llm.union_find import with_root
from fleetloom.operators.joins import join_null_safe
from fleetloom.storage.workspace import Materializer, intermediates, materialize

# Bytes of text per chunk when computing signatures, small enough for the hashes to stay in the CPU cache.
CACHED_BYTES = 96 << 10
TRIM_CHARACTERS = " \t\v\f\r"


@dataclass(frozen=True)
class LshBanding:
    """Similarity threshold and LSH banding parameters for line deduplication.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** rows) ** bands``. The default of 24 bands misses
    1 in 14,000 pairs at the threshold and 1 in 2 billion at 0.9. A lower threshold requires more bands. Reducing
    ``rows`` lowers the band count but produces more candidates to verify.
    """

    shingle_characters: int = 8
    threshold: float = 0.8
    rows: int = 5
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if min(self.shingle_characters, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_characters and rows must be positive, and threshold above 0 and at most 1"
            )
        if not 0 < self.miss_chance < 1:
            raise ValueError("miss_chance must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate at the threshold within ``miss_chance``."""
        band_miss_prob = 1 - self.threshold**self.rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def shingles(self, lines: pa.Array) -> list[np.ndarray]:
        """Return the 64-bit hashes of each line's distinct shingles."""
        code_points, lengths = hashing.to_code_points(lines)
        return hashing.window_hash_sets(
            hashing.mix64(code_points.astype(np.uint64)),
            lengths,
            self.shingle_characters,
        )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one hash per band of each line's MinHash signature. Lines must be non-empty."""
        hashes, offsets = hashing.character_shingles(lines, self.shingle_characters)
        signature_size = self.bands * self.rows
        seeds = hashing.mix64(
            np.arange(1, signature_size + 1, dtype=np.uint64) * hashing.GOLDEN_GAMMA
        )
        # Multiplying by an odd number permutes the hashes. The maximum under a permutation is the minimum under its
        # reverse, so each permutation yields two signature values (Ji et al. 2013).
        min_max = np.empty(((signature_size + 1) // 2, 2, len(lines)), np.uint32)
        for multiplier, (min_hashes, max_hashes) in zip(
            seeds.astype(np.uint32) | np.uint32(1), min_max
        ):
            hashes *= multiplier
            np.minimum.reduceat(hashes, offsets, out=min_hashes)
            np.maximum.reduceat(hashes, offsets, out=max_hashes)
        signature = min_max.reshape(-1, len(lines))[:signature_size]
        keys = seeds[: self.bands, None]
        for values in signature.reshape(self.rows, self.bands, -1):
            keys = hashing.mix64(keys * hashing.GOLDEN_GAMMA + values)
        return keys.T

    def postings(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return (band key, fingerprint) pairs. Duplicate lines are adjacent in the batch and are counted once."""
        batch = batch.filter(hashing.run_start_mask(batch["fingerprint"].to_numpy()))
        keys = np.concatenate(
            [
                self.band_keys(chunk["line"])
                for chunk in slice_batch(batch, "line", CACHED_BYTES)
            ]
        )
        return np.column_stack(
            [
                keys.ravel().view(np.int64),
                np.repeat(batch["fingerprint"].to_numpy(), self.bands),
            ]
        )


def dedupe_lines(
    docs: DataFrame, lsh: LshBanding = LshBanding(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text`` and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. Two lines match if the Jaccard
    similarity of their character shingles reaches the threshold; a line shorter than the shingle width is a single
    shingle. Only the first line of each connected component is kept, ordered by ``doc_id`` and then position, so
    duplicates within a document are removed too. Blank lines are always kept and are not counted.

    Null and empty texts are unchanged and have zero lines. Texts and lines are never truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns pass through
    unless their name collides with an output column. Empty input produces empty output.
    """
    docs = deduplicate_by_key(docs)
    lines = _lines(docs)
    with intermediates() as store:
        # Identify exact duplicates by two differently seeded hashes, 128 bits in total.
        by_hash = lines.groupBy("fingerprint", xxhash64(lit(1), "line").alias("second"))
        first_seen = by_hash.agg(F.min(struct("doc_id", "position")).alias("first"))
        unique_lines = store(
            first_seen.select(
                monotonically_increasing_id().alias("id"), "fingerprint", "first"
            ),
            "lines",
        )

        groups = _find_lsh_groups(lines, lsh, unique_lines.count(), store)
        members = store(
            groups.join(unique_lines, "fingerprint").select("group", "id", "first.*"),
            "candidates",
        )
        items = store(_fetch_candidate_lines(members, docs), "texts")
        similarity = Similarity(
            _code_points, lsh.shingle_characters, lsh.threshold, lsh.shingles
        )
        roots = find_components_in_groups(
            members.select("group", "id"), items, similarity, block_bytes
        )

        canonical = (
            with_root(unique_lines, roots)
            .groupBy("root")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        kept_lines = materialize(
            canonical.groupBy("doc_id").agg(collect_list("position").alias("kept")),
            "kept_lines",
        )
    return with_joined_results(
        docs,
        kept_lines,
        evaluate_once(let(_split_lines(), _rebuild_text)),
        "text",
        "n_lines",
        "n_removed",
    )


def _code_points(lines: Sequence[str]) -> list[np.ndarray]:
    return [np.frombuffer(line.encode("utf-32-le"), "<u4") for line in lines]


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _trim_line(line: Column) -> Column:
    # btrim with a custom character set scans the whole line, so only apply it to the few lines that need it.
    needs_trim = reduce(
        or_, map(line.endswith, TRIM_CHARACTERS), F.ascii(line) <= ord(" ")
    )
    return when(needs_trim, btrim(line, lit(TRIM_CHARACTERS))).otherwise(line)


def _lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select(
        "doc_id", posexplode(_split_lines()).alias("position", "raw")
    )
    trimmed = exploded.select(
        "doc_id", "position", evaluate_once(_trim_line(col("raw"))).alias("line")
    )
    return trimmed.filter("line <> ''").withColumn("fingerprint", xxhash64("line"))


def _find_lsh_groups(
    lines: DataFrame, lsh: LshBanding, n_unique_lines: int, store: Materializer
) -> DataFrame:
    """Return candidate groups as (``group``, ``fingerprint``) rows.

    Buckets with the same minimum fingerprint are merged into one group, since near-duplicates share many bands.
    """
    rows = lines.select("fingerprint", "line")
    expected_postings = n_unique_lines * lsh.bands
    collisions = store(
        find_key_collisions(
            rows, lsh.postings, ["band"], ["fingerprint"], expected_postings
        ),
        "bands",
    )
    buckets = collisions.groupBy("band").agg(F.min("fingerprint").alias("group"))
    return (
        join_null_safe(collisions, buckets, ["band"])
        .select("group", "fingerprint")
        .distinct()
    )


def _fetch_candidate_lines(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch each candidate line's text from the document in which it first occurs."""

    def extract_lines(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda x: struct(
                x.id.alias("id"), _trim_line(lines[x.position]).alias("text")
            ),
        )

    positions = members.groupBy("doc_id").agg(
        collect_set(struct("id", "position")).alias("wanted")
    )
    items = (
        docs.select("doc_id", "text")
        .join(positions, "doc_id")
        .select(inline(let(_split_lines(), extract_lines)))
    )
    return items.withColumns(
        {"bytes": octet_length("text"), "sketch": lit(None).cast("binary")}
    )


def _rebuild_text(lines: Column) -> Column:
    kept_positions = coalesce("kept", array())

    def build_result(blank_positions: Column) -> Column:
        text = array_join(
            transform(
                sort_array(concat(kept_positions, blank_positions)), lambda i: lines[i]
            ),
            "\n",
        )
        n_lines = (size(lines) - size(blank_positions)).cast("long")
        return struct(
            when(col("text").isNotNull(), text).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(kept_positions)).alias("n_removed"),
        )

    positions_if_blank = transform(
        lines, lambda line, position: when(_trim_line(line) == "", position)
    )
    return let(array_compact(positions_if_blank), build_result)
