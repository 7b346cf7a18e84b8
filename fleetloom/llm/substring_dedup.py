"""Substring deduplication: remove long repeated passages using fixed-size blocks as anchors.

When a text is split into blocks of half a window, every window contains a complete block. Only these blocks are
indexed with their positions, and every rolling window of block length probes the index with just a 4-byte hash. A block
that matches at another position is extended left and right into every possible full window. Extensions are matched by
128-bit fingerprint rather than pairwise, so the cost is linear, not quadratic, in the number of occurrences of a
passage. The confirmed extensions are then merged into maximal repeats.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
)

from fleetloom.llm import hashing
from fleetloom.llm.corpus import (
    WHITESPACE,
    WORD,
    deduplicate_by_key,
    sanitize_text,
    with_joined_results,
)
from fleetloom.llm.packets import (
    shuffle_packets,
    pack,
    shard_count,
    assign_shards,
    find_key_collisions,
    unpack,
)
from fleetloom.llm.tasks import map_values
from fleetloom.storage.workspace import intermediates, materialize

RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<first_word: long, words: long>>"
WORD_AND_WHITESPACE = re.compile(f"{WORD}[{WHITESPACE}]*")

# Packet types: rolling window hashes, indexed blocks, and blocks already matched within their own batch.
PROBES, BLOCKS, HITS = range(3)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first and any
    repeats within a single document. Each word is removed with its trailing whitespace. Adds ``n_words``, ``n_removed``
    and ``repeats``, the maximal removed spans.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest text. Other columns pass through unless
    they share a name with a result column. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be positive")
    docs = deduplicate_by_key(docs)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    # Probes and blocks together take about as many bytes as the text.
    anchors = _Anchors(
        window, shard_count(docs, docs.agg(F.sum(octet_length("text"))).first()[0] or 0)
    )
    with intermediates() as store:
        hits = store(
            _collect_starts_per_document(
                shuffle_packets(
                    texts, anchors.send, _find_matched_blocks, "doc_id long, start long"
                )
            ),
            "hits",
        )
        candidate_docs = store(texts.join(hits, "doc_id"), "anchored")
        estimated_rows = (
            hits.agg(F.sum(size("starts"))).first()[0] or 0
        ) * anchors.block
        confirmed = find_key_collisions(
            candidate_docs,
            anchors.extensions,
            ["upper", "lower"],
            ["doc_id", "start"],
            estimated_rows,
        )
        repeated_windows = materialize(
            _collect_starts_per_document(confirmed), "repeated_windows"
        )
    results = map_values(
        lambda: anchors.cut, RESULT_SCHEMA, make_valid_utf8("text"), col("starts")
    )
    return with_joined_results(
        docs, repeated_windows, results, "text", "n_words", "n_removed", "repeats"
    )


@dataclass(frozen=True)
class _Anchors:
    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def send(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield a batch's blocks and distinct probes. A hash's high bits select the shard; its low 32 bits are sent."""
        words, counts = hashing.words(batch["text"])
        hashes, counts = hashing.windows(words[0], counts, self.block)
        hashes = hashes.view(np.int64)
        probes = np.sort(hashes)
        is_first = hashing.run_start_mask(probes)
        yield pack(
            assign_shards(probes[is_first], self.shards),
            probes[is_first].astype(np.uint32),
            PROBES,
        )

        blocks_per_doc = -(-counts // self.block)
        starts = (
            hashing.concat_ranges(np.zeros_like(blocks_per_doc), blocks_per_doc)
            * self.block
        )
        keys = hashes[np.repeat(hashing.start_offsets(counts), blocks_per_doc) + starts]
        blocks = np.column_stack(
            [
                keys.astype(np.uint32),
                np.repeat(batch["doc_id"].to_numpy(), blocks_per_doc),
                starts,
            ]
        )
        # Hot blocks already match within their own batch, so shard them by doc_id instead of by hash to avoid skew.
        is_hit = _isin_sorted(keys, probes[~is_first])
        yield pack(blocks[is_hit, 1] % self.shards, blocks[is_hit], HITS)
        yield pack(assign_shards(keys[~is_hit], self.shards), blocks[~is_hit], BLOCKS)

    def extensions(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the fingerprint, ``doc_id`` and start of each window whose first complete block was matched."""
        fingerprints, counts = hashing.windows(
            *hashing.words(batch["text"]), self.window
        )
        doc_indices = pc.list_parent_indices(batch["starts"]).to_numpy()
        anchors = batch["starts"].flatten().to_numpy().astype(np.int64)
        min_starts = np.maximum(anchors - self.block + 1, 0)
        n_extensions = np.maximum(
            np.minimum(anchors + 1, counts[doc_indices]) - min_starts, 0
        )
        doc_indices = np.repeat(doc_indices, n_extensions)
        starts = hashing.concat_ranges(min_starts, n_extensions)
        upper, lower = fingerprints.view(np.int64).take(
            hashing.start_offsets(counts)[doc_indices] + starts, axis=1
        )
        return np.column_stack(
            [upper, lower, batch["doc_id"].to_numpy()[doc_indices], starts]
        )

    def cut(self, text: str | None, starts: list[int] | None) -> tuple:
        """Remove the repeated windows at the sorted word offsets ``starts`` and return a ``RESULT_SCHEMA`` row."""
        if not starts:
            return text, len((text or "").encode().split()), 0, []
        starts = np.array(starts)
        is_gap = np.diff(starts) > self.window
        span_starts = starts[np.append(True, is_gap)].tolist()
        span_ends = (starts[np.append(is_gap, True)] + self.window).tolist()
        words = WORD_AND_WHITESPACE.findall(text)
        retained = (
            "".join(words[start:end])
            for start, end in zip([0, *span_ends], [*span_starts, len(words)])
        )
        repeats = [(start, end - start) for start, end in zip(span_starts, span_ends)]
        return (
            text[: text.index(words[0])] + "".join(retained),
            len(words),
            sum(span_ends) - sum(span_starts),
            repeats,
        )


def _find_matched_blocks(packets: pa.Table) -> pa.Table:
    """Return a shard's matched blocks. Every block is probed by its own batch, so a match requires a second probe."""
    probes = np.sort(unpack(packets, np.uint32, PROBES))
    blocks, local_hits = (
        unpack(packets, np.int64, kind).reshape(-1, 3) for kind in (BLOCKS, HITS)
    )
    hits = np.concatenate(
        [
            blocks[_isin_sorted(blocks[:, 0], probes[~hashing.run_start_mask(probes)])],
            local_hits,
        ]
    )
    return pa.table({"doc_id": hits[:, 1], "start": hits[:, 2]})


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    return sorted_array.searchsorted(values, "right") > sorted_array.searchsorted(
        values, "left"
    )


def _collect_starts_per_document(positions: DataFrame) -> DataFrame:
    starts = sort_array(array_distinct(collect_list(col("start").cast("int"))))
    return positions.groupBy("doc_id").agg(starts.alias("starts"))
