from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fleetloom.llm.line_dedup import LshBanding, dedupe_lines
from tests.llm.support import (
    assert_passed_through,
    documents,
    edited,
    prose,
    reference_jaccard_components,
    with_colliding_columns,
    make_docs,
)
from tests.support import to_multiset


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def brute_force(texts):
    lines = {
        (doc_id, pos): line.strip()
        for doc_id, text in enumerate(texts)
        for pos, line in enumerate(text.split("\n"))
    }
    roots = reference_jaccard_components(
        {line_id: shingles(line) for line_id, line in lines.items() if line}
    )
    for doc_id, text in enumerate(texts):
        doc_lines = text.split("\n")
        retained_lines = [
            line
            for pos, line in enumerate(doc_lines)
            if roots.get((doc_id, pos), (doc_id, pos)) == (doc_id, pos)
        ]
        yield doc_id, "\n".join(retained_lines), sum(
            bool(line.strip()) for line in doc_lines
        ), len(doc_lines) - len(retained_lines)


@pytest.mark.parametrize("block_bytes", [1 << 20, 30_000])
def test_dedupe_lines_matches_brute_force(spark, block_bytes):
    rng = Random(block_bytes)
    lines = [prose(rng, rng.randint(1, 30)) for _ in range(200)] + ["", "  ", "\r"] * 10
    for length, copies in [(3, 30), (20, 40), (50, 90), (400, 6)]:
        original, suffixes = prose(rng, length), rng.choices(["", " ", "\r"], k=copies)
        lines += [
            edited(rng, original, rng.randint(0, 3)) + suffix for suffix in suffixes
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    assert to_multiset(
        dedupe_lines(documents(spark, texts), block_bytes=block_bytes)
    ) == to_multiset(brute_force(texts))


def test_band_collision_rate_matches_theoretical_probability():
    rng, lsh = Random(0), LshBanding()
    lines = [prose(rng, 40) for _ in range(1500)]
    near_duplicates = [edited(rng, line, 2) for line in lines]
    similarity = np.array(
        [
            len(a & b) / len(a | b)
            for a, b in zip(map(shingles, lines), map(shingles, near_duplicates))
        ]
    )
    collisions = lsh.band_keys(pa.array(lines)) == lsh.band_keys(
        pa.array(near_duplicates)
    )
    assert collisions.mean() == pytest.approx((similarity**lsh.rows).mean(), abs=0.02)
    assert collisions.any(axis=1)[similarity >= 0.8].all()


@pytest.mark.parametrize(
    ("threshold", "rows", "bands"),
    [(0.8, 5, 24), (0.5, 5, 291), (0.5, 3, 69), (1, 5, 1)],
)
def test_band_count_is_derived_from_threshold(threshold, rows, bands):
    assert LshBanding(threshold=threshold, rows=rows).bands == bands


def test_lower_threshold_finds_all_similar_pairs(spark):
    rng = Random(2)
    pairs = [(line := prose(rng, 30), edited(rng, line, 5)) for _ in range(200)]
    is_similar = [
        2 * len(shingles(left) & shingles(right))
        >= len(shingles(left) | shingles(right))
        for left, right in pairs
    ]
    result_df = dedupe_lines(
        documents(spark, map("\n".join, pairs)), LshBanding(threshold=0.5)
    )
    assert [
        row.n_removed for row in sorted(result_df.collect())
    ] == is_similar and 50 < sum(is_similar) < 200


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = "".join(
        chr(0x4E00 + offset) for offset in Random(1).choices(range(2000), k=200_000)
    )
    rows = [
        (1, "hi\n\nhi\nho"),
        (1, "hi\n\nhi\nho"),
        (2, " ho "),
        (3, None),
        (4, ""),
        (None, "x"),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text}!\nnew"),
        (7, "abcdefghijk\nabcdefghijkl\nabcdefghij"),
    ]
    result_rows = sorted(
        dedupe_lines(
            with_colliding_columns(make_docs(spark, rows), "N_Lines")
        ).collect()
    )
    assert [
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in result_rows
    ] == [
        (1, "hi\n\nho", 3, 1),
        (2, "", 1, 1),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, long_text, 1, 0),
        (6, "new", 2, 1),
        (7, "abcdefghijk\nabcdefghij", 3, 1),
    ]
    assert_passed_through(result_rows)


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).collect() == []
