from random import Random

import pyarrow as pa
import pytest

from fleetloom.llm.near_dedup import (
    BottomKSketcher,
    drop_near_duplicates,
    near_duplicate_classes,
)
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


def brute_force(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in tokenized
    ]
    roots = reference_jaccard_components(dict(enumerate(shingle_sets)))
    return to_multiset(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


@pytest.mark.parametrize(("width", "block_bytes"), [(5, 1 << 20), (4, 40_000)])
def test_near_duplicate_classes_match_brute_force(spark, width, block_bytes):
    rng = Random(width)
    texts = []
    for length, copies in [(12, 4), (40, 10), (150, 70), (600, 12), (3000, 5)]:
        original = prose(rng, length)
        texts += [
            edited(rng, original, rng.randint(0, length // 30 + 1))
            for _ in range(copies)
        ]
    boilerplate = prose(rng, 100)
    texts += [f"{boilerplate} {prose(rng, rng.randint(5, 120))}" for _ in range(60)]
    rng.shuffle(texts)
    result_df = near_duplicate_classes(
        documents(spark, texts), BottomKSketcher(width), block_bytes
    )
    assert to_multiset(result_df) == brute_force(texts, width)


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    long_text = prose(Random(0), 200_000)
    texts = [
        *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g"),
        *("One  two", "one\ttwo\n", "two one", "É", "é"),
        *(None, None, "", " \n"),
        *(long_text, f"{long_text} end", long_text[: len(long_text) // 2]),
    ]
    result_rows = sorted(near_duplicate_classes(documents(spark, texts)).collect())
    assert [row.component_id for row in result_rows] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        12,
        14,
    ]
    assert to_multiset(result_rows) == brute_force(texts, 5)


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    sketcher = BottomKSketcher(shingle_words=1)

    def is_candidate_pair(trial, num_shared_words):
        texts = [
            " ".join(f"{trial}-{word}" for word in range(start, start + 900))
            for start in (0, 900 - num_shared_words)
        ]
        (batch,) = sketcher.sketch([pa.record_batch({"doc_id": [0, 1], "text": texts})])
        return sketcher.plausible(batch["sketch"].to_pylist())[0, 1]

    assert all(is_candidate_pair(trial, 800) for trial in range(300))
    assert not any(is_candidate_pair(trial, 500) for trial in range(300))


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs_df = make_docs(
        spark,
        [
            (-3, "same"),
            (1, "same"),
            (2, "own"),
            (2, "own"),
            (None, "lost"),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_rows = drop_near_duplicates(with_colliding_columns(docs_df)).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [-3, 2, 4, 5]
    assert_passed_through(deduplicated_rows)


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
