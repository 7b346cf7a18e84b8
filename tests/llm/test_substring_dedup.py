from collections import Counter
from random import Random

import pytest

from fleetloom.llm.substring_dedup import remove_repeats
from tests.llm.support import (
    assert_passed_through,
    documents,
    prose,
    with_colliding_columns,
    make_docs,
    words,
)


def brute_force(texts, window):
    tokenized = [text.split() for text in texts]
    ngrams_by_doc = [
        [tuple(w[start : start + window]) for start in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc_words, ngrams in zip(tokenized, ngrams_by_doc):
        removed_positions = {
            pos
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(start, start + window)
        }
        yield [
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        ], len(doc_words), len(removed_positions)


@pytest.mark.parametrize("window", [1, 6, 35, 50])
def test_remove_repeats_matches_brute_force(spark, window):
    """Place excerpts of one passage at every block alignment, with lengths starting just below the window size."""
    rng = Random(window)
    passage, texts = words(rng, 40 * window), []
    for offset in range(80):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + window + rng.choice([-1, 0, 1, window])]
        shared_words = words(rng, window - offset % 2)
        texts += [
            " ".join(words(rng, offset) + excerpt + shared_words),
            " ".join(shared_words + words(rng, offset % 7)),
        ]
    texts += [" ".join(["la"] * (window + 1)), " ".join(["lu"] * window)]
    result_rows = sorted(remove_repeats(documents(spark, texts), window).collect())
    assert [
        (row.text.split(), row.n_words, row.n_removed) for row in result_rows
    ] == list(brute_force(texts, window))


def test_handles_edge_case_rows_and_colliding_columns(spark):
    long_text = " ".join(
        f"{word}{pos}" for pos, word in enumerate(words(Random(0), 300_000))
    )
    rows = [
        (1, " keep\ta b\nc d  this\n"),
        (2, "a b c d"),
        (3, "A b c"),
        (4, None),
        (5, ""),
        (None, "x y z"),
    ]
    rows += [(6, "x y z"), (6, "x y z"), (7, f"{long_text} b c d")]
    result_rows = sorted(
        remove_repeats(
            with_colliding_columns(make_docs(spark, rows), "n_words"), 3
        ).collect()
    )
    assert [
        (row.text, row.n_words, row.n_removed, row.repeats) for row in result_rows
    ] == [
        (" keep\tthis\n", 6, 4, [(1, 4)]),
        ("", 4, 4, [(0, 4)]),
        ("A b c", 3, 0, []),
        (None, 0, 0, []),
        ("", 0, 0, []),
        ("x y z", 3, 0, []),
        (f"{long_text} ", 300_003, 3, [(300_000, 3)]),
    ]
    assert_passed_through(result_rows)


def test_frequent_passage_is_removed_from_all_documents(spark):
    passage = prose(Random(0), 60)
    cleaned_df = remove_repeats(
        documents(
            spark, (f"start{doc_id} {passage} end{doc_id}" for doc_id in range(3000))
        )
    )
    assert cleaned_df.filter(
        "text <> concat('start', doc_id, ' end', doc_id)"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
