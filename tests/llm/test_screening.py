"""Test candidate pruning on large groups of texts that share a template. All texts are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import lit, octet_length

from fleetloom.llm import linking
from fleetloom.llm.line_dedup import LshBanding
from fleetloom.llm.near_dedup import BottomKSketcher, numbered_words
from fleetloom.llm.screening import estimate_exclusive_fractions
from tests.llm.support import reference_jaccard_components
from tests.support import table

TEMPLATE_WORDS = [f"form{i}" for i in range(40)]
WORD_SIMILARITY = linking.Similarity(
    numbered_words, 1, 0.8, BottomKSketcher(shingle_words=1).shingles
)


def make_templated_text(prefix, num_extra_words):
    return " ".join(
        [*TEMPLATE_WORDS, *(f"{prefix}.{i}" for i in range(num_extra_words))]
    )


def items(spark, rows):
    texts_df = table(spark, "id long, root long, text string", rows)
    return texts_df.withColumns(
        {"bytes": octet_length("text"), "sketch": lit(None).cast("binary")}
    )


def link_as_single_group(spark, texts):
    items_df = items(
        spark, [(item_id, item_id, text) for item_id, text in enumerate(texts)]
    ).drop("root")
    roots = dict(
        linking.find_components_in_groups(
            items_df.selectExpr("0L AS group", "id"), items_df, WORD_SIMILARITY, 10_000
        ).collect()
    )
    return {item_id: roots.get(item_id, item_id) for item_id in range(len(texts))}


@pytest.mark.parametrize("partitions", [1, 5])
def test_shingle_is_exclusive_when_it_occurs_in_only_one_component(spark, partitions):
    rows = [
        (1, 1, "abcde"),
        (2, 1, "abcdx"),
        (-3, -3, "ab😀de"),
        (4, 4, "q"),
        *((n, n, "ab") for n in range(5, 9)),
    ]
    fractions_df = estimate_exclusive_fractions(
        items(spark, rows).repartition(partitions),
        LshBanding(shingle_characters=2).shingles,
    )
    assert dict(fractions_df.collect()) == {
        1: 0.5,
        2: 0.75,
        -3: 0.5,
        4: 1,
        5: 0,
        6: 0,
        7: 0,
        8: 0,
    }


def test_pruning_retains_similar_pairs_at_both_bounds(spark):
    # Two texts with 5 unique words each are exactly at the threshold, as is a text with 10 paired with the bare template.
    rng = Random(0)
    for sizes in (
        [5, 5, *rng.choices([6, 10, 11, 30], k=100)],
        [0, *rng.choices([6, 10, 11, 30], k=100)],
    ):
        texts = [
            make_templated_text(item_id, size) for item_id, size in enumerate(sizes)
        ]
        texts += [make_templated_text("twin", 30), make_templated_text("twin", 31)]
        expected = reference_jaccard_components(
            {item_id: set(text.split()) for item_id, text in enumerate(texts)}
        )
        assert link_as_single_group(spark, texts) == expected


def test_templated_texts_skip_pairwise_comparison(spark, monkeypatch):
    tile_counts = []
    original_remaining_tiles = linking._remaining_tiles

    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(linking, "_remaining_tiles", spy_remaining_tiles)
    roots = link_as_single_group(
        spark,
        [make_templated_text(item_id, 6 + item_id % 10) for item_id in range(400)],
    )
    assert len(set(roots.values())) == 400 and tile_counts == [0]
