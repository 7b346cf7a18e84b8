"""Tests for the packed shuffle, union-find, and tiled verification of candidate groups."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id, upper

from fleetloom.llm import hashing, linking
from fleetloom.llm.corpus import apply_preserving_columns, deduplicate_by_key
from fleetloom.llm.linking import (
    Similarity,
    find_components_in_groups,
    overlaps,
    shingle_sets,
)
from fleetloom.llm.near_dedup import BottomKSketcher, numbered_words
from fleetloom.llm.packets import find_key_collisions
from fleetloom.llm.union_find import connected_components
from fleetloom.session import overridden
from tests.llm.support import (
    reference_component_roots,
    reference_jaccard_components,
    with_colliding_columns,
    make_docs,
)
from tests.support import to_multiset, table


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    docs = make_docs(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert to_multiset(
        deduplicate_by_key(with_colliding_columns(docs)).select("doc_id", "text")
    ) == to_multiset([(1, "b"), (2, None)])


def test_apply_preserving_columns_only_modifies_text(spark):
    docs = with_colliding_columns(make_docs(spark, [(1, "a"), (2, "b")]), "score")
    result_df = apply_preserving_columns(
        docs, lambda df: df.withColumns({"score": lit(1), "text": upper("text")})
    )
    assert result_df.columns == docs.columns
    assert to_multiset(result_df) == to_multiset(docs.withColumn("text", upper("text")))


def test_shingle_hashes_match_only_for_identical_tokens():
    texts = ["a b c a b c", " \ta\r\nb\x0bc\x0c", "", "a b", "a\xa0b c", "b a", "a b"]
    tokens, counts = hashing.words(pa.array(texts))
    hashes, counts = hashing.windows(*hashing.pad_tokens(tokens[0], counts, 3), 3)
    expected = ["abc", "bca", "cab", "abc", "abc", "ab", "a_b c", "ba", "ab"]
    assert counts.tolist() == [4, 1, 0, 1, 1, 1, 1]
    assert [hashes.tolist().index(value) for value in hashes] == [
        expected.index(value) for value in expected
    ]


def test_overlaps_are_counted_in_chunks_when_matrix_exceeds_limit(monkeypatch):
    monkeypatch.setattr(linking, "MATRIX_CELLS", 50)
    random = Random(0)
    sets = [set(random.sample(range(60), random.randint(1, 30))) for _ in range(12)]
    expected = [
        [len(left & right) * (left is not right) for right in sets] for left in sets
    ]
    assert (
        overlaps([np.array(list(elements)) for elements in sets]).tolist() == expected
    )


@pytest.mark.parametrize(
    "alphabet", [(0, 1), (0, 254), (0, 255, 256), (0, 7, 0x10FFFF)]
)
@pytest.mark.parametrize("width", [1, 5, 8, 13])
def test_shingle_encoding_preserves_set_sizes_and_overlaps(alphabet, width):
    random = Random(width)
    base_text = random.choices(alphabet, k=300)
    texts = [
        base_text[random.randrange(100) :][: random.choice([1, 4, 8, 30, 200])]
        for _ in range(40)
    ]
    sets = [
        {
            tuple(text[start : start + width])
            for start in range(max(len(text) - width + 1, 1))
        }
        for text in texts
    ]
    encoded_sets = shingle_sets([np.array(text, np.uint32) for text in texts], width)
    assert list(map(len, encoded_sets)) == list(map(len, sets))
    assert overlaps(encoded_sets).tolist() == [
        [len(left & right) * (left is not right) for right in sets] for left in sets
    ]


def test_finds_key_collisions_and_spreads_hot_key_across_partitions(spark):
    # A third of the records share one hot key; some others match on only the upper half of the key.
    key_exprs = [
        "xxhash64(if(id % 3 = 0, -1, id div 4)) AS upper",
        "if(id % 3 = 0, 0, id % 2) AS lower",
    ]
    df = spark.range(3000, numPartitions=12).selectExpr("id", *key_exprs)

    def to_records(batch):
        return np.column_stack(
            [batch[name].to_numpy() for name in ("upper", "lower", "id")]
        )

    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        collisions_df = find_key_collisions(
            df, to_records, ["upper", "lower"], ["id"], 3000
        )
        collisions = collisions_df.withColumn("task", spark_partition_id()).collect()
    key_counts = Counter((row.upper, row.lower) for row in df.collect())
    assert {row.id for row in collisions} == {
        row.id for row in df.collect() if key_counts[row.upper, row.lower] > 1
    }
    assert (
        max(Counter(row.task for row in collisions if row.id % 3 == 0).values()) < 500
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    random = Random(1)
    nodes = random.sample(range(-(10**12), 10**12), 700)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:600]),
    ]
    edges += [tuple(random.choices(nodes[600:], k=2)) for _ in range(60)]
    expected = {
        node: root
        for node, root in reference_component_roots(nodes, edges).items()
        if node != root
    }
    components_df = connected_components(
        table(spark, "one long, other long", edges + edges[:5]), links_per_task=60
    )
    assert to_multiset(components_df) == to_multiset(expected.items())


def test_group_spanning_many_tiles_matches_reference_components(spark):
    """One candidate group holds a dense near-duplicate cluster, a chain of similar neighbours, and isolated pairs."""
    sets = [{*range(20), 100 + i} for i in range(60)]
    sets += [set(range(1000 + 2 * step, 1020 + 2 * step)) for step in range(40)]
    sets += [
        {*range(start, start + 20), -variant}
        for start in range(2000, 2600, 30)
        for variant in (1, 2)
    ]
    sets += [{*range(2, 20), 100, 200}]
    Random(2).shuffle(sets)
    items_df = table(
        spark,
        "id long, text string",
        enumerate(" ".join(map(str, elements)) for elements in sets),
    )
    items_df = items_df.selectExpr(
        "*", "length(text) AS bytes", "CAST(NULL AS binary) AS sketch"
    )

    members_df = items_df.selectExpr("7L AS `group`", "id")
    word_similarity = Similarity(
        numbered_words, 1, 0.8, BottomKSketcher(shingle_words=1).shingles
    )
    components_df = find_components_in_groups(
        members_df, items_df, word_similarity, block_bytes=20_000
    )
    expected = reference_jaccard_components(dict(enumerate(sets)))
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )
