from random import Random

import pytest

from fleetloom.llm.decontamination import (
    WORDS_PER_AUTOMATON,
    ALPHABET_SIZE,
    BenchmarkScanner,
    find_contamination,
)
from tests.llm.support import (
    assert_passed_through,
    documents,
    prose,
    with_colliding_columns,
    make_docs,
    words,
)
from tests.support import to_multiset, get_executed_plan, table

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(text, items):
    tokens = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(items):
        width = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(str(item_id))
    return len(tokens), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("automaton_words", [WORDS_PER_AUTOMATON, 90])
def test_matches_brute_force_regardless_of_automaton_size(spark, automaton_words):
    random = Random(0)
    items = [
        words(random, length) for length in (1, 2, 9, 10, 11, 30, 30, 30, 25, 25, 40)
    ]
    items.append(items[5][8:] + items[6][:12])

    def sample_fragment():
        item = random.choice(items)
        return item[random.randrange(len(item)) // 2 :][
            : random.randint(8, 30)
        ] + words(random, random.randint(0, 3))

    texts = [
        " ".join(
            word for _ in range(random.randint(1, 4)) for word in sample_fragment()
        )
        for _ in range(150)
    ]
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    rows = sorted(
        find_contamination(
            documents(spark, texts), benchmark_df, automaton_words=automaton_words
        ).collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == [
        brute_force(text, items) for text in texts
    ]


def test_symbol_collisions_do_not_cause_false_matches():
    scanner = BenchmarkScanner(
        [(str(i), f"a{i} b{i}") for i in range(ALPHABET_SIZE)], 10
    )
    colliding_word = f"b{ALPHABET_SIZE // 2}"
    assert scanner.symbols[colliding_word.encode()] == scanner.symbols[b"b0"]
    assert scanner.scan(f"a0 {colliding_word} a1 b1")[:3] == (4, 2, ["1"])


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = table(
        spark,
        "item_id string, question string, answer string",
        [("q1", "what is 6 x 7?", "forty-two")],
    )
    text = "😀 É -- WHAT  is\n6*X*7 ... É, then: Forty_Two! forty twos"
    (row,) = find_contamination(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "WHAT  is\n6*X*7",
        "Forty_Two",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (13, 7, ["q1"])


@pytest.mark.parametrize("automaton_words", [WORDS_PER_AUTOMATON, 3])
def test_handles_edge_case_rows_and_colliding_columns(spark, automaton_words):
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, "x y"), (1, "x y"), (2, None), (3, "?!"), (None, "nameless"), (4, "É")],
    )
    long_text = f"{prose(Random(0), 200_000)} x y"
    docs = make_docs(
        spark,
        [
            (1, "x y"),
            (1, "x y"),
            (1, "é"),
            (None, "nameless"),
            (2, None),
            (3, ""),
            (4, long_text),
        ],
    )
    docs = with_colliding_columns(docs, "n_hit")
    rows = find_contamination(
        docs, benchmark_df, automaton_words=automaton_words
    ).collect()
    assert to_multiset(
        (row.doc_id, row.n_words, row.n_hit, *row.item_ids) for row in rows
    ) == to_multiset(
        [
            (1, 2, 2, "1"),
            (1, 2, 2, "1"),
            (1, 1, 0),
            (None, 1, 1),
            (2, 0, 0),
            (3, 0, 0),
            (4, 200_002, 2, "1"),
        ]
    )
    assert_passed_through(rows)


def test_handles_empty_inputs_and_runs_single_udf_without_shuffle(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_docs(spark, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert [(row.n_words, row.n_hit) for row in result_df.collect()] == [(2, 0)]
    plan = get_executed_plan(result_df.filter("n_hit = 0"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
