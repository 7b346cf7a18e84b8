"""End-to-end tests for the corpus CLI commands. All texts, insults and credentials are synthetic test data."""

from itertools import count
from random import Random

import pytest
from pyspark.errors import AnalysisException

from fleetloom.llm import cli
from tests.llm.support import prose, make_docs
from tests.support import table


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that writes each input to Parquet, passes its path as a CLI option, and returns the sorted output."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    paths = (f"{tmp_path}/{i}" for i in count())

    def run_command(command, **input_dfs):
        args = command.split()
        for option, df in input_dfs.items():
            df.write.parquet(input_path := next(paths))
            args += [f"--{option}", input_path]
        cli.main([*args, "--output", output_path := next(paths)])
        return sorted(spark.read.parquet(output_path).collect())

    return run_command


def test_redact_masks_pii_and_credentials(spark, run):
    docs = make_docs(
        spark,
        [(1, "ask ann@example.org for password=hunter22 today"), (2, "nothing here")],
    )
    assert run("redact", source=docs) == [
        (1, "ask [EMAIL] for [ASSIGN] today", 2),
        (2, "nothing here", 0),
    ]


@pytest.mark.parametrize(
    "command", ["drop-toxic", "select-quality --grade stars --min-grade 4"]
)
def test_classifiers_train_on_one_corpus_and_filter_another(spark, run, command):
    random = Random(0)
    texts = [prose(random, 30) + " NITWIT## OAF##" * 5 * (i % 2) for i in range(122)]
    labels = [(i, i % 2, 5 - 4 * (i % 2)) for i in range(120)]
    output_rows = run(
        command,
        source=make_docs(spark, [(0, texts[121]), (1, texts[120])]),
        labelled=make_docs(spark, enumerate(texts[:120])),
        labels=table(spark, "doc_id long, toxic int, stars int", labels),
    )
    assert output_rows == [(1, texts[120])]


@pytest.mark.parametrize(
    ("command", "left"),
    [
        ("dedupe-lines", ["a b c\nd e f g", "d e f h"]),
        ("dedupe --shingle-words 1 --threshold 0.75", ["a b c\nd e f g"]),
        ("cut-repeats --window 6", ["g", "h"]),
    ],
)
def test_deduplicates_by_line_document_or_passage(spark, run, command, left):
    docs = make_docs(spark, [(1, "a b c\nd e f g"), (2, "a b c\nd e f h")])
    assert [row.text for row in run(command, source=docs)] == left


def test_decontaminate_drops_documents_matching_question_or_answer(spark, run):
    docs = make_docs(
        spark, [(1, "So, what is two?"), (2, "It is four."), (3, "what is three")]
    )
    benchmark_df = table(
        spark,
        "item_id int, question string, answer string",
        [(7, "what is two and two", "it is four")],
    )
    output_rows = run(
        "decontaminate --fields question answer --window 3",
        source=docs,
        benchmark=benchmark_df,
    )
    assert output_rows == [(3, "what is three")]


def test_nearest_finds_neighbours_for_separate_query_table(spark, run):
    schema = "vec_id long, embedding array<float>"
    vectors_df = table(spark, schema, [(1, [1.0, 0.0]), (2, [0.0, 2.0])])
    queries_df = table(spark, schema, [(9, [1.0, 1.0])])
    assert run("nearest --neighbours 1", source=vectors_df, queries=queries_df) == [
        (9, 1, 2, 2.0)
    ]


def test_mix_samples_sources_by_weight(spark, run):
    docs = table(
        spark,
        "doc_id long, text string, source string",
        [(1, "a b", "books"), (2, "c d", "web")],
    )
    weights_df = table(spark, "source string, weight int", [("books", 2), ("web", 1)])
    output_rows = run("mix --budget-share 1.5", source=docs, weights=weights_df)
    assert [(row.doc_id, row.epoch) for row in output_rows] == [(1, 1), (1, 2), (2, 1)]


def test_existing_output_is_not_overwritten(spark, run, tmp_path):
    make_docs(spark, [(1, "a")]).write.parquet(path := f"{tmp_path}/corpus")
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["cut-repeats", "--source", path, "--output", path])
    assert spark.read.parquet(path).collect() == [(1, "a")]
