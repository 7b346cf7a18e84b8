"""Tests for the toxicity and quality classifiers. The insults in these texts are synthetic test data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fleetloom.llm import quality, queries, recipe, toxicity
from fleetloom.llm.dataset import DOCUMENTS, LABELS, is_held_out
from tests.llm.support import (
    assert_passed_through,
    documents,
    prose,
    with_colliding_columns,
    make_docs,
    words,
)
from tests.support import to_multiset, table

INSULTS = ["nitwit", "oaf", "dunderhead", "numbskull"]


def rude(random, count):
    tokens = words(random, count) + random.choices(INSULTS, k=2 + count // 50)
    return " ".join(random.sample(tokens, len(tokens)))


def make_garbled_text(random, noise_rate):
    return " ".join(
        f"{word.upper()}##" if random.random() < noise_rate else word
        for word in words(random, 150)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    random = Random(0)
    texts = [
        (rude if i % 4 == 0 else prose)(random, random.randint(20, 300))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    labels += [(1, None), (None, 1), (2, 7), (0, 1), (999, 1)]
    docs = with_colliding_columns(documents(spark, texts), "toxic", "fold")
    return toxicity.train(docs, table(spark, "doc_id long, toxic int", labels))


@pytest.fixture(scope="module")
def quality_model(spark):
    random = Random(0)
    noise_by_grade = {1: 0.8, 2: 0.45, 4: 0.18, 5: 0.0}
    grades = random.choices(list(noise_by_grade), k=500)
    texts = [make_garbled_text(random, noise_by_grade[grade]) for grade in grades]
    docs = with_colliding_columns(documents(spark, [*texts, None]), "grade")
    return quality.train(
        docs,
        table(
            spark, "doc_id long, grade int", [*enumerate(grades), (500, 1), (3, None)]
        ),
    )


def test_toxicity_model_classifies_unseen_texts(spark, toxicity_model):
    random = Random(1)
    texts = [
        (rude if i % 2 else prose)(random, random.randint(10, 2000)).upper()
        for i in range(200)
    ]
    scored = toxicity.score_toxicity(documents(spark, texts), toxicity_model).collect()
    assert np.mean([(row.score >= 0.5) == row.doc_id % 2 for row in scored]) >= 0.98


def test_toxicity_handles_edge_case_rows(spark, toxicity_model):
    random = Random(2)
    text_with_toxic_suffix = f"{prose(random, 20_000)} {rude(random, 100_000)}"
    docs = make_docs(
        spark,
        [
            (1, None),
            (2, ""),
            *[(3, "you oaf, nitwit")] * 2,
            (None, "ka"),
            (4, text_with_toxic_suffix),
        ],
    )
    scored = toxicity.score_toxicity(
        with_colliding_columns(docs, "score"), toxicity_model
    ).collect()
    assert [row.score >= 0.5 for row in scored] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert scored[0].score == scored[1].score and scored[2].score == scored[3].score
    assert_passed_through(scored)
    assert toxicity.score_toxicity(documents(spark, []), toxicity_model).collect() == []


@pytest.mark.parametrize(
    ("repeats", "windows", "toxic_windows"),
    [(0, 1, 0), (1, 1, 1), (16, 1, 1), (800, 50, 50)],
)
def test_window_counts_cover_entire_text(
    toxicity_model, repeats, windows, toxic_windows
):
    """The word takes eight bytes including its surrounding spaces, so 16 repeats fill one window."""
    assert toxicity_model.scorer()("nitwit " * repeats)[1:] == (windows, toxic_windows)


def test_word_correlated_with_toxicity_scores_lower_than_insult(spark):
    random = Random(3)
    texts = [rude(random, 60) if i % 4 == 0 else prose(random, 60) for i in range(800)]
    texts = [
        f"{text} frankly" if i % 4 == 0 or i % 12 == 1 else text
        for i, text in enumerate(texts)
    ]
    labels = table(
        spark, "doc_id long, toxic int", [(i, int(i % 4 == 0)) for i in range(800)]
    )
    scorer = toxicity.train(documents(spark, texts), labels).scorer()
    (benign_score, _, benign_toxic_windows), (insult_score, _, insult_toxic_windows) = (
        scorer(f"{make_text(random, 60)} frankly") for make_text in (prose, rude)
    )
    assert (
        benign_score < 0.5 < insult_score
        and benign_toxic_windows == 0 < insult_toxic_windows
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)],
)
def test_toxicity_score_is_constant_with_insufficient_labels(spark, labels, score):
    docs = documents(spark, ["a", None])
    model = toxicity.train(docs, table(spark, "doc_id long, toxic int", labels))
    assert [row.score for row in toxicity.score_toxicity(docs, model).collect()] == [
        score,
        score,
    ]


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_data):
    scored_df = (
        queries.toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(LABELS.read(spark, large_data), "doc_id")
    )
    predicted, toxic = np.array(
        scored_df.select("predicted", "toxic").collect(), bool
    ).T
    assert toxic[predicted].mean() >= 0.9 and predicted[toxic].mean() >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    LABELS.read(spark, data_dir).withColumn("toxic", flipped_label).write.parquet(
        LABELS.location(str(tmp_path))
    )
    DOCUMENTS.read(spark, data_dir).write.parquet(DOCUMENTS.location(str(tmp_path)))
    baseline_df, flipped_df = (
        recipe.train_and_score_toxicity(spark, DOCUMENTS.read(spark, data_dir), path)
        for path in (data_dir, str(tmp_path))
    )
    assert to_multiset(baseline_df) == to_multiset(flipped_df)


def test_model_trained_on_dataset_scores_external_documents(spark, sample_data):
    docs = make_docs(
        spark,
        [
            (1, "what a stupid idiot, you worthless clown"),
            (2, "what a fine morning for a walk"),
        ],
    )
    scored = sorted(recipe.train_and_score_toxicity(spark, docs, sample_data).collect())
    assert [row.score >= recipe.TOXICITY_THRESHOLD for row in scored] == [True, False]


def test_expected_grades_match_labels_and_tail_probabilities_decrease(
    spark, quality_model
):
    random = Random(1)
    noise_by_grade = {1: 0.8, 2: 0.45, 4: 0.18, 5: 0.0}
    grades = random.choices(list(noise_by_grade), k=200)
    docs = documents(
        spark, [make_garbled_text(random, noise_by_grade[grade]) for grade in grades]
    )
    rows_by_min_grade = {
        min_grade: sorted(
            quality.grade_quality(docs, quality_model, min_grade).collect()
        )
        for min_grade in (1, 2, 4, 6)
    }
    assert np.all(np.diff(quality_model.thresholds) > 0)
    assert (
        np.mean(
            [
                abs(row.expected_grade - grade)
                for row, grade in zip(rows_by_min_grade[4], grades)
            ]
        )
        < 0.2
    )
    assert (
        np.mean(
            [
                row.selected == (grade >= 4)
                for row, grade in zip(rows_by_min_grade[4], grades)
            ]
        )
        >= 0.97
    )
    tail_probs = np.array(
        [[row.tail_probability for row in rows] for rows in rows_by_min_grade.values()]
    )
    assert (
        np.allclose(tail_probs[0], 1)
        and np.all(np.diff(tail_probs, axis=0) <= 0)
        and not tail_probs[-1].any()
    )


def test_quality_handles_edge_case_rows(spark, quality_model):
    random = Random(2)
    clean_text, garbled_text = (
        prose(random, 200_000),
        prose(random, 2000) + " KA## LO##" * 50_000,
    )
    docs = make_docs(
        spark,
        [(1, None), (2, " "), (3, clean_text), (3, clean_text), (None, garbled_text)],
    )
    graded = quality.grade_quality(
        with_colliding_columns(docs, "selected"), quality_model, 4
    ).collect()
    assert [row.selected for row in graded] == [False, False, True, True, False]
    assert [(row.expected_grade, row.tail_probability) for row in graded[:2]] == [
        (1, 0),
        (1, 0),
    ]
    assert_passed_through(graded)
    assert quality.grade_quality(documents(spark, []), quality_model, 4).collect() == []


@pytest.mark.parametrize(("ratings", "grade"), [([], 0), ([(0, 3)], 3)])
def test_quality_grade_is_constant_with_insufficient_ratings(spark, ratings, grade):
    docs = documents(spark, ["a", "b"])
    model = quality.train(docs, table(spark, "doc_id long, grade int", ratings))
    assert [
        row.expected_grade for row in quality.grade_quality(docs, model, 1).collect()
    ] == [grade, grade]


def test_quality_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    graded_df = (
        queries.quality_grades(spark, large_data)
        .filter("held_out")
        .join(LABELS.read(spark, large_data), "doc_id")
    )
    selected, high_quality = np.array(
        graded_df.select("selected", "quality").collect(), bool
    ).T
    assert (
        selected[high_quality].mean() >= 0.99 and selected[~high_quality].mean() <= 0.03
    )
