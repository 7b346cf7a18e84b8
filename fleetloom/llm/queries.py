"""Queries that apply each corpus operator to a whole dataset, with results that can be compared across runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from fleetloom.llm import pii, quality, recipe, secret_scan
from fleetloom.llm.corpus import WORD, sanitize_text
from fleetloom.llm.dataset import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, is_held_out
from fleetloom.llm.decontamination import find_contamination
from fleetloom.llm.line_dedup import dedupe_lines
from fleetloom.llm.near_dedup import BottomKSketcher, near_duplicate_classes
from fleetloom.llm.neighbours import nearest
from fleetloom.llm.pii_examples import generate_synthetic_examples
from fleetloom.llm.spans import SpanFinder
from fleetloom.llm.substring_dedup import remove_repeats


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, for redaction before training."""
    docs = DOCUMENTS.read(spark, data_dir)
    return _span_report(
        docs,
        pii.find_pii(docs, pii.train(generate_synthetic_examples(spark))),
        pii.FINDERS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The labels of ``held_out`` documents are excluded from training."""
    scored = recipe.train_and_score_toxicity(
        spark, DOCUMENTS.read(spark, data_dir), data_dir
    )
    predicted = (
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_windows",
        "n_toxic_windows",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and credential parts in each document."""
    docs = DOCUMENTS.read(spark, data_dir)
    return _span_report(docs, secret_scan.find_secrets(docs), secret_scan.FINDERS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles and flag the one to keep in each cluster."""
    return near_duplicate_classes(
        DOCUMENTS.read(spark, data_dir), BottomKSketcher(shingle_words=4)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, with a digest of the matched item ids."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document and select those likely to be 1 or higher. Training excludes the ``held_out`` ratings."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = quality.train(
        docs, LABELS.read(spark, data_dir).filter(~is_held_out()), "quality"
    )
    graded = quality.grade_quality(docs, model, min_grade=1)
    return graded.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedupe_lines(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return nearest(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word passages, and report each document's removed word count and remaining digest."""
    cleaned = remove_repeats(DOCUMENTS.read(spark, data_dir), window=35)
    remaining_text = array_join(regexp_extract_all(sanitize_text(), lit(WORD), 0), " ")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    return recipe.build_mix_plan(DOCUMENTS.read(spark, data_dir))


def _span_report(
    docs: DataFrame, spans: DataFrame, finders: Sequence[SpanFinder]
) -> DataFrame:
    """Summarise each document: base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""
    kinds = lit(list(dict.fromkeys(finder.kind for finder in finders)))
    span_struct = struct(
        "start", array_position(kinds, col("kind")), "end", "kind", "base"
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(span_struct)).alias("found")
    )
    all_spans = coalesce("found", array())
    base_spans = F.filter(all_spans, lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = (count_base_spans(finder.kind) for finder in finders if finder.base)
    joined = (
        docs.select("doc_id").dropna().distinct().join(spans_by_doc, "doc_id", "left")
    )
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return joined.select(
        "doc_id", *counts, digest, format_spans(all_spans).alias("spans")
    )
