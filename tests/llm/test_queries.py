"""Test the corpus queries against SQL or Python references, and the corpus pipeline. Injected texts are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, concat, count_distinct, lit

import corpus_pipeline
from fleetloom.llm import queries, sql
from fleetloom.llm.dataset import BENCHMARK, DOCUMENTS, LABELS
from fleetloom.storage.workspace import materialize
from tests.llm.support import (
    assert_passed_through,
    prose,
    with_colliding_columns,
    make_docs,
)
from tests.llm.test_scrubbing import (
    REFERENCE_PII_PATTERNS,
    REFERENCE_SECRET_PATTERNS,
    find_reference_spans,
)
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in vars(sql) if name.isupper()])
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        getattr(queries, name.lower())(spark, data_dir), getattr(sql, name), data_dir
    )


@pytest.mark.parametrize(
    ("query", "patterns"),
    [
        (queries.personal_data, REFERENCE_PII_PATTERNS),
        (queries.leaked_secrets, REFERENCE_SECRET_PATTERNS),
    ],
)
def test_span_reports_hash_base_spans_and_do_not_flag_clean_documents(
    spark, sample_data, query, patterns
):
    texts = dict(DOCUMENTS.read(spark, sample_data).select("doc_id", "text").collect())
    report_rows = query(spark, sample_data).collect()
    assert sorted(row.doc_id for row in report_rows) == sorted(texts)
    for row in report_rows:
        base_spans = [
            ":".join(map(str, span))
            for span in find_reference_spans(texts[row.doc_id], patterns)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in patterns
        )
        assert set(base_spans) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            base_spans
        )


def test_source_mix_meets_each_target_within_tolerance(spark, sample_data):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_data).collect():
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for _, _, target in rows_by_source) == pytest.approx(
        1.5 * sum(size for _, size, _ in rows_by_source)
    )
    for (_, size, target), rows in rows_by_source.items():
        assert sum(row.size for row in rows) == size
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=1e-3)


def test_each_stage_removes_its_injected_document(spark, sample_data):
    rng = Random(0)
    clean_text = prose(rng, 300)
    unique_line = prose(rng, 40)
    benchmark_text = BENCHMARK.read(spark, sample_data).first().text
    injected_texts = {
        -9: clean_text,
        -8: f"you stupid idiot, {prose(rng, 40)} pathetic worthless loser",
        -7: clean_text,
        -6: clean_text.replace(" ", " \t "),
        -5: f"{prose(rng, 200)} {benchmark_text}",
        -4: f"{clean_text}\n{unique_line}",
        -3: None,
    }
    source_df = DOCUMENTS.read(spark, sample_data)
    docs_df = source_df.unionByName(
        make_docs(spark, injected_texts.items()), allowMissingColumns=True
    )
    docs_df = with_colliding_columns(docs_df, "score", "n_lines", "n_hit")
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(injected_texts)
    for (name, stage), removed_id in zip(
        corpus_pipeline.STAGES, (-8, -7, -6, -5, -3), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, sample_data), name)
        remaining_ids.remove(removed_id)
        assert {
            row.doc_id for row in docs_df.filter("doc_id < 0").collect()
        } == remaining_ids
        assert docs_df.drop("epoch").dtypes == expected_dtypes
    assert {
        (row.text, row.n_chars) for row in docs_df.filter("doc_id = -4").collect()
    } == {(unique_line, len(unique_line))}
    assert docs_df.agg(count_distinct("doc_id")).first()[0] > 0.6 * source_df.count()
    assert_passed_through(docs_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data,
        queries.toxicity_scores,
        queries.leaked_secrets,
        queries.near_duplicates,
        queries.benchmark_overlap,
        queries.quality_grades,
        queries.deduplicated_lines,
        queries.repeated_passages,
        queries.source_mix,
    ],
)
def test_query_tolerates_invalid_utf8(spark, data_root, tmp_path, query):
    """Deliberately corrupt the texts with an invalid byte, truncated multi-byte sequences and an unpaired surrogate."""
    source_dir = str(data_root / "sf0.001")
    corrupted_bytes = concat(
        lit(b"\xff\xe2\x82\n"),
        col("text").cast("binary"),
        lit(b" \xed\xa0\x80\n\xf0\x9f"),
    )
    docs_df = DOCUMENTS.read(spark, source_dir).withColumn(
        "text", corrupted_bytes.cast("string")
    )
    docs_df.write.parquet(DOCUMENTS.location(str(tmp_path)))
    for source_table in (LABELS, BENCHMARK):
        source_table.read(spark, source_dir).write.parquet(
            source_table.location(str(tmp_path))
        )
    assert len(query(spark, str(tmp_path)).collect()) == docs_df.count()


def test_pipeline_runs_on_empty_tables(spark, sample_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sample_data}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
