"""Five-stage pipeline that turns raw documents into a training mix. Part of ``fleetloom.llm``.

Each stage takes a session, the previous stage's output and the dataset directory. Its result is written to shared
storage as Parquet and read back, so executor loss never triggers recomputation of a completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetloom.llm import recipe
from fleetloom.llm.corpus import apply_preserving_columns
from fleetloom.llm.dataset import BENCHMARK, DOCUMENTS
from fleetloom.llm.decontamination import find_contamination
from fleetloom.llm.line_dedup import dedupe_lines
from fleetloom.llm.mixing import apply_mix
from fleetloom.llm.near_dedup import drop_near_duplicates
from fleetloom.storage.workspace import intermediates, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, all documents are kept."""

    def filter_non_toxic(text_df: DataFrame) -> DataFrame:
        return recipe.train_and_score_toxicity(spark, text_df, sf_dir).filter(
            col("score") < recipe.TOXICITY_THRESHOLD
        )

    return apply_preserving_columns(docs, filter_non_toxic)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents whose lines are all removed are dropped. Null or blank documents pass through unchanged.
    """
    deduped_df = apply_preserving_columns(
        docs, lambda df: dedupe_lines(df).filter("n_lines = 0 OR n_removed < n_lines")
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    benchmark_df = BENCHMARK.read(spark, sf_dir)
    return apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).filter("n_hit = 0")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and add an ``epoch`` column. Documents with no words are excluded."""
    return apply_mix(docs, recipe.build_mix_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from a dataset's documents.

    Extra columns pass through all stages and may have any name except ``epoch``. From the second stage on, rows with
    a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty input produces an empty result.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    *cleaning_stages, (last_name, last_stage) = STAGES
    with intermediates() as materialize_stage:
        for name, stage in cleaning_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
