"""Corpus processing settings and steps shared by the reports in ``queries`` and by the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.llm import mixing, toxicity
from fleetloom.llm.dataset import DOCUMENTS, LABELS, is_held_out

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def train_and_score_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a toxicity model on the dataset's labelled documents, except held-out ones, and add ``score`` to docs."""
    model = toxicity.train(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~is_held_out()),
    )
    return toxicity.score_toxicity(docs, model)


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan how many times each document is sampled into the training mix."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )
