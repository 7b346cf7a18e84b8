"""Deterministic holdout split for evaluating models on unseen data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

HOLDOUT_FRACTION = 0.2


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions, with the holdout scores of the model and a naive baseline. Scores are None if unavailable."""

    rows: DataFrame
    score: float | None
    baseline: float | None


def is_held_out(key: str, fraction: float = HOLDOUT_FRACTION) -> Column:
    """Return true for about ``fraction`` of all keys. The split hashes only the key, so it is stable across runs."""
    return xxhash64(key) < int(-(2**63) + fraction * 2**64)
