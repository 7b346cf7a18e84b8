"""Grade text quality by ordinal regression with a cumulative logit link (McCullagh 1980).

A linear model over hashed features gives each text a latent score, and ordered thresholds map that score to grades:
P(grade above the j-th) = logistic(score - j-th threshold). The features are a text's words, their word shapes, and
the distance between repeated words.
"""

import string
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from fleetloom.llm import hashing
from fleetloom.llm.corpus import sanitize_text, with_results
from fleetloom.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from fleetloom.llm.tasks import limit_arrow_batch_size

RESULT_COLUMNS = ("expected_grade", "tail_probability", "selected")
NUM_BUCKETS = 1 << 16
REPEAT_DISTANCES = 4
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"u" * 128,
)


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, one weight per hash bucket, and ascending ``thresholds`` between adjacent grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        rows, buckets, values = _build_features(texts)
        scores = np.bincount(rows, self.weights[buckets] * values, len(texts))
        return np.diff(
            _logistic(self.thresholds - scores[:, None]), axis=1, prepend=0, append=1
        )


def train(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "grade",
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model to at most ``max_examples`` rated documents, sampled by a hash of their ids.

    ``ratings`` has ``doc_id`` and an integer ``grade_col`` on any scale. Null grades are ignored, and duplicate texts
    count once, with their highest grade. With only one distinct grade, the model always predicts it; with no ratings,
    it predicts grade 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    ratings = ratings.select("doc_id", col(grade_col).cast("long").alias("grade"))
    examples = sample_labelled_texts(docs, ratings, "grade", max_examples)
    featurised = examples.withColumn("order", xxhash64("text")).mapInArrow(
        _featurise_batches,
        "order long, grade long, buckets array<int>, values array<float>",
    )
    table = featurised.toArrow().sort_by("order")
    grades, labels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            grades if len(grades) else np.zeros(1), np.zeros(NUM_BUCKETS), np.zeros(0)
        )

    rows = pc.list_parent_indices(table["buckets"].combine_chunks()).to_numpy()
    buckets = pc.list_flatten(table["buckets"]).to_numpy().astype(int)
    values = pc.list_flatten(table["values"]).to_numpy()

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:NUM_BUCKETS]
        steps = params[NUM_BUCKETS:]
        scores = np.bincount(rows, weights[buckets] * values, len(labels))
        cutpoints = np.concatenate([[-np.inf], _thresholds_from_steps(steps), [np.inf]])
        cdf_lower = _logistic(cutpoints[labels] - scores)
        cdf_upper = _logistic(cutpoints[labels + 1] - scores)
        likelihood = np.maximum(cdf_upper - cdf_lower, 1e-15)
        grad_lower = cdf_lower * (1 - cdf_lower) / likelihood
        grad_upper = -cdf_upper * (1 - cdf_upper) / likelihood
        grad_weights = (
            np.bincount(buckets, -(grad_lower + grad_upper)[rows] * values, NUM_BUCKETS)
            + penalty * weights
        )
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, _logistic(steps[1:])
        )
        return penalty / 2 * weights @ weights - np.log(
            likelihood
        ).sum(), np.concatenate([grad_weights, grad_steps])

    best_params = _minimise(loss_and_grad, np.zeros(NUM_BUCKETS + len(grades) - 1))
    return QualityModel(
        grades,
        best_params[:NUM_BUCKETS],
        _thresholds_from_steps(best_params[NUM_BUCKETS:]),
    )


def grade_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and ``selected`` (whether
    that probability reaches ``min_probability``) to each row.

    Grades depend only on the text, which is never truncated, so duplicate rows and rows without ``doc_id`` are kept. A
    null or blank text gets the lowest grade with probability 1. Other columns pass through unless they share a name
    with a result column, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("expected_grade double, tail_probability double, selected boolean")
    def grade_texts(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(texts)
        probs[np.asarray(pc.equal(pc.ascii_trim_whitespace(texts), ""))] = (
            model.grades == model.grades[0]
        )
        tail_prob = probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [probs @ model.grades, tail_prob, tail_prob >= min_probability],
            RESULT_COLUMNS,
        )

    return with_results(
        docs, grade_texts.asNondeterministic()(sanitize_text()), *RESULT_COLUMNS
    )


def _build_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse COO matrix as rows, buckets and values, where a value is sqrt(bucket count / word count)."""
    word_hashes, word_counts = hashing.words(texts)
    shapes = [
        text.translate(WORD_SHAPE_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    rows = np.repeat(np.arange(len(texts)), word_counts)
    repeat_distances = np.zeros(len(rows), np.uint64)
    for distance in range(REPEAT_DISTANCES, 0, -1):
        is_repeat = (word_hashes[0, distance:] == word_hashes[0, :-distance]) & (
            rows[distance:] == rows[:-distance]
        )
        repeat_distances[distance:][is_repeat] = distance

    features = (
        word_hashes[0],
        hashing.words(pa.array(shapes, pa.large_string()))[0][0],
        repeat_distances,
    )
    histograms = [
        np.unique_counts(rows * NUM_BUCKETS + (hashes % NUM_BUCKETS).astype(np.int64))
        for hashes in features
    ]
    indices, counts = map(np.concatenate, zip(*histograms))
    return (
        indices // NUM_BUCKETS,
        indices % NUM_BUCKETS,
        np.sqrt(counts / word_counts[indices // NUM_BUCKETS]),
    )


def _featurise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, buckets, values = _build_features(batch["text"])
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        flat_columns = {
            "buckets": buckets[order].astype(np.int32),
            "values": values[order].astype(np.float32),
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, column)
            for name, column in flat_columns.items()
        }
        yield pa.record_batch(
            {"order": batch["order"], "grade": batch["grade"], **list_columns}
        )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _thresholds_from_steps(steps: np.ndarray) -> np.ndarray:
    """Return ascending thresholds: the first is unconstrained, and each later one adds a positive softplus step."""
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search (Nocedal 1980). ``loss_fn`` returns the loss and its gradient."""
    history = deque(maxlen=10)
    loss, gradient = loss_fn(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction -= alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1]
            if history
            else (gradient, gradient * (1 + np.linalg.norm(gradient)))
        )
        direction *= delta_x @ delta_grad / max(delta_grad @ delta_grad, 1e-30)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x

        while (trial := loss_fn(x + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-9:
            direction /= 2
        if loss - trial[0] < 1e-4 * loss:
            break
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
