"""Toxicity classification based on compression distance.

Each class has a zstandard dictionary. A text is split into windows and each window is compressed with both. A window's
gain is the number of bytes that the toxic dictionary saves over the ordinary one. A logistic calibration maps the
fractions of windows whose gain reaches each of several thresholds to a probability.

zstandard's built-in trainer fills a dictionary with the most frequent fragments (byte n-grams). These are the same for
both classes, so the noise between two such dictionaries outweighs the signal from a few insults. Instead, each
dictionary is built from the fragments that are significantly more frequent in its class than in the other, and is
passed to zstandard as raw content.

A match saves the same number of bytes whether its fragment is a weak or a strong indicator. To distinguish the two, the
model uses two pairs of dictionaries, one broad and one narrow, and the calibration weights the gains of both.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from fleetloom.llm.corpus import alias_columns, sanitize_text, with_results
from fleetloom.llm.examples import MAX_EXAMPLES, sample_labelled_texts
from fleetloom.llm.hashing import run_start_mask
from fleetloom.llm.tasks import limit_arrow_batch_size, map_values
from fleetloom.storage.workspace import intermediates

NUM_FOLDS = 4

# The largest minimum match length that zstandard supports, which rules out shorter accidental matches.
FRAGMENT_BYTES = 7
FRAGMENTS_PER_DICTIONARY = 1000
# How many times more frequent a fragment must be in its class to enter the broad and narrow dictionary, respectively.
MIN_LIFTS = (3, 40)
# Minimum log-likelihood ratio against chance for a fragment to enter either dictionary.
MIN_EVIDENCE = 7

WINDOW_BYTES = 128
GAIN_THRESHOLDS = np.array([2, 3, 4, 6])
PASSAGE_WINDOWS = 8
N_FEATURES = len(MIN_LIFTS) * (3 * len(GAIN_THRESHOLDS) + 2) + 1
# zstandard stores a block uncompressed unless it saves several bytes, which would hide a single match.
COMPRESSIBLE_TAIL = bytes(48)
PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class Dictionaries:
    """The raw dictionary contents for each class, ordered from broad to narrow."""

    ordinary: tuple[bytes, ...] = (b"",) * len(MIN_LIFTS)
    toxic: tuple[bytes, ...] = (b"",) * len(MIN_LIFTS)

    def gauge(self) -> Callable[[str], np.ndarray]:
        """Return a function that computes a text's gains per dictionary pair and window.

        Windows overlap so that no fragment is lost at a boundary.
        """
        compressors = [
            _build_compressor(content) for content in (*self.ordinary, *self.toxic)
        ]

        def compute_gains(text: str) -> np.ndarray:
            data = _normalise_text(text)
            overlap = FRAGMENT_BYTES - 1
            starts = range(0, max(len(data) - overlap, 1), WINDOW_BYTES)
            windows = [
                data[start : start + WINDOW_BYTES + overlap] + COMPRESSIBLE_TAIL
                for start in starts
            ]
            sizes = np.array(
                [
                    len(compress(window))
                    for compress in compressors
                    for window in windows
                ]
            )
            ordinary_sizes, toxic_sizes = sizes.reshape(2, -1, len(windows))
            return ordinary_sizes - toxic_sizes

        return compute_gains


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and their calibration weights: one per gain feature, followed by the intercept."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[str], tuple[float, int, int]]:
        """Return a function that computes a text's toxicity probability, window count and toxic window count.

        A window counts as toxic if its gain reaches the lowest threshold for every dictionary pair.
        """
        compute_gains = self.dictionaries.gauge()
        weights = np.array(self.weights)

        def score(text: str) -> tuple[float, int, int]:
            gains = compute_gains(text)
            probability = _logistic(_build_features(gains) @ weights[:-1] + weights[-1])
            return (
                float(probability),
                gains.shape[1],
                np.count_nonzero(gains.min(axis=0) >= GAIN_THRESHOLDS[0]),
            )

        return score


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null and other labels are ignored. Texts are deduplicated, and a
    text with both labels counts as toxic. The calibration is fitted on out-of-fold features. With no toxic examples
    every score is 0, and with only toxic examples every score is 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled = sample_labelled_texts(docs, valid_labels, "toxic", max_examples)
    with intermediates() as store:
        examples = store(
            sampled.withColumn("fold", pmod(xxhash64("text"), lit(NUM_FOLDS))),
            "examples",
        )
        min_label, max_label = examples.agg(F.min("toxic"), F.max("toxic")).first()
        if min_label == max_label:
            return ToxicityModel(
                Dictionaries(), (*[0.0] * N_FEATURES, np.inf if max_label else -np.inf)
            )

        batch_counts = examples.mapInArrow(
            _count_fragments,
            ", ".join(f"{name} long" for name in ["fragment", *_count_column_names()]),
        )
        fragment_counts = batch_counts.groupBy("fragment").agg(
            *(F.sum(name).alias(name) for name in _count_column_names())
        )
        *fold_dictionaries, final_dictionaries = _build_dictionaries(
            store(fragment_counts, "fragments")
        )

        def make_featurizer() -> Callable[[str, int], tuple]:
            gain_funcs = [dictionaries.gauge() for dictionaries in fold_dictionaries]
            return lambda text, fold: (
                _build_features(gain_funcs[fold](text)).tolist(),
            )

        feature_struct = map_values(
            make_featurizer, "features array<double>", col("text"), col("fold")
        )
        rows = sorted(examples.select(feature_struct["features"], "toxic").collect())
    features, targets = map(np.array, zip(*rows))
    return ToxicityModel(final_dictionaries, _calibrate(features, targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), ``n_windows`` and ``n_toxic_windows`` to each row.

    The score depends only on the text, which is never truncated. Duplicate rows and rows with a null ``doc_id`` are
    kept. A null or empty text is scored as a single window with zero gain. Other columns pass through unless they share
    a name with a result column. Empty input returns an empty DataFrame.
    """
    results = map_values(
        model.scorer,
        "score double, n_windows long, n_toxic_windows long",
        sanitize_text(),
    )
    return with_results(docs, results, "score", "n_windows", "n_toxic_windows")


def _normalise_text(text: str) -> bytes:
    """Lowercase, drop ASCII punctuation and put two spaces around each word so even short words fill a fragment."""
    return b"  ".join(
        [b"", *text.lower().encode().translate(PUNCTUATION_TO_SPACE).split(), b""]
    )


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # With target_length set, the fast strategy leaves literals uncompressed, so only matches affect the output size.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=FRAGMENT_BYTES,
        window_log=17,
        hash_log=18,
    )
    # Pad the content because the first and last bytes of a dictionary aren't indexed.
    dictionary = zstandard.ZstdCompressionDict(
        b"|" * 9 + content + b"|" * 16, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _build_dictionary_content(fragments: Iterable[int]) -> bytes:
    """Concatenate the fragments at 9-byte offsets, because the fast strategy only indexes every third byte.

    The padding character never occurs in normalised text.
    """
    return b"".join(
        fragment.to_bytes(FRAGMENT_BYTES, "little").ljust(9, b"|")
        for fragment in fragments
    )


def _build_features(gains: np.ndarray) -> np.ndarray:
    """Build the feature vector from a text's gains.

    For each dictionary pair, the features are the fraction and count of windows that reach each threshold, the fraction
    that favour the ordinary dictionary, and the highest fraction that favour the toxic one in any passage. The last
    feature is the window count. Counts are log-transformed and scaled to a range similar to the fractions.
    """
    n_windows = gains.shape[1]
    meets_threshold = gains[:, None] >= GAIN_THRESHOLDS[:, None]
    counts = meets_threshold.sum(axis=2).ravel()
    fractions = counts / (n_windows + 1)
    negative_fractions = (gains <= -GAIN_THRESHOLDS[0]).sum(axis=1) / (n_windows + 1)
    peak_densities = [
        np.convolve(mask, np.ones(PASSAGE_WINDOWS)).max() / PASSAGE_WINDOWS
        for mask in meets_threshold[:, 0]
    ]
    return np.concatenate(
        [
            fractions,
            fractions**0.5,
            negative_fractions**0.5,
            peak_densities,
            np.log(np.append(counts + 1, n_windows)) / 4,
        ]
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _calibrate(
    features: np.ndarray, targets: np.ndarray, penalty: float = 0.02, steps: int = 50
) -> tuple[float, ...]:
    """Fit an L2-regularised logistic regression using Newton's method."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        predicted = _logistic(design @ weights)
        hessian = (design.T * predicted * (1 - predicted)) @ design + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (predicted - targets) + penalty * weights
        )
    return tuple(weights.tolist())


def _count_column_names(
    classes: Sequence[int] = (0, 1), held_out_fold: int = NUM_FOLDS
) -> list[str]:
    """Return the names of the count columns for each class and fold, excluding ``held_out_fold``."""
    return [
        f"class{label}_fold{fold}"
        for label in classes
        for fold in range(NUM_FOLDS)
        if fold != held_out_fold
    ]


def _count_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's document frequency by class and fold, one batch at a time."""
    for batch in batches:
        doc_fragments = [
            _extract_fragments(_normalise_text(text))
            for text in batch["text"].to_pylist()
        ]
        group_ids = np.repeat(
            batch["toxic"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy(),
            [len(doc) for doc in doc_fragments],
        )
        fragments, inverse = np.unique(
            np.concatenate(doc_fragments), return_inverse=True
        )
        counts = (
            np.bincount(inverse[group_ids == group_id], minlength=len(fragments))
            for group_id in range(2 * NUM_FOLDS)
        )
        yield pa.record_batch(
            {"fragment": fragments, **dict(zip(_count_column_names(), counts))}
        )


def _extract_fragments(data: bytes) -> np.ndarray:
    """Return the distinct fragments, each encoded as a little-endian integer."""
    unaligned = np.ndarray(
        max(len(data) - FRAGMENT_BYTES + 1, 0), "<i8", data + bytes(8), strides=(1,)
    )
    fragments = np.sort(unaligned & ((1 << 8 * FRAGMENT_BYTES) - 1))
    return fragments[run_start_mask(fragments)]


def _build_dictionaries(counts: DataFrame) -> list[Dictionaries]:
    """Return the dictionaries trained with each fold held out, followed by those trained on all examples."""
    totals = counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _count_column_names())
    ).first()

    def build_class_stats(held_out_fold: int, label: int) -> Column:
        own_cols = _count_column_names([label], held_out_fold)
        other_cols = _count_column_names([1 - label], held_out_fold)
        prior = (1 + sum(totals[name] for name in own_cols)) / (
            2 + sum(totals[name] for name in own_cols + other_cols)
        )
        literals = {
            "without": lit(held_out_fold),
            "toxic": lit(label),
            "expected": lit(prior),
        }
        return struct(
            *alias_columns(
                literals
                | {"own": expr("+".join(own_cols)), "other": expr("+".join(other_cols))}
            )
        )

    class_stats = [
        build_class_stats(held_out_fold, label)
        for held_out_fold in range(NUM_FOLDS + 1)
        for label in (0, 1)
    ]
    candidates = counts.filter(f"{'+'.join(_count_column_names())} > 2").select(
        "fragment", inline(array(*class_stats))
    )
    own_count = col("own")
    other_count = col("other")
    prior = col("expected")
    log_likelihood_ratio = sum(
        when(
            observed > 0,
            observed * log(observed / (own_count + other_count) / expected_rate),
        ).otherwise(0)
        for observed, expected_rate in ((own_count, prior), (other_count, 1 - prior))
    )
    candidates = candidates.withColumn("evidence", log_likelihood_ratio).filter(
        col("evidence") >= MIN_EVIDENCE
    )
    candidates = candidates.withColumn("lift", explode(lit(list(MIN_LIFTS))))
    discriminative = candidates.filter(
        own_count / prior >= col("lift") * other_count / (1 - prior)
    )
    rank_window = Window.partitionBy("without", "toxic", "lift").orderBy(
        desc("evidence"), "fragment"
    )
    ranked = discriminative.withColumn("rank", row_number().over(rank_window))
    top_fragments = ranked.filter(col("rank") <= FRAGMENTS_PER_DICTIONARY).collect()
    # Put the top-ranked fragments last, where match offsets are cheapest to encode.
    top_fragments.sort(key=lambda row: -row.rank)

    def build_contents(held_out_fold: int, label: int) -> tuple[bytes, ...]:
        selected = [
            row
            for row in top_fragments
            if (row.without, row.toxic) == (held_out_fold, label)
        ]
        return tuple(
            _build_dictionary_content(
                row.fragment for row in selected if row.lift == lift
            )
            for lift in MIN_LIFTS
        )

    return [
        Dictionaries(build_contents(held_out_fold, 0), build_contents(held_out_fold, 1))
        for held_out_fold in range(NUM_FOLDS + 1)
    ]
