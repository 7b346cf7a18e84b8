"""Detect PII by scoring candidate spans with boosted trees, using only column expressions.

Strict patterns and their validators produce the base spans, which are always reported. Loose patterns add candidates
that may overlap: national phone formats, mistyped cards, obfuscated addresses, account and social security numbers.
The trees score these on format and context features, and a threshold calibrated per kind selects them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    exists,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from fleetloom.llm.boosting import BoostedTrees
from fleetloom.llm.corpus import alias_columns, deduplicate_by_key
from fleetloom.llm.spans import SpanFinder, drop_spans_within_base, find_spans
from fleetloom.operators.latest import keep_latest

MAX_EXAMPLES = 50_000
DIGITS = "0123456789"

# Keywords that typically precede each kind of PII, precede non-PII numbers, and follow quantities, respectively.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "from", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "ticket",
    "ref",
    "item",
    "build",
    "total",
    "page",
)
UNITS = (
    "km",
    "kg",
    "ms",
    "bytes",
    "eur",
    "usd",
    "euros",
    "dollars",
    "people",
    "units",
    "times",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, DIGITS, "0246813579"))
            .try_cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


_LOCAL = "[A-Za-z0-9._%+-]"
_WIDE_LOCAL = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_OPEN = r"(?<![\p{L}\p{N}])"
_CLOSE = r"(?![\p{L}\p{N}])"
_IBAN_PATTERN = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
FINDERS = (
    SpanFinder(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
        "@",
    ),
    SpanFinder(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        True,
        DIGITS,
        _has_valid_octets,
    ),
    SpanFinder("card", "[0-9](?:[ -]?[0-9])++", True, DIGITS, _is_card),
    SpanFinder("phone", r"\+[0-9][ ().0-9-]+[0-9]", True, "+", _is_phone),
    SpanFinder(
        "email",
        f"(?<!{_WIDE_LOCAL}){_WIDE_LOCAL}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
        needs=("@", "[at]", "(at)"),
    ),
    SpanFinder(
        "ip",
        r"(?=[0-9])(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
        needs=("[.]",),
    ),
    SpanFinder(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        needs=":",
    ),
    SpanFinder(
        "card",
        f"(?=[0-9]){_OPEN}[0-9]{{4}}(?:[ .-]?[0-9]{{3,6}}){{2,3}}{_CLOSE}",
        needs=DIGITS,
    ),
    SpanFinder(
        "phone",
        rf"(?=[+(0-9]){_OPEN}[+(]?[0-9][ ()./0-9-]{{5,20}}[0-9]{_CLOSE}",
        needs=DIGITS,
    ),
    SpanFinder(
        "ssn",
        f"(?=[0-9]){_OPEN}[0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}}{_CLOSE}",
        needs=DIGITS,
    ),
    SpanFinder("iban", f"(?=[A-Z]){_OPEN}{_IBAN_PATTERN}{_CLOSE}", needs=DIGITS),
)
KINDS = tuple(CONTEXT_KEYWORDS)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the per-kind minimum score at which a candidate is selected."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def train(
    annotated: DataFrame, precision: float = 0.97, max_examples: int = MAX_EXAMPLES
) -> PiiModel:
    """Fit a model to documents whose PII is annotated in ``spans``, as structs of kind, start and end.

    A candidate is positive if it exactly matches an annotated span. At most ``max_examples`` candidates are sampled by
    hash. A third of the documents are held out to calibrate, per kind, the lowest threshold that reaches ``precision``.
    A kind that never reaches it, or has no examples, yields only base spans.
    """
    annotated = deduplicate_by_key(annotated.select("doc_id", "text", "spans"))
    candidates = find_spans(
        annotated, [finder for finder in FINDERS if not finder.base]
    )
    kind = col("kind")
    start = col("start")
    end = col("end")
    features = _build_features()
    is_annotated = exists(
        "spans",
        lambda span: (span.kind == kind) & (span.start == start) & (span.end == end),
    )
    flags = {
        "positive": coalesce(is_annotated, lit(False)),
        "held_back": xxhash64("doc_id") % 3 == 0,
    }
    examples = candidates.join(annotated.drop("text"), "doc_id").select(
        xxhash64("doc_id", "finder", "start").alias("draw"),
        "kind",
        *alias_columns(flags | features),
    )
    sample = examples.orderBy("draw").take(max_examples)
    columns = {
        name: np.array([row[index] for row in sample])
        for index, name in enumerate(examples.columns)
    }
    labels, held_out = (columns[flag].astype(bool) for flag in flags)

    trees = BoostedTrees.fit(
        {name: columns[name][~held_out] for name in features}, labels[~held_out]
    )
    scores = trees.predict({name: columns[name] for name in features})
    kind_masks = ((name, held_out & (columns["kind"] == name)) for name in KINDS)
    return PiiModel(
        trees,
        {
            name: _select_threshold(scores[mask], labels[mask], precision)
            for name, mask in kind_masks
        },
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start``, ``end``, ``base`` and ``score``.

    Base spans score 1 and are all kept, even if they overlap. A selected candidate is added unless it lies inside a
    base span; among candidates with the same offsets, only the highest-scoring one is kept. The result can be passed to
    :func:`~fleetloom.llm.spans.redact`.

    Null and empty texts have no spans, and long texts are never truncated. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input gives empty output.
    """
    candidates = find_spans(deduplicate_by_key(docs.select("doc_id", "text")), FINDERS)
    span_cols = ["doc_id", "kind", "start", "end", "base"]
    featurised = drop_spans_within_base(
        candidates.select(*span_cols, *alias_columns(_build_features()))
    )
    scored = featurised.select(
        *span_cols,
        when(col("base"), 1.0).otherwise(model.trees.probability()).alias("score"),
    )
    threshold = _case_by_kind(
        {kind: lit(min_score) for kind, min_score in model.thresholds.items()}
    )
    selected = scored.filter(col("base") | (col("score") >= threshold))
    keyed = selected.withColumn("own_kind", when(col("base"), col("kind")))
    return keep_latest(
        keyed, ["doc_id", "start", "end", "own_kind"], ["score", "kind"]
    ).drop("own_kind")


def _case_by_kind(exprs_by_kind: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _keyword_pattern(words: tuple[str, ...]) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _build_features() -> dict[str, Column]:
    value = col("value")
    before = col("before")
    after = col("after")
    checks = {
        "email": value.rlike(r"\p{L}{2}$"),
        "ip": when(value.contains(":"), value.rlike("::|(?::[^:]+){7}")).otherwise(
            _has_valid_octets(value)
        ),
        "card": _is_card(value),
        "ssn": ~_extract_digits(value).rlike("^(?:000|666|9|...00)|0000$"),
        "iban": _passes_mod_97(value),
    }
    features = {f"is_{kind}": col("kind") == kind for kind in KINDS} | {
        "digits": length(_extract_digits(value)),
        "letters": regexp_count(value, lit(r"\p{L}")),
        "groups": regexp_count(value, lit("[0-9]+")),
        "first_group": length(regexp_extract(value, "[0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "[0-9]+", 0)),
        "dots": regexp_count(value, lit(r"\.")),
        "dashes": regexp_count(value, lit("-")),
        "bracketed": value.rlike(r"\([0-9]+\)"),
        "dialled": value.rlike(r"^\(?[+0]"),
        "dated": value.rlike("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"),
        "checks_out": coalesce(_case_by_kind(checks), lit(False)),
        "continues": before.rlike(r"[0-9)][ ./-]?\z") | after.rlike("^[ ./:-]?[0-9]"),
        "cue": _case_by_kind(
            {
                kind: before.rlike(_keyword_pattern(words))
                for kind, words in CONTEXT_KEYWORDS.items()
            }
        ),
        "counter_cue": before.rlike(
            _keyword_pattern(NEGATIVE_KEYWORDS) + r"[^0-9]{0,12}\z"
        ),
        "unit": after.rlike("^ ?" + _keyword_pattern(UNITS)),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the midpoint between the lowest positive example's score that meets ``precision`` and the next lower."""
    for cutoff in np.unique(scores[labels]):
        if labels[scores >= cutoff].mean() >= precision:
            return float(cutoff + scores[scores < cutoff].max(initial=0)) / 2
    return float("inf")
