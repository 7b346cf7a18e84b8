"""Find and redact text spans using only column expressions.

A span has a ``doc_id``, a ``kind``, and a ``start`` and exclusive ``end`` in code points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    element_at,
    encode,
    exists,
    format_string,
    lag,
    left,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetloom.llm.corpus import (
    let,
    alias_columns,
    deduplicate_by_key,
    sanitize_text,
    with_joined_results,
)

CONTEXT_CHARACTERS = 40
UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanFinder:
    """Detects spans of one ``kind``: the leftmost, non-overlapping matches of a Java regex that pass ``valid``.

    The pattern must not match the empty string. Use possessive quantifiers and a leading lookbehind so that very long
    runs of matching characters take linear time and don't overflow the stack. ``base`` spans are always reported,
    regardless of other matches. ``needs`` is an optional cheap prefilter: texts that contain none of its substrings
    can't match and are skipped.
    """

    kind: str
    pattern: str
    base: bool = False
    needs: Sequence[str] = ()
    valid: Callable[[Column], Column] | None = None


def find_spans(docs: DataFrame, finders: Sequence[SpanFinder]) -> DataFrame:
    """Return all spans with their ``finder`` index, ``base`` flag, ``value``, and ``before`` and ``after`` context.

    The context is up to ``CONTEXT_CHARACTERS`` on either side and may include other matches.

    ``doc_id`` must be unique. Spark doesn't report match offsets, so they are computed as a running sum of match and
    gap lengths. Only matches and their context are shuffled, and the result is partitioned by ``doc_id``.
    """
    text = col("text")

    def split_into_segments(finder: SpanFinder) -> Column:
        matches = regexp_extract_all(text, lit(finder.pattern), 0).alias("value")
        gaps = split(text, finder.pattern).alias("gap")
        may_match = exists(
            lit(list(finder.needs) or [""]), lambda substring: text.contains(substring)
        )
        return when(may_match & text.rlike(finder.pattern), arrays_zip(gaps, matches))

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    by_finder = texts.select(
        "doc_id",
        posexplode(array(*map(split_into_segments, finders))).alias("finder", "pieces"),
    )
    segments = by_finder.select(
        "doc_id", "finder", posexplode("pieces").alias("place", "piece")
    )
    gap = col("piece.gap")
    context_size = lit(CONTEXT_CHARACTERS)
    gap_cols = {
        "skipped": length(gap),
        "closing": right(gap, context_size),
        "opening": left(gap, context_size),
    }
    segments = segments.select(
        "doc_id", "finder", "place", "piece.value", *alias_columns(gap_cols)
    ).repartition("doc_id")

    value = col("value")
    finder_index = col("finder")
    segment_window = Window.partitionBy("doc_id", "finder").orderBy("place")
    end = F.sum(col("skipped") + length(value)).over(segment_window)
    # Matches are never empty, so the context covers at most CONTEXT_CHARACTERS segments.
    tail = right(concat("closing", value), context_size)
    head = left(concat_ws("", "opening", value), context_size)
    preceding = collect_list(tail).over(
        segment_window.rowsBetween(-CONTEXT_CHARACTERS, -1)
    )
    following = collect_list(head).over(
        segment_window.rowsBetween(1, CONTEXT_CHARACTERS)
    )
    span_cols = {
        "before": right(concat_ws("", preceding, "closing"), context_size),
        "kind": lit([finder.kind for finder in finders])[finder_index],
        "start": end - length(value),
        "end": end,
        "base": lit([finder.base for finder in finders])[finder_index],
        "after": left(concat_ws("", following), context_size),
    }
    is_valid = when(value.isNull(), False)
    for index, finder in enumerate(finders):
        is_valid = (
            is_valid.when(finder_index == index, finder.valid(value))
            if finder.valid
            else is_valid
        )
    return segments.select(
        "doc_id", "finder", "value", *alias_columns(span_cols)
    ).filter(is_valid.otherwise(True))


def drop_spans_within_base(spans: DataFrame) -> DataFrame:
    """Drop non-base spans that are fully contained in a base span."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    max_base_end = F.max(when(col("base"), col("end")).otherwise(0)).over(doc_window)
    return (
        spans.withColumn("covered_to", max_base_end)
        .filter("base OR `end` > covered_to")
        .drop("covered_to")
    )


def with_overlap_group(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``stretch``, a group number shared by overlapping spans, per document and ``partition_cols``."""
    span_window = Window.partitionBy("doc_id", *partition_cols).orderBy(
        "start", desc("end"), "kind"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "stretch", coalesce(col("start") >= prev_max_end, lit(True)).cast("int")
    )
    return flagged.withColumn("stretch", F.sum("stretch").over(span_window))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, and add ``n_redacted``.

    Overlapping spans are merged and labelled with the kind of the first. Null texts stay null. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest text. Other columns pass
    through.
    """
    first_kind = min_by("kind", struct("start", -col("end"), "kind"))
    aggregations = {
        "start": F.min("start"),
        "end": F.max("end"),
        "label": format_string("[%S]", first_kind),
    }
    merged_spans = (
        with_overlap_group(spans)
        .groupBy("doc_id", "stretch")
        .agg(*alias_columns(aggregations))
    )
    prev_end = lag("end", default=0).over(Window.partitionBy("doc_id").orderBy("start"))
    redactions = sort_array(collect_list(struct("start", "end", "label", "resumed")))
    per_document = (
        merged_spans.withColumn("resumed", prev_end)
        .groupBy("doc_id")
        .agg(redactions.alias("cuts"))
    )

    # UTF-32 allows constant-time indexing, whereas every UTF-8 substring call scans from the start of the text.
    def apply_redactions(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_units = F.substring(
                utf32_text, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            return decode(concat(lit(UTF32_BOM), code_units), "UTF-32")

        replaced = transform(
            "cuts",
            lambda span: concat(slice_text(span.resumed, span.start), span.label),
        )
        return concat(
            array_join(replaced, ""),
            slice_text(element_at("cuts", -1)["end"], length(utf32_text) / 4),
        )

    text = when(col("cuts").isNull(), col("text")).otherwise(
        let(encode(sanitize_text(), "UTF-32"), apply_redactions)
    )
    results = struct(
        text.alias("text"), coalesce(array_size("cuts"), lit(0)).alias("n_redacted")
    )
    return with_joined_results(
        deduplicate_by_key(docs), per_document, results, "text", "n_redacted"
    )
