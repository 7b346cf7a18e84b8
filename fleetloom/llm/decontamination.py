"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton (Aho and Corasick 1975).

The automaton consumes one normalised word per step, and its patterns are the word n-grams of all benchmark items. Each
text is scanned once, map-side, without a shuffle. Word offsets are mapped to character offsets only for matching texts.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    regexp_count,
    sha2,
)

from fleetloom.functions.text import quote_name
from fleetloom.llm.corpus import sanitize_text, with_joined_results, with_results
from fleetloom.llm.tasks import map_values
from fleetloom.operators.ordered import running_sum_scan, apply_window_scans
from fleetloom.storage.workspace import materialize, materialized

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NORMALISATION_TABLE = bytes(
    code if re.match(WORD_PATTERN, chr(code)) else ord(" ") for code in range(256)
).lower()

WORDS_PER_AUTOMATON = 400_000
# Transitions are searched linearly, so one symbol per word would make each step O(vocabulary size).
ALPHABET_SIZE = 64
RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans")
MATCH_TYPE = "struct<first_word: int, end_word: int, item_id: string>"
SCAN_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: int, end: int>>, "
    f"matches array<{MATCH_TYPE}>"
)

BenchmarkItem = tuple[str | None, str]


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_words: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Match each document against the benchmark, adding ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    Patterns are n-grams of ``window`` words from one of an item's ``fields``, such as its question or answer; a shorter
    field is a single pattern. Matching lowercases A-Z and ignores which ASCII characters separate the words. ``n_hit``
    counts the words covered by a match. ``item_ids`` lists the matched items as sorted strings, and ``spans`` gives the
    matched ranges as end-exclusive code point offsets into the original text.

    At most ``automaton_words`` benchmark words, plus one field, are collected and broadcast at a time. A larger
    benchmark is split into chunks with one corpus scan each, which gives the same result.

    Null and empty texts have no words, in both documents and items, and long texts are never truncated. An item with a
    null ``item_id`` still matches but isn't listed; duplicate items are listed once. Results depend only on a row's
    text, so duplicate rows and rows with a null ``doc_id`` are retained. Other columns pass through unless a result
    column has the same name. An empty benchmark produces no matches.
    """
    spark, match_dfs = docs.sparkSession, []
    texts_df = docs.select("doc_id", "text")
    chunks = _chunk_benchmark(benchmark_df, fields, automaton_words)
    chunk = next(chunks, [])
    for next_chunk in chunks:
        scanned_df = texts_df.select(
            "doc_id",
            _text_digest().alias("digest"),
            _scan(spark, chunk, window).matches.alias("found"),
        )
        match_dfs.append(materialize(scanned_df.filter("size(found) > 0"), "matches"))
        chunk = next_chunk
    if not match_dfs:
        return with_results(docs, _scan(spark, chunk, window), *RESULT_COLUMNS)

    grouped_matches = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "digest")
    prior_matches_df = grouped_matches.agg(
        flatten(collect_set("found")).alias("earlier")
    )
    final_scan = _scan(spark, chunk, window, col("earlier"))
    return with_joined_results(
        docs,
        prior_matches_df,
        final_scan,
        *RESULT_COLUMNS,
        also_by={"digest": _text_digest()},
    )


class BenchmarkScanner:
    """Aho-Corasick matcher for a set of benchmark items.

    Benchmark words share ``ALPHABET_SIZE`` symbols and all other words map to 0, so matches are verified word for word.
    """

    def __init__(self, items: Iterable[BenchmarkItem], window: int) -> None:
        self.symbols: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(
            ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE
        )
        item_ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            words = _tokenise(text)
            symbols = tuple(
                self.symbols.setdefault(word, len(self.symbols) % ALPHABET_SIZE + 1)
                for word in words
            )
            for start in range(max(len(words) - window + 1, 1) if words else 0):
                self.automaton.add_word(symbols[start : start + window])
                item_ids_by_pattern[b" ".join(words[start : start + window])].add(
                    item_id
                )
        self.owners = {
            pattern: tuple(item_ids)
            for pattern, item_ids in item_ids_by_pattern.items()
        }
        self.automaton.make_automaton()

    def scan(self, text: str, prior_matches: list[dict] | None = None) -> tuple:
        """Scan ``text`` and return a ``SCAN_SCHEMA`` row, merging in ``prior_matches`` from other benchmark chunks."""
        words = _tokenise(text)
        intervals_by_item = defaultdict(list)
        for match in prior_matches or ():
            intervals_by_item[match["item_id"]].append(
                (match["first_word"], match["end_word"])
            )
        if self.symbols and words:
            for last_index, length in self.automaton.iter(
                tuple(map(self.symbols.get, words, repeat(0)))
            ):
                start, end = last_index + 1 - length, last_index + 1
                for item_id in self.owners.get(b" ".join(words[start:end]), ()):
                    intervals_by_item[item_id].append((start, end))
        if not intervals_by_item:
            return len(words), 0, [], [], []

        matches = [
            (*interval, item_id)
            for item_id, intervals in intervals_by_item.items()
            for interval in _merge_intervals(intervals)
        ]
        hit_intervals = _merge_intervals((start, end) for start, end, _ in matches)
        word_spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
        spans = [
            (word_spans[start][0], word_spans[end - 1][1])
            for start, end in hit_intervals
        ]
        return (
            len(words),
            sum(end - start for start, end in hit_intervals),
            sorted(intervals_by_item.keys() - {None}),
            spans,
            matches,
        )


@dataclass
class _BenchmarkChunk:
    """Benchmark items to broadcast. Workers cache broadcasts across tasks, so each builds the automaton only once."""

    items: list[BenchmarkItem]
    window: int

    @cached_property
    def scanner(self) -> BenchmarkScanner:
        return BenchmarkScanner(self.items, self.window)


def _tokenise(text: str) -> list[bytes]:
    return text.encode().translate(NORMALISATION_TABLE).split()


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _text_digest() -> Column:
    return sha2(sanitize_text(), 256)


def _scan(
    spark: SparkSession, items: list[BenchmarkItem], window: int, *prior_matches: Column
) -> Column:
    broadcast_chunk = spark.sparkContext.broadcast(_BenchmarkChunk(items, window))
    return map_values(
        lambda: broadcast_chunk.value.scanner.scan,
        SCAN_SCHEMA,
        sanitize_text(),
        *prior_matches,
    )


def _chunk_benchmark(
    benchmark_df: DataFrame, fields: Sequence[str], words_per_chunk: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield the item texts in chunks, split where the running word count exceeds a multiple of ``words_per_chunk``."""
    text = explode(array(*(sanitize_text(quote_name(field)) for field in fields)))
    texts_df = benchmark_df.select(
        col("item_id").cast("string"), text.alias("text"), lit(0).alias("all")
    )
    scans = {"words": running_sum_scan(regexp_count("text", lit(WORD_PATTERN)))}
    cumulative_df = apply_window_scans(
        texts_df, "all", ["item_id", "text"], scans
    ).filter("words > 0")
    with materialized(
        cumulative_df.withColumn("part", ceil(col("words") / words_per_chunk)),
        "benchmark",
    ) as chunked_df:
        for chunk_id in range(1, (chunked_df.agg(F.max("part")).first()[0] or 0) + 1):
            if (
                items := chunked_df.filter(col("part") == chunk_id)
                .select("item_id", "text")
                .collect()
            ):
                yield [tuple(item) for item in items]
