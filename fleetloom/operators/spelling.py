"""Find each word's most frequent neighbour within edit distance 2, exactly and without pairwise comparison.

Two words are within edit distance 2 if and only if both can be written as ``head x middle y tail`` with the same head
(prefix), middle and tail (suffix), where each x and y is at most one character. Grouping by this three-part split key
therefore yields only true neighbours, and the best word in each group is a simple aggregate.

A word has a quadratic number of possible splits, but the head only needs to end where another word's prefix diverges,
and the tail only needs to start where another word's suffix diverges. These branch points leave few splits, even for
long words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from fleetloom.operators.joins import join_null_safe
from fleetloom.storage.workspace import materialize

# Prefixes are hashed in chunks, so that the cost is linear rather than quadratic in word length.
CHUNK_LENGTH = 64
# Block size at which pairwise comparison costs about as much as generating all of a word's split keys.
MAX_BLOCK_SIZE = 1000


def with_most_frequent_neighbour(words: DataFrame) -> DataFrame:
    """Add each word's most frequent ``neighbour`` and the edit ``distance`` to it.

    ``words`` must contain distinct, non-null ``word`` values and their ``frequency``. The neighbour is the most
    frequent word within Levenshtein distance 2, including the word itself. Ties go to the first in code point order.
    """
    words = materialize(words.select("word", "frequency"), "words")
    split_keys = _generate_split_keys(words).withColumn(
        "rank", struct((-col("frequency")).alias("rarity"), "word")
    )
    within_one_edit = col("one_edit")
    best_per_key = split_keys.groupBy("shape").agg(
        F.min("rank").alias("winner"),
        F.min(when(within_one_edit, col("rank"))).alias("close_winner"),
    )
    candidates = join_null_safe(split_keys, best_per_key, ["shape"]).groupBy(
        "word", "frequency"
    )
    best_per_word = candidates.agg(
        F.min("winner").alias("winner"),
        F.min(when(within_one_edit, col("close_winner"))).alias("close"),
    )
    distance_expr = "CASE winner.word WHEN word THEN 0 WHEN close.word THEN 1 ELSE 2 END AS distance"
    return best_per_word.selectExpr(
        "word", "frequency", "winner.word AS neighbour", distance_expr
    )


def find_similar_pairs(
    words: DataFrame, *group_cols: str, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Pair each non-null ``word`` with every ``other`` word within edit distance 2 that has the same ``group_cols``.

    Two edits leave at least one of a word's three segments intact, so the segments serve as blocking keys: a word is
    only compared with words that contain one of them. If more than ``crowd`` words share a segment, all words that
    contain it are joined on split keys instead. That generates many more rows per word but needs no comparisons, and
    finds the same pairs.
    """
    words = materialize(words.select(*group_cols, "word").dropna().distinct(), "words")
    index_segments = (
        _hash_candidate_segments(words.withColumn("size", length("word")), *group_cols)
        .filter("shift = 0")
        .drop("shift")
    )
    word_lengths = words.groupBy(*group_cols).agg(
        collect_set(length("word")).alias("sizes")
    )
    with_lengths = (
        join_null_safe(words, word_lengths, group_cols)
        if group_cols
        else words.crossJoin(word_lengths)
    )
    with_lengths = with_lengths.withColumn("size", explode("sizes")).filter(
        "length(word) - size BETWEEN 0 AND 2"
    )
    probe_segments = _hash_candidate_segments(with_lengths, *group_cols).drop("shift")
    oversized_blocks = materialize(
        index_segments.groupBy("third")
        .count()
        .filter(col("count") > crowd)
        .select("third"),
        "crowded",
    )

    pairs = (
        index_segments.join(oversized_blocks, "third", "left_anti")
        .join(probe_segments.withColumnRenamed("word", "other"), ["third", *group_cols])
        .filter(
            "(word < other OR length(word) < length(other)) AND levenshtein(word, other, 2) > 0"
        )
        .select(*group_cols, "word", "other")
    )
    if not oversized_blocks.isEmpty():
        pairs = pairs.union(
            _find_pairs_by_split_key(
                probe_segments.join(oversized_blocks, "third", "left_semi"), *group_cols
            )
        )
    return pairs.selectExpr(
        *group_cols, "stack(2, word, other, other, word) AS (word, other)"
    ).distinct()


def _hash_candidate_segments(words: DataFrame, *group_cols: str) -> DataFrame:
    """Hash each substring that could be an intact segment (``third``) of a similar word of length ``size``.

    The first segment is a prefix and the last is a suffix. If neither is intact, each contains one of the two edits, so
    the middle segment's ``shift`` is at most one character relative to either end. A hash collision can only add an
    extra comparison.
    """
    positions_expr = "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, longer) AS (part, shift)"
    start = "(size * part div 3)"
    end = "(size * (part + 1) div 3)"
    segment = expr(f"substr(word, {start} + shift + 1, {end} - {start})")
    return (
        words.selectExpr(*group_cols, "word", "size", "length(word) - size AS longer")
        .selectExpr("*", positions_expr)
        .filter("part <> 1 OR longer - shift <= 1")
        .select(
            *group_cols,
            "word",
            "shift",
            xxhash64(*group_cols, "size", "part", segment).alias("third"),
        )
    )


def _find_pairs_by_split_key(words: DataFrame, *group_cols: str) -> DataFrame:
    """Pair each word with every greater ``other`` word within edit distance 2. Cost scales with the number of pairs."""
    words = materialize(words.select(*group_cols, "word").distinct(), "crowded_words")
    split_keys = _generate_split_keys(words, *group_cols).select(
        *group_cols, "word", "shape"
    )
    pairs = split_keys.join(
        split_keys.withColumnRenamed("word", "other"), [*group_cols, "shape"]
    )
    return pairs.filter("word < other").select(*group_cols, "word", "other")


def _find_branch_points(words: DataFrame, *group_cols: str) -> DataFrame:
    """Return, per word, the prefix lengths (``heads``) and suffix lengths (``tails``) at which another word diverges.

    Words and their prefixes are shuffled as hashes. A collision can only add an extra split, which is harmless.
    """
    preceding_chunks = (
        Window.partitionBy("id", "forward")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = posexplode(
        regexp_extract_all("text", lit(f"(?s).{{0,{CHUNK_LENGTH}}}"), 0)
    ).alias("number", "piece")
    prefixes = (
        words.select(
            *group_cols,
            "word",
            xxhash64(*group_cols, "word").alias("id"),
            length("word").alias("length"),
        )
        .selectExpr(
            *group_cols,
            "id",
            "length",
            "stack(2, true, word, false, reverse(word)) AS (forward, text)",
        )
        .select(*group_cols, "id", "length", "forward", chunks)
        .filter(f"number * {CHUNK_LENGTH} <= length")
        .withColumn(
            "before", bit_xor(xxhash64("number", "piece")).over(preceding_chunks)
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(length(piece), {CHUNK_LENGTH - 1}))) AS inside",
        )
        .selectExpr(
            "id",
            "forward",
            f"number * {CHUNK_LENGTH} + inside AS size",
            f"xxhash64({', '.join([*group_cols, 'forward'])}, before, left(piece, inside)) AS stem",
            "substr(piece, inside + 1, 1) AS next",
        )
    )
    branching_prefixes = (
        prefixes.groupBy("stem")
        .agg(expr("min(xxhash64(next)) <> max(xxhash64(next)) AS forks"))
        .filter("forks")
    )
    return (
        join_null_safe(prefixes, branching_prefixes, ["stem"], "left_semi")
        .groupBy("id")
        .agg(
            expr("collect_set(size) FILTER (WHERE forward) AS heads"),
            expr("collect_set(size) FILTER (WHERE NOT forward) AS tails"),
        )
    )


def _generate_split_keys(words: DataFrame, *group_cols: str) -> DataFrame:
    """Generate each word's split keys (``shape``) at its branch points, plus the tail that leaves the middle empty.

    Words that share a split key flagged as ``one_edit`` are within edit distance 1.
    """
    return (
        words.withColumn("id", xxhash64(*group_cols, "word"))
        .join(_find_branch_points(words, *group_cols), "id", "left")
        .selectExpr(
            "*", "explode(array_union(coalesce(heads, array()), array(0))) AS head"
        )
        .selectExpr("*", "stack(4, 0, 0, 0, 1, 1, 0, 1, 1) AS (x, y)")
        .selectExpr("*", "length(word) - head - x - y AS rest")
        .selectExpr(
            "*", "explode(array_union(coalesce(tails, array()), array(rest))) AS tail"
        )
        .filter("tail BETWEEN 0 AND rest")
        .selectExpr(
            *words.columns,
            "y = 0 AND tail = rest AS one_edit",
            "array(left(word, head), substr(word, head + x + 1, rest - tail), right(word, tail)) AS shape",
        )
    )
