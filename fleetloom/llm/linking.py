"""Verify candidate groups by exact Jaccard similarity and compute the connected components of matching texts.

Pairs are only materialized as matrices inside a task, which processes one tile of bounded size and returns a spanning
forest of the verified edges. A small group is a single tile. A large group is first partitioned into random tiles,
twice, which connects a large cluster of near-duplicates in linear time. If much of the group remains disconnected,
:mod:`~fleetloom.llm.screening` prunes the pairs that are provably below the threshold, also in linear time. All other
pairs not already within the largest component are compared tile by tile, so no match is missed at any group size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fleetloom.llm.hashing import run_start_mask
from fleetloom.llm.screening import estimate_exclusive_fractions
from fleetloom.llm.tasks import map_groups
from fleetloom.llm.union_find import (
    connected_components,
    find_component_roots,
    with_root,
)
from fleetloom.operators.joins import join_null_safe
from fleetloom.storage.workspace import Materializer, intermediates

BLOCK_BYTES = 1 << 20
# Per-member overhead added to the text size. Caps the members per block, and thus the matrix size, for short texts.
MEMBER_BYTES = 2048
# Random tiles only need to overlap, so they are smaller than blocks, whose size determines how often a text is shuffled.
RANDOM_TILES_PER_BLOCK = 4
MATRIX_CELLS = 1 << 21
# Up to this tile size, pairwise set intersection is faster than building matrices. Does not affect the result.
FEW_MEMBERS = 16
# Screening pays off above this many blocks outside a group's core (largest component). Does not affect the result.
FEW_BLOCKS = 4
ROUNDING = 1e-9
# Bit flags for skipping comparisons: a pair is skipped if both members share a flag. A member's side is its bitmask.
IN_CORE, LOOSE, SIDES = 1, 2, 4

Link = tuple[int, int]


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity criterion for matching two texts.

    ``spell`` tokenizes a batch of texts into arrays of 32-bit tokens, such as code points or word ids, and a shingle is
    ``width`` consecutive tokens. ``hashed`` returns the same shingle sets as hashes that are consistent across tasks.
    ``plausible`` is an optional prefilter that takes the sketches of a tile's members and returns a symmetric boolean
    mask of the pairs to verify.
    """

    spell: Callable[[Sequence[str]], list[np.ndarray]]
    width: int
    threshold: float
    hashed: Callable[[pa.Array], list[np.ndarray]]
    plausible: Callable[[Sequence[bytes]], np.ndarray] | None = None

    def links(self, tile: Iterable[tuple[int, str, bytes | None]]) -> Iterator[Link]:
        """Return edges that merge the components of matching members, given (current root, text, sketch) rows."""
        roots, texts, sketches = zip(*tile)
        pair_mask = (
            self.plausible(sketches)
            if self.plausible
            else np.ones((len(roots), len(roots)), bool)
        )
        verify = self._pair_by_pair if len(roots) <= FEW_MEMBERS else self._all_at_once
        return verify(roots, texts, pair_mask)

    def _pair_by_pair(
        self, roots: Sequence[int], texts: Sequence[str], pair_mask: np.ndarray
    ) -> Iterator[Link]:
        sets = shingle_sets(self.spell(texts), self.width)
        for i, j in combinations(range(len(sets)), 2):
            if roots[i] != roots[j] and pair_mask[i, j]:
                n_shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if (
                    n_shared / (len(sets[i]) + len(sets[j]) - n_shared)
                    >= self.threshold
                ):
                    yield roots[j], roots[i]
                    roots = [roots[i] if root == roots[j] else root for root in roots]

    def _all_at_once(
        self, roots: Sequence[int], texts: Sequence[str], pair_mask: np.ndarray
    ) -> Iterator[Link]:
        roots = np.array(roots)
        pair_mask &= roots[:, None] != roots
        if not len(active := np.flatnonzero(pair_mask.any(axis=1))):
            return
        sets = shingle_sets(self.spell([texts[i] for i in active]), self.width)
        sizes = np.array([len(elements) for elements in sets])
        n_shared = overlaps(sets)
        is_similar = n_shared / (sizes[:, None] + sizes - n_shared) >= self.threshold
        left, right = np.nonzero(is_similar & pair_mask[active][:, active])
        nodes, new_roots = find_component_roots(
            roots[active[left]], roots[active[right]]
        )
        yield from zip(
            nodes[nodes != new_roots].tolist(), new_roots[nodes != new_roots].tolist()
        )


def shingle_sets(token_arrays: Sequence[np.ndarray], width: int) -> list[np.ndarray]:
    """Encode each text's distinct shingles as collision-free integers. A text shorter than ``width`` is one shingle.

    Uses prefix doubling: the codes of two nearby n-grams are packed into the code of a longer one. Codes are first
    replaced by their dense ranks if packing would overflow.
    """
    offsets = list(
        accumulate((max(len(tokens), width) for tokens in token_arrays), initial=0)
    )
    codes, ngram_size = np.zeros(offsets[-1], np.uint64), 1
    for start, tokens in zip(offsets, token_arrays):
        codes[start : start + len(tokens)] = tokens + 1
    while ngram_size < width:
        step = min(ngram_size, width - ngram_size)
        base = int(codes.max()) + 1
        if base > 1 << 32:
            values, ranks = np.unique(codes, return_inverse=True)
            codes, base = ranks.astype(np.uint64), len(values)
        codes, ngram_size = codes[:-step] * base + codes[step:], ngram_size + step
    sorted_codes = (
        np.sort(codes[start : end - width + 1]) for start, end in pairwise(offsets)
    )
    return [values[run_start_mask(values)] for values in sorted_codes]


def overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, computed from an inverted index. The diagonal is 0."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
        order
    ]
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = set_ids[is_shared]
    value_ids = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)))
    chunk_size = max(MATRIX_CELLS // len(sets), 1)
    for chunk_start in range(0, value_ids[-1] + 1 if len(value_ids) else 0, chunk_size):
        start, end = np.searchsorted(value_ids, [chunk_start, chunk_start + chunk_size])
        incidence = np.zeros(
            (len(sets), value_ids[end - 1] - chunk_start + 1), np.float32
        )
        incidence[set_ids[start:end], value_ids[start:end] - chunk_start] = 1
        counts += incidence @ incidence.T
    np.fill_diagonal(counts, 0)
    return counts


def find_components_in_groups(
    members: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the :func:`~fleetloom.llm.union_find.connected_components` of matching items that share a group.

    ``members`` has distinct (``group``, ``id``) rows. ``items`` has one row per ``id`` with its ``text``, the text's
    size in ``bytes`` and a ``sketch``. Both are read several times and should be materialized.
    """
    with intermediates() as store:
        weighted = members.join(
            items.select("id", (col("bytes") + MEMBER_BYTES).alias("weight")), "id"
        )
        n_tiles = _blocks(
            F.sum("weight"), count("*"), block_bytes // RANDOM_TILES_PER_BLOCK
        )
        tile_counts = weighted.groupBy("group").agg(n_tiles.alias("tiles"))
        members = store(join_null_safe(weighted, tile_counts, ["group"]), "members")

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            tile_items = tiles.join(items, "id").select(
                "group", "row", "column", "root", "text", "sketch"
            )
            return map_groups(
                tile_items,
                ["group", "row", "column"],
                similarity.links,
                "id long, root long",
            )

        roots = connected_components(verify_tiles(_assign_random_tiles(members)))
        large_groups = members.filter("tiles > 1")
        if large_groups.isEmpty():
            return roots
        candidates = _prune_members(
            store(with_root(large_groups, roots), "placed"),
            items,
            similarity,
            block_bytes,
            store,
        )
        return connected_components(
            verify_tiles(_remaining_tiles(candidates, block_bytes)).unionByName(roots)
        )


def _blocks(weight: Column, members: Column, block_bytes: int) -> Column:
    """Return the block count for this total weight, capped so that blocks hold a few members even for huge texts."""
    return least(ceil(weight / block_bytes), ceil(members / 4))


def _assign_random_tiles(members: DataFrame) -> DataFrame:
    rounds = when(col("tiles") > 1, array(lit(0), lit(1))).otherwise(array(lit(0)))
    replicated = members.withColumn("row", explode(rounds))
    return replicated.withColumns(
        {"column": pmod(xxhash64("row", "group", "id"), "tiles"), "root": col("id")}
    )


def _component_weights(members: DataFrame) -> DataFrame:
    return members.groupBy("group", "root").agg(F.sum("weight").alias("weight"))


def _prune_members(
    members: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    block_bytes: int,
    store: Materializer,
) -> DataFrame:
    """Keep the members that may have further matches in their group. Two ``loose`` members have no new match together."""
    needs_screening = F.sum("weight") - F.max("weight") > FEW_BLOCKS * block_bytes
    groups = (
        _component_weights(members)
        .groupBy("group")
        .agg(needs_screening.alias("crowded"))
    )
    if groups.filter("crowded").isEmpty():
        return members.withColumn("loose", lit(False))
    members = join_null_safe(members, groups, ["group"])
    items_to_screen = (
        members.filter("crowded")
        .select("id", "root")
        .distinct()
        .join(items.drop("sketch"), "id")
    )
    members = members.join(
        estimate_exclusive_fractions(
            store(items_to_screen, "crowd"), similarity.hashed
        ),
        "id",
        "left",
    )
    exclusive = when(col("crowded"), col("private") - ROUNDING).otherwise(0)
    threshold = similarity.threshold
    candidates = members.filter(exclusive <= 1 - threshold).withColumn(
        "loose", exclusive > (1 - threshold) / (1 + threshold)
    )
    return store(candidates, "hopeful")


def _remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign tiles covering every pair in a group, unless both members are ``loose`` or in its largest component.

    Each ``side`` (flag bitmask) of a group is hash-partitioned into its own blocks. A tile is a pair of blocks whose
    sides have no flag in common.
    """
    cores = (
        _component_weights(members)
        .groupBy("group")
        .agg(F.max(struct("weight", "root"))["root"].alias("core"))
    )
    side = (col("root") == col("core")).cast("int") * IN_CORE + col("loose").cast(
        "int"
    ) * LOOSE
    members = join_null_safe(members, cores, ["group"]).withColumn("side", side)
    sides = members.groupBy("group", "side").agg(
        _blocks(F.sum("weight"), count("*"), block_bytes).alias("blocks")
    )
    layouts = sides.groupBy("group").agg(
        map_from_entries(collect_list(struct("side", "blocks"))).alias("layout")
    )

    block_id = pmod(xxhash64("id"), col("layout")[col("side")]) * SIDES + col("side")
    side_pairs = join_null_safe(members, layouts, ["group"]).select(
        "group",
        "id",
        "root",
        "side",
        block_id.alias("own"),
        explode("layout").alias("other_side", "blocks"),
    )
    other_block_id = explode(
        sequence("other_side", col("blocks") * SIDES - 1, lit(SIDES))
    )
    block_pairs = (
        side_pairs.filter("side & other_side = 0")
        .withColumn("other", other_block_id)
        .filter("own <> other")
    )
    return block_pairs.withColumns(
        {"row": least("own", "other"), "column": greatest("own", "other")}
    )
