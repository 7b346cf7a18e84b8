"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Mapping
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SYLLABLES = [
    "ka",
    "lo",
    "mir",
    "tes",
    "un",
    "va",
    "pré",
    "zo",
    "dha",
    "ßi",
    "ne",
    "qu",
    "fy",
    "gro",
    "wi",
    "bex",
]
# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "id",
    "row",
    "results",
    "kept",
    "starts",
    "size",
    "group",
    "others",
    "copies",
    "cuts",
    "_rows",
    "a.b`c",
)


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    return " ".join(words(random, count))


def edited(random: Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in random.sample(range(len(tokens)), num_edits):
        tokens[index] = words(random, 1)[0]
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, spread across several partitions."""
    return make_docs(spark, enumerate(texts)).repartition(3)


def make_docs(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_colliding_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in (*COLLIDING_COLUMNS, *extra_columns)
        ),
    )


def assert_passed_through(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def reference_component_roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_jaccard_components(sets: Mapping) -> dict:
    """Map each key to the smallest key in its connected component, linking all pairs with Jaccard similarity >= 0.8."""
    pairs = combinations(
        ((key, elements) for key, elements in sets.items() if elements), 2
    )
    return reference_component_roots(
        sets,
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if 180 * len(a & b) >= 80 * (len(a) + len(b))
        ),
    )
