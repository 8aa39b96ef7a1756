"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.session import create_small_df

_SYLLABLES = "ba ce di fo gu ha ki lo mu ne po qua ri su ta vé wo xu yö zen".split()
INSULTS = ("grobnik", "snarfle", "twerkel", "blatznik", "dröhmel")

# Names the operators use for intermediate and output columns, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "version",
    "deleted",
    "pieces",
    "tile",
    "component",
    "count",
    "kept",
    "score",
    "size",
    "bucket",
    "block",
    "kind",
    "mentions",
    "toxic",
    "weight",
    "page",
    "rank",
    "_slice",
    "a.b",
)


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` synthetic words from random syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def random_toxic_text(rng: random.Random, word_count: int) -> str:
    """Generate random text with three synthetic insults mixed in."""
    words = random_words(rng, word_count) + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
