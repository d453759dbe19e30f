"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket component_id copies copy count kept n_words order path place row score shard"
    " size slot start taken vertex version with.dot"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return rows.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random synthetic words mixed with common stop words."""
    syllables = (
        "an ber co dia el fu gor hi is ju ka lé mon ñu or pa qui ra sto tü".split()
    )
    stop_words = "the of and a to in is".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(1, 5)))

    return [generate_word() for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited[position] = f"edit{rng.randrange(10**6)}"
    return edited


def make_edge_case_documents(start_id: int) -> list[tuple]:
    """Build rows with null or duplicate IDs, null, empty or long texts, and unusual characters."""
    rng = random.Random(start_id)
    duplicate_text = " ".join(generate_words(rng, 70))
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "ONE",
        "  Two\x00 words here \n",
        "ÉCOLE École 漢字 🙂",
        "x" * 100_000,
        " ".join(generate_words(rng, 150_000)),
        "la " * 5_000,
    ]
    return [
        *enumerate(texts, start_id),
        *[(start_id + 50, duplicate_text)] * 3,
        (start_id + 50, " ".join(generate_words(rng, 70))),
        (None, duplicate_text),
        (None, " ".join(generate_words(rng, 70))),
        (None, None),
    ]


def find_connected_components(
    num_vertices: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest vertex in each vertex's connected component, using union-find."""
    parents = list(range(num_vertices))

    def find_root(vertex: int) -> int:
        while parents[vertex] != vertex:
            parents[vertex] = vertex = parents[parents[vertex]]
        return vertex

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(vertex) for vertex in range(num_vertices)]
