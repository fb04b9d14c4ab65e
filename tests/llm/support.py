"""Synthetic corpus helpers and brute-force reference implementations for operator tests."""

from __future__ import annotations

import random
import string
from collections.abc import Mapping, Set
from itertools import combinations

from airlag.sources.local import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "node",
    "root",
    "bucket",
    "words",
    "line",
    "key",
    "document_key",
    "size",
    "a.b",
)


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    letters = string.ascii_lowercase + "éß語"
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), generate_random_words(rng, n_edits)
    ):
        edited_words[index] = word
    return edited_words


def shingles(items, width: int) -> set:
    starts = range(max(len(items) - width, 0) + 1) if items else ()
    return {tuple(items[start : start + width]) for start in starts}


def brute_force_components(sets: Mapping[object, Set], threshold_pct: int = 80) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    components = {key: {key} for key in sets}
    for a, b in combinations(sets, 2):
        n_common = len(sets[a] & sets[b])
        if n_common and 100 * n_common >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - n_common
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}
