"""Synthetic documents and reference implementations for testing the operators."""

import random
from itertools import combinations

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": ("th", "er", "on", "an", "ing", "st", "ea"),
    "bb": ("sch", "ung", "keit", "ü", "pf", "en", "zu"),
    "cc": ("ción", "ñ", "ado", "os", "que", "ra", "í"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "123 456",
    "\x00\ufeff",
    "😀 𝔘 日本語 テキスト",
    "é" * 300,
    "one\r\ntwo\x0bthree",
)


def generate_prose(seed: int, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark, texts):
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def make_edge_case_records() -> list[tuple]:
    """Return records covering edge-case texts, a duplicate row, a duplicate ID, null IDs and int64 boundary IDs."""
    id_edge_cases = [
        (20, generate_prose(1)),
        (20, generate_prose(1)),
        (20, generate_prose(2)),
        (None, generate_prose(3)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *id_edge_cases,
        (-(2**63), generate_prose(4)),
        (2**63 - 1, generate_prose(5)),
    ]


def reference_component_ids(ids: list, has_edge) -> list:
    """Return the minimum non-null ID in each row's connected component, using brute-force pairwise comparison."""
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
