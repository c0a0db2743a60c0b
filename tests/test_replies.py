"""Tests for reply tree and reply graph operators against in-memory reference implementations."""

import random
from statistics import fmean

import numpy as np
import pytest

from pollmood.operators import replies
from pollmood.operators.authors import author_influence
from tests.support import assert_rows_equal, table

COMMENT_SCHEMA = "comment_id string, parent_id string, sentiment double, author string"


@pytest.fixture(scope="module")
def parents() -> dict[str, str | None]:
    """Map comment IDs to parent IDs: a long chain, broken links, cycles of several lengths and random replies."""
    rng = random.Random(2)
    parent_ids = {
        "chain0": "t3_p",
        "orphan": "t1_gone",
        "blank": None,
        "unprefixed": "chain0",
    }
    parent_ids |= {f"chain{n}": f"t1_chain{n - 1}" for n in range(1, 70)}
    for length in (1, 2, 11):
        parent_ids |= {
            f"ring{length}.{n}": f"t1_ring{length}.{(n + 7) % length}"
            for n in range(length)
        }
    for n in range(150):
        parent_ids[f"reply{n}"] = f"t1_{rng.choice([*parent_ids][-40:] + ['orphan'])}"
    return parent_ids


def trace_ancestors(parents, comment) -> tuple[list[str], bool]:
    """Return the path from a comment up through its ancestors, and whether it ends in a cycle."""
    path = [comment]
    while (parent_id := parents[path[-1]] or "").startswith("t1_") and parent_id[
        3:
    ] in parents:
        if parent_id[3:] in path:
            return path, True
        path.append(parent_id[3:])
    return path, False


def mood(comment: str) -> float:
    return random.Random(comment).uniform(-1, 1)


@pytest.fixture
def comments(spark, parents):
    return table(
        spark,
        COMMENT_SCHEMA,
        [(comment, parent, mood(comment), None) for comment, parent in parents.items()],
    )


def test_thread_roots_match_reference_traversal(comments, parents):
    def find_root(comment):
        path, has_cycle = trace_ancestors(parents, comment)
        return (
            (None, None, False)
            if has_cycle
            else (path[-1], len(path) - 1, parents[path[-1]] == "t3_p")
        )

    assert_rows_equal(
        replies.resolve_thread_roots(comments),
        [(comment, *find_root(comment)) for comment in parents],
    )


def test_subtree_sentiment_matches_reference_traversal(comments, parents, monkeypatch):
    monkeypatch.setattr(replies, "_CYCLE_BLOCK", 4)
    descendants = {comment: {} for comment in parents}
    for comment in parents:
        for distance, ancestor in enumerate(
            trace_ancestors(parents, comment)[0][1:], 1
        ):
            descendants[ancestor][comment] = distance
    expected = [
        (
            comment,
            len(subtree),
            max(subtree.values(), default=0),
            fmean(map(mood, subtree)) if subtree else None,
        )
        for comment, subtree in descendants.items()
    ]
    assert_rows_equal(replies.subtree_sentiment(comments), expected)


def test_influence_matches_pagerank_with_parallel_edges_and_dangling_node(spark):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("d", "a")]
    ignored_edges = [("a", "a"), ("e", "None"), (None, "a")]
    comments = []
    for n, (author, parent_author) in enumerate(edges + ignored_edges):
        comments += [
            (f"q{n}", "t3_p", 0.0, parent_author),
            (f"r{n}", f"t1_q{n}", 0.0, author),
        ]
    adjacency = np.array(
        [[edges.count((source, target)) for target in "abcd"] for source in "abcd"],
        float,
    )
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    influence = np.full(4, 0.25)
    for _ in range(5):
        influence = 0.15 / 4 + 0.85 * influence @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranked = author_influence(table(spark, COMMENT_SCHEMA, comments), iterations=5)
    assert_rows_equal(
        ranked, list(zip("abcd", adjacency.sum(axis=0), influence, strict=True))
    )
