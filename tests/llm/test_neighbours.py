import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pollmood.llm import queries
from pollmood.llm.neighbours import NeighbourIndex
from pollmood.llm.projected_search import KdTree, ProjectedSearch, chi_square_quantile
from tests.support import assert_rows_equal, rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, vectors: dict, query_ids, k: int) -> float:
    """Validate the ranks and scores, then return recall@k against an exact cosine search."""
    unit_vectors = {
        vec_id: np.array(values) / np.linalg.norm(values)
        for vec_id, values in vectors.items()
    }
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in sorted(query_ids) for rank in range(1, k + 1)
    ]
    hits = 0
    for query in query_ids:
        exact_scores = {
            vec_id: vector @ unit_vectors[query]
            for vec_id, vector in unit_vectors.items()
            if vec_id != query
        }
        returned_scores = {
            vec_id: score
            for query_id, _, vec_id, score in neighbours
            if query_id == query
        }
        assert list(returned_scores.values()) == pytest.approx(
            sorted(map(exact_scores.get, returned_scores), reverse=True), abs=1e-12
        )
        hits += len(
            returned_scores.keys() & sorted(exact_scores, key=exact_scores.get)[-k:]
        )
    return hits / len(neighbours)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 5, 4.351), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


def test_kd_tree_finds_all_points_within_radius_and_prunes_most_others():
    points = np.random.default_rng(0).random((20_000, 3))
    leaves = KdTree(points, np.arange(len(points))).leaves_within(
        points[:1], np.array([0.01]), np.array([0])
    )
    candidates = {row for _, leaf in leaves for row in leaf}
    assert (
        set(np.flatnonzero(((points - points[0]) ** 2).sum(axis=1) <= 0.01))
        <= candidates
    )
    assert len(candidates) < len(points) / 5


def test_recall_tracks_confidence_across_cells_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).standard_normal((3000, 32)).tolist())
    )
    vectors_df = table(spark, VECTOR_SCHEMA, vectors.items())
    query_df = vectors_df.filter("vec_id % 50 = 0")
    query_ids = range(0, 3000, 50)
    partitioned_result = NeighbourIndex(vectors_df, cell_rows=700).nearest(
        query_df, 5, block_rows=25
    )
    assert compute_recall(rows(partitioned_result), vectors, query_ids, 5) >= 0.97
    low_confidence_result = NeighbourIndex(
        vectors_df, ProjectedSearch(confidence=0.5)
    ).nearest(query_df, 5)
    assert (
        0.45
        <= compute_recall(rows(low_confidence_result), vectors, query_ids, 5)
        <= 0.8
    )


def test_query_in_tight_cluster_probes_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(2)
    probe_counts = []
    original_search_cells = NeighbourIndex._search_cells

    def search_cells_spy(index, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search_cells(index, probes_df, *args)

    monkeypatch.setattr(NeighbourIndex, "_search_cells", search_cells_spy)
    clustered_points = rng.standard_normal((100, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.02, (4000, 32)
    )
    vectors = dict(enumerate(clustered_points.tolist()))
    vectors_df = table(spark, VECTOR_SCHEMA, vectors.items())
    neighbours_df = NeighbourIndex(vectors_df, cell_rows=128).nearest(
        vectors_df.filter("vec_id % 100 = 0"), 5
    )
    assert compute_recall(rows(neighbours_df), vectors, range(0, 4000, 100), 5) >= 0.97
    assert sum(probe_counts) < 40 * 4


def test_nearest_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_records = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [1e300, 0]),
        (2, [1e-300, 0]),
        (4, [-2, 0]),
        (5, [0, 1]),
        (5, [0, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [
            *valid_records,
            *enumerate(invalid_vectors, 10),
            (None, [1, 0]),
            (20, [1, 0, 0]),
        ],
    )
    vectors_df = vectors_df.selectExpr("*", "'x' AS score", "1 AS shard")
    neighbours_df = NeighbourIndex(vectors_df).nearest(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert_rows_equal(
        neighbours_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 5, 0.0), (0, 4, 4, -1.0)]
    )


def test_nearest_breaks_ties_by_smallest_id(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(n, [0.1, 0.7, -0.3, 0.9, 0.2]) for n in range(1000)]
    )
    neighbours_df = NeighbourIndex(vectors_df, cell_rows=400).nearest(
        vectors_df.filter("vec_id IN (1, 999)"), 3
    )
    assert [vec_id for _, _, vec_id, _ in rows(neighbours_df)] == [0, 2, 3, 0, 1, 2]


def test_nearest_embeddings_query_meets_recall_target(spark, generated_tables):
    records = pq.read_table(f"{generated_tables}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in records}
    neighbours = rows(queries.nearest_embeddings(spark, generated_tables))
    assert (
        compute_recall(
            neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
        )
        >= 0.9
    )
