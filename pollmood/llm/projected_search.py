"""Task-local approximate nearest neighbour search using a kd-tree over random projections (based on Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions. The Gaussian distribution is 2-stable, so a pair's projected
squared distance equals its true squared distance times a chi-square variable. Each query runs range searches with an
increasing radius and re-ranks the candidates using the original vectors. It stops once the radius is large enough
that, under the chi-square distribution, any vector as close as its k-th best has been found with the given confidence.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PAIRS_PER_PASS = 1024
_RING_GROWTH = 2
_FIRST_RING_COSINE = 0.99

# Squared distances below this threshold are floating-point error.
_FLOAT_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for `dof` degrees of freedom by bisection on the incomplete gamma series."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        powers = (dof / 2 + term for term in range(int(mid) + 100))
        cdf = sum(
            math.exp(power * math.log(mid / 2) - mid / 2 - math.lgamma(power + 1))
            for power in powers
        )
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Avoids matrix multiplication so that equal vectors give bit-identical results."""
    return np.einsum("ij,ij->i", left, right)


class KdTree:
    """A kd-tree over `points[rows]`, split at the median of the widest axis until leaves have at most `leaf_rows` rows.

    By default, each node stores the tight bounding box of its points. If `region` is given, the boxes partition that
    entire region instead, so unseen points also map to a leaf.
    """

    def __init__(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        leaf_rows: int = 128,
        region: tuple | None = None,
    ):
        self._rows, self._halves = rows, []
        self._box = low, high = region or (
            points[rows].min(axis=0),
            points[rows].max(axis=0),
        )
        if len(rows) > leaf_rows:
            axis = np.ptp(points[rows], axis=0).argmax()
            child_rows = np.array_split(rows[np.argsort(points[rows, axis])], 2)
            axis_mask = np.arange(points.shape[1]) == axis
            median = points[child_rows[1][0], axis]
            subregions = (low, np.where(axis_mask, median, high)), (
                np.where(axis_mask, median, low),
                high,
            )
            self._halves = [
                KdTree(points, child_rows[i], leaf_rows, region and subregions[i])
                for i in (0, 1)
            ]

    def leaves_within(
        self, centres: np.ndarray, squared_radii: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (matching query indices, leaf rows) for each leaf within the radius of any query in `query_idx`."""
        box_deltas = centres[query_idx] - centres[query_idx].clip(*self._box)
        query_idx = query_idx[
            _rowwise_dot(box_deltas, box_deltas) <= squared_radii[query_idx]
        ]
        if len(query_idx) and not self._halves:
            yield query_idx, self._rows
        elif len(query_idx):
            for child in self._halves:
                yield from child.leaves_within(centres, squared_radii, query_idx)


class _Vectors:
    """The ids, rescaled values and norms of a batch of embeddings with the same dimension."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(_rowwise_dot(self.values, self.values))


class _TopKCandidates:
    """Tracks the running top `k` candidates for each query by exact cosine similarity."""

    def __init__(self, queries: _Vectors, candidates: _Vectors, k: int):
        self._queries = queries
        self._candidates = candidates
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def verify(self, query_idx: np.ndarray, cand_idx: np.ndarray) -> None:
        queries = self._queries
        candidates = self._candidates
        k = self.scores.shape[1]
        products = _rowwise_dot(
            queries.values.take(query_idx, 0), candidates.values.take(cand_idx, 0)
        )
        scores = products / (queries.norms[query_idx] * candidates.norms[cand_idx])
        ids = candidates.ids[cand_idx]
        mask = (scores >= self.scores[query_idx, -1]) & (ids != queries.ids[query_idx])
        if mask.any():
            to_update = np.unique(query_idx[mask])
            group_keys = np.append(np.repeat(to_update, k), query_idx[mask])
            scores = np.append(self.scores[to_update], scores[mask])
            ids = np.append(self.ids[to_update], ids[mask])
            order = np.lexsort((ids, -scores, group_keys))
            top_k_idx = order[
                np.searchsorted(group_keys[order], to_update)[:, None] + np.arange(k)
            ]
            self.scores[to_update], self.ids[to_update] = (
                scores[top_k_idx],
                ids[top_k_idx],
            )

    def as_table(self) -> pa.Table:
        is_filled = np.isfinite(self.scores)
        query_ids = self._queries.ids[np.nonzero(is_filled)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self.ids[is_filled],
                "score": self.scores[is_filled],
            }
        )


class ProjectedSearch:
    """Approximate k-NN search that finds each true neighbour with probability at least `confidence`."""

    def __init__(self, projections: int = 12, confidence: float = 0.98, seed: int = 0):
        if projections < 1 or not 0 < confidence < 1:
            raise ValueError(
                "projections must be positive, and confidence must lie between 0 and 1"
            )
        self._projections, self._seed = projections, seed
        self._quantile = chi_square_quantile(confidence, projections)

    def project(self, table: pa.Table) -> np.ndarray:
        dims = table["embedding"].combine_chunks().value_lengths().to_numpy()
        points = np.empty((len(table), self._projections))
        for dim in np.unique(dims):
            vectors = _Vectors(table.filter(dims == dim))
            directions = np.random.default_rng(self._seed).standard_normal(
                (dim, self._projections)
            )
            points[dims == dim] = vectors.values @ directions / vectors.norms[:, None]
        return points

    def squared_radius(self, min_cosine: np.ndarray) -> np.ndarray:
        """Return the squared stopping radius in projected space for vectors with similarity at least `min_cosine`."""
        return self._quantile * (2 - 2 * min_cosine) + _FLOAT_TOLERANCE

    def run(self, queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
        """Return the top `k` candidates found per query, without searching for scores below the query's `bound`."""
        centres = self.project(queries)
        points = self.project(candidates)
        centres_sq = _rowwise_dot(centres, centres)
        points_sq = _rowwise_dot(points, points)
        max_r2 = 2 * (centres_sq + points_sq.max()) + _FLOAT_TOLERANCE
        tree = KdTree(points, np.arange(len(points)))
        top_k = _TopKCandidates(_Vectors(queries), _Vectors(candidates), k)

        active_queries = np.arange(len(queries))
        inner_r2 = np.full(len(queries), -np.inf)
        outer_r2 = self.squared_radius(np.full(len(queries), _FIRST_RING_COSINE))
        while len(active_queries):
            for query_idx, leaf in tree.leaves_within(
                centres, outer_r2, active_queries
            ):
                sq_dists = (
                    centres_sq[query_idx, None]
                    + points_sq[leaf]
                    - 2 * centres[query_idx] @ points[leaf].T
                )
                rows, cols = np.nonzero(
                    (sq_dists > inner_r2[query_idx, None])
                    & (sq_dists <= outer_r2[query_idx, None])
                )
                for i in range(0, len(rows), _PAIRS_PER_PASS):
                    top_k.verify(
                        query_idx[rows[i : i + _PAIRS_PER_PASS]],
                        leaf[cols[i : i + _PAIRS_PER_PASS]],
                    )
            stop_r2 = self.squared_radius(
                np.maximum(top_k.scores[:, -1], queries["bound"].to_numpy())
            )
            active_queries = active_queries[
                (outer_r2 < np.minimum(stop_r2, max_r2))[active_queries]
            ]
            inner_r2 = outer_r2
            outer_r2 = np.minimum(_RING_GROWTH * outer_r2, stop_r2)
        return top_k.as_table()
