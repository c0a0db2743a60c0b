"""Approximate nearest neighbour search by cosine similarity, using a distributed kd-tree over random projections.

The top levels of the tree partition the projected space into cells, and tasks build the subtree for each cell. A query
first searches its home cell. The k-th best score there sets the radius of its chi-square stopping test, and only the
cells within that radius are searched next. See `projected_search` for the test.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pollmood.llm.projected_search import KdTree, ProjectedSearch
from pollmood.operators.ordering import top_per_group
from pollmood.sources.scratch import ScratchTable, materialize

_SAMPLES_PER_CELL = 64
_MATCH_SCHEMA = "query_id long, vec_id long, score double"

Batches = Iterator[pa.RecordBatch]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        vectors.filter(is_valid)
        .select(F.col("vec_id").cast("long"), "embedding")
        .distinct()
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), num_partitions)


def _explode_partition_ids(num_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_partitions - 1))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _project(search: ProjectedSearch, batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {
                "point": pa.array(
                    search.project(pa.table(batch)).tolist(), pa.list_(pa.float64())
                )
            }
        )


def _assign_home_cells(
    search: ProjectedSearch, top_tree: KdTree, batches: Batches
) -> Batches:
    """Assign each vector to the cell that contains it. A cell's id is the largest sample index in that cell."""
    for batch in batches:
        cells = np.empty(len(batch), np.int32)
        row_indices = np.arange(len(batch))
        for member_indices, sample_indices in top_tree.leaves_within(
            search.project(pa.table(batch)), np.zeros(len(batch)), row_indices
        ):
            cells[member_indices] = sample_indices.max(initial=0)
        yield batch.drop_columns("cell").append_column("cell", pa.array(cells))


def _find_candidate_cells(
    search: ProjectedSearch, top_tree: KdTree, batches: Batches
) -> Batches:
    """Emit each query once per non-home cell that may contain a vector scoring at least the query's `bound`."""
    for batch in batches:
        centres = search.project(pa.table(batch))
        radii = search.squared_radius(batch["bound"].to_numpy())
        for query_indices, sample_indices in top_tree.leaves_within(
            centres, radii, np.arange(len(batch))
        ):
            cell = sample_indices.max(initial=0)
            probes = batch.take(
                query_indices[batch["cell"].to_numpy()[query_indices] != cell]
            )
            yield probes.drop_columns("cell").append_column(
                "cell", pa.array(np.full(len(probes), cell, np.int32))
            )


class NeighbourIndex:
    """An index over all `vec_id` and `embedding` rows of a table, partitioned into cells of up to about `cell_rows`.

    Only the top of the tree is fitted to a sample (at most `max_sample` rows), so sampling affects only cell balance.
    An oversized cell, such as one containing a very common vector, is sharded across tasks.

    Rows are deduplicated. Indexed rows and queries are both dropped if the id is null, or if the vector is null, zero
    or has a null or non-finite component.
    """

    def __init__(
        self,
        vectors: DataFrame,
        search: ProjectedSearch | None = None,
        cell_rows: int = 16384,
        max_sample: int = 500_000,
    ):
        self._search = search or ProjectedSearch()
        self._cell_rows = cell_rows
        with ScratchTable(_filter_valid_vectors(vectors)) as valid_vectors:
            sample_interval = max(
                cell_rows // _SAMPLES_PER_CELL,
                math.ceil(valid_vectors.count() / max_sample),
                1,
            )
            sampled = valid_vectors.filter(
                _hash_partition_id(F.lit(sample_interval)) == 0
            )
            projected = sampled.mapInArrow(
                partial(_project, self._search), "point array<double>"
            ).limit(max_sample)
            points = np.array(sorted(projected.toArrow()["point"].to_pylist()))
            self._top = KdTree(
                points,
                np.arange(len(points)),
                _SAMPLES_PER_CELL,
                region=(-np.inf, np.inf),
            )
            self._rows = materialize(self._in_own_cells(valid_vectors))

    def nearest(self, queries: DataFrame, k: int, block_rows: int = 4096) -> DataFrame:
        """Return the `k` approximate nearest neighbours of each query.

        The columns are `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact cosine similarity.

        Ties go to the smaller id. A query never matches its own id or a vector of a different dimension, and matches
        all other rows if there are fewer than `k`. Queries with the same id share one result list. Each cell's queries
        are processed in blocks of about `block_rows`, and are never broadcast.
        """
        if k < 1:
            raise ValueError("k must be positive")
        home_probes = materialize(self._in_own_cells(_filter_valid_vectors(queries)))
        unbounded = F.lit(-math.inf)
        home_matches = materialize(
            _rank_top_k(
                self._search_cells(
                    home_probes.withColumn("bound", unbounded), k, block_rows
                ),
                k,
            )
        )
        kth_scores = home_matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id"), "score"
        )
        bound = F.coalesce("score", unbounded).alias("bound")
        bounded = home_probes.join(kth_scores, "vec_id", "left").select(
            "vec_id", "embedding", bound, "cell"
        )
        extra_probes = materialize(
            bounded.mapInArrow(
                partial(_find_candidate_cells, self._search, self._top), bounded.schema
            )
        )
        matches = home_matches.drop("rank").union(
            self._search_cells(extra_probes, k, block_rows)
        )
        return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")

    def _in_own_cells(self, vectors: DataFrame) -> DataFrame:
        unassigned = vectors.withColumn("cell", F.lit(0))
        return unassigned.mapInArrow(
            partial(_assign_home_cells, self._search, self._top), unassigned.schema
        )

    def _search_cells(self, probes: DataFrame, k: int, block_rows: int) -> DataFrame:
        """Search every pair of query block and index shard within each cell."""
        search = self._search
        shards = F.col("shards")
        blocks = F.col("blocks")

        def count_partitions(
            df: DataFrame, partition_rows: int, output_col: str
        ) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / partition_rows).alias(output_col)
            )

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return (
                search.run(queries, candidates, k)
                if len(queries) and len(candidates)
                else pa.table({})
            )

        def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            tile_keys = (
                F.size("embedding").alias("length"),
                shard.alias("shard"),
                block.alias("block"),
            )
            # Safe to broadcast: there is one row per cell, and the sample size bounds the number of cells.
            keyed = df.join(F.broadcast(partition_counts), "cell").select(
                *df.columns, *tile_keys
            )
            return keyed.groupBy("cell", "length", "shard", "block")

        block_counts = count_partitions(probes, block_rows, "blocks")
        shard_counts = count_partitions(self._rows, self._cell_rows, "shards")
        partition_counts = materialize(block_counts.join(shard_counts, "cell"))
        query_tiles = group_by_tile(
            probes, _explode_partition_ids(shards), _hash_partition_id(blocks)
        )
        return query_tiles.cogroup(
            group_by_tile(
                self._rows, _hash_partition_id(shards), _explode_partition_ids(blocks)
            )
        ).applyInArrow(search_tile, _MATCH_SCHEMA)
