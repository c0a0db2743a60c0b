"""Group documents by fingerprint similarity, for any fingerprint type.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Each distinct fingerprint is assigned to a
few cells (candidate buckets), chosen so that similar fingerprints share a cell. A large cell is split into slices, and
each pair of slices forms a tile. If that would replicate more rows than using finer cells, its members are reassigned
to finer cells instead. Tasks compare rows within tiles and emit only enough edges to connect the matches.
"""

from collections.abc import Callable
from contextlib import ExitStack
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pollmood.execution import spread
from pollmood.llm.components import connected_components
from pollmood.operators.joins import lookup_join
from pollmood.sources.scratch import ScratchTable, materialize

SLICE_ROWS = 1024
_BUNDLE_ROWS = 1 << 15
_MIN_BUNDLES_PER_PARTITION = 4

# The Bloom filter is a table of 64-bit words. Its false positive rate is 1% at this load and 50% when overloaded.
_BLOOM_MAX_WORDS = 1 << 21
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_NUM_HASHES = 3
_BLOOM_OVERLOAD_FACTOR = 8

# Takes two equal-length arrays of row indices and returns a mask of the similar pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SimilarityMatcher(Protocol):
    def cells(self, fingerprint: Column) -> Column:
        """Return an array of 64-bit keys for the cells to search for a fingerprint's neighbours."""

    def pair_test(self, fingerprints: pa.Array) -> PairPredicate:
        """Build a predicate that tests pairs of these fingerprints for similarity."""


@runtime_checkable
class RefinableMatcher(Protocol):
    finer_cell_count: float

    def finer(self) -> SimilarityMatcher:
        """Return a matcher with the same similarity test but smaller cells, `finer_cell_count` per fingerprint."""


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place. `roots` maps each element to the minimum of its set."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((next_roots := roots[roots]) != roots).any():
            roots[:] = next_roots


def _find_bundle_edges(matcher: SimilarityMatcher, bundle: pa.Table) -> pa.Table:
    """Find edges by comparing rows at increasing offsets in all tiles at once, skipping already connected pairs."""
    bundle = bundle.sort_by([("cell", "ascending"), ("tile", "ascending")])
    cell, tile, side = (bundle[name].to_numpy() for name in ("cell", "tile", "side"))
    tile_ids = np.cumsum(
        np.concatenate(
            [[True], (cell[1:] != cell[:-1]) | (tile[1:] != tile[:-1]), [True]]
        )
    )
    nodes, node_idx = np.unique(bundle["node"].to_numpy(), return_inverse=True)
    is_similar = matcher.pair_test(bundle["fingerprint"].combine_chunks())
    roots = np.arange(len(nodes))
    rows = np.arange(len(bundle))
    offset = 1
    while len(rows := rows[tile_ids[rows] == tile_ids[rows + offset]]):
        left = rows[
            (side[rows] + side[rows + offset] == 0)
            & (roots[node_idx[rows]] != roots[node_idx[rows + offset]])
        ]
        matches = left[is_similar(left, left + offset)]
        _union_sets(roots, node_idx[matches], node_idx[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _explode_cells(nodes: DataFrame, matcher: SimilarityMatcher) -> DataFrame:
    return nodes.select(
        "node",
        "fingerprint",
        F.explode(matcher.cells(F.col("fingerprint"))).alias("cell"),
    )


def _get_shared_cell_members(
    shared_cells: DataFrame, nodes: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Return the members of `shared_cells`.

    Most cells have a single member and are filtered out, so fingerprints wider than a long are joined back afterwards.
    """
    memberships = _explode_cells(nodes, matcher)
    slices = shared_cells.select("cell", "slices")
    if nodes.schema["fingerprint"].dataType == LongType():
        return lookup_join(memberships, slices, ["cell"], "inner")
    return lookup_join(memberships.drop("fingerprint"), slices, ["cell"], "inner").join(
        nodes, "node"
    )


def _find_shared_cell_edges(
    nodes: DataFrame, shared_cells: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Find edges connecting all similar members of each shared cell, batching small tiles into size-bounded bundles."""
    num_rows = shared_cells.agg(F.sum(F.col("count") * F.col("slices"))).first()[0] or 0
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bundles = max(
        num_rows // _BUNDLE_ROWS, _MIN_BUNDLES_PER_PARTITION * num_partitions
    )

    members = _get_shared_cell_members(shared_cells, nodes, matcher)
    node_slice = F.pmod(F.xxhash64("node"), F.col("slices"))
    other_slice = F.col("other_slice")
    tiles = members.withColumn(
        "other_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).select(
        "node",
        "fingerprint",
        "cell",
        (
            F.least(node_slice, other_slice) * F.col("slices")
            + F.greatest(node_slice, other_slice)
        ).alias("tile"),
        # The two slices of a tile get opposite signs. A slice paired with itself gets side 0.
        F.signum(node_slice - other_slice).cast("byte").alias("side"),
    )
    bundled = tiles.groupBy(
        F.pmod(F.xxhash64("cell", "tile"), F.lit(num_bundles)).alias("bundle")
    )
    return bundled.applyInArrow(
        lambda bundle: _find_bundle_edges(matcher, bundle), "node long, other long"
    )


def _build_similarity_edges(
    nodes: DataFrame, matcher: SimilarityMatcher, slice_rows: int, stack: ExitStack
) -> DataFrame:
    sizes = (
        _explode_cells(nodes, matcher)
        .groupBy("cell")
        .count()
        .filter(F.col("count") > 1)
    )
    shared_cells = stack.enter_context(
        ScratchTable(sizes.withColumn("slices", F.ceil(F.col("count") / slice_rows)))
    )
    is_oversized = (
        F.col("slices") > matcher.finer_cell_count
        if isinstance(matcher, RefinableMatcher)
        else F.lit(False)
    )
    edges = _find_shared_cell_edges(nodes, shared_cells.filter(~is_oversized), matcher)
    if (oversized_cells := shared_cells.filter(is_oversized)).isEmpty():
        return edges
    nodes_to_refine = stack.enter_context(
        ScratchTable(
            _get_shared_cell_members(oversized_cells, nodes, matcher)
            .drop("cell", "slices")
            .distinct()
        )
    )
    return edges.union(
        _build_similarity_edges(nodes_to_refine, matcher.finer(), slice_rows, stack)
    )


def group_similar_fingerprints(
    fingerprints: DataFrame, matcher: SimilarityMatcher, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add `component_id`, the minimum `doc_id` among rows transitively connected by a similar `fingerprint`.

    It is null only if every id in the component is null. All rows are preserved. A task holds at most about
    `2 * slice_rows` members of a cell at a time, and every pair that shares a cell is considered.
    """
    fingerprints = materialize(fingerprints)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    with ScratchTable(
        distinct.withColumn("node", F.monotonically_increasing_id())
    ) as nodes:
        with ExitStack() as stack:
            roots = connected_components(
                _build_similarity_edges(nodes, matcher, slice_rows, stack)
            )
        nodes_with_roots = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        min_ids = (
            nodes.join(roots, "node")
            .groupBy("root")
            .agg(F.min("first_id").alias("component_id"))
        )
        with ScratchTable(min_ids) as component_ids:
            joined = lookup_join(nodes_with_roots, component_ids, ["root"])
            groups = materialize(
                joined.select(
                    "fingerprint",
                    F.least("component_id", "first_id").alias("component_id"),
                )
            )
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` is definitely not in `lookup_keys` and rows that may match.

    If there are too many keys for the Bloom filter, all rows are returned as possible matches.
    """
    num_words = lookup_keys.count() // _BLOOM_KEYS_PER_WORD + 1
    if num_words > _BLOOM_OVERLOAD_FACTOR * _BLOOM_MAX_WORDS:
        return df.limit(0), df
    word_index = F.pmod(F.xxhash64(key), F.lit(min(num_words, _BLOOM_MAX_WORDS)))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({key}, {probe}))" for probe in range(_BLOOM_NUM_HASHES)
        )
    )
    word_col, bits_col = f"{key}word", f"{key}bits"
    bloom_filter = materialize(
        lookup_keys.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(mask).alias(bits_col)
        )
    )
    probed = df.withColumn(word_col, word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    is_candidate = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    unmatched, candidates = (
        probed.filter(cond).drop(word_col, bits_col)
        for cond in (~is_candidate, is_candidate)
    )
    return unmatched, materialize(candidates)


def deduplicate_by_fingerprint(
    docs: DataFrame, fingerprint: Column, matcher: SimilarityMatcher
) -> DataFrame:
    """Keep exactly one row of `docs` per group of similar fingerprints: the one with the lowest id, nulls last.

    A Bloom filter of the rows to drop lets nearly all other rows skip the shuffle.
    """
    # Ids may be null or duplicated, so identify each row by its id and a hash of its text.
    row_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
    sort_key = F.struct(
        F.isnull("doc_id").alias("is_unnamed"), "doc_id", row_key.alias("identity")
    )
    fingerprints = spread(docs).select(
        sort_key.alias("doc_id"), fingerprint.alias("fingerprint")
    )
    grouped = group_similar_fingerprints(fingerprints, matcher)

    key = "identity".ljust(max(map(len, docs.columns)) + 1, "_")
    is_canonical = (F.col("doc_id") == F.col("component_id")).alias("stays")
    key_counts = grouped.groupBy(
        F.col("doc_id.identity").alias(key), is_canonical
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1))
    )
    unmatched, candidates = _split_by_bloom_filter(
        docs.withColumn(key, row_key), duplicate_keys, key
    )
    deduped = unmatched.unionByName(
        lookup_join(candidates, duplicate_keys.select(key), [key], "left_anti")
    )
    if not (canonical_keys := duplicate_keys.filter("stays").select(key)).isEmpty():
        deduped = deduped.unionByName(
            lookup_join(candidates, canonical_keys, [key], "left_semi").dropDuplicates(
                [key]
            )
        )
    return deduped.drop(key)
