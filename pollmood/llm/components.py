"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollmood.operators.joins import lookup_join
from pollmood.sources.scratch import ScratchTable, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's `degree` and `least`, the minimum of the node and its neighbours.

    High-degree nodes are partially aggregated before the shuffle.
    """
    return edges.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    new_targets = neighbourhoods.filter(F.col("least") < F.col("node")).select(
        F.col("node").alias("other"), "least"
    )
    return (
        lookup_join(edges, new_targets, ["other"])
        .select("node", F.coalesce("least", "other").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _aggregate_neighbourhoods(edges), ["node"], "inner")
    new_source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        new_source.alias("node"), F.col("least").alias("other")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in a (`node`, `other`) edge list with its `root`, the minimum node in its component.

    Edges are rewritten until they form stars. This converges in few iterations, even for long chains, and never
    increases the edge count. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.filter(F.col("node") != F.col("other"))
    oriented = valid_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edge_table = ScratchTable(oriented.distinct())
    while True:
        with edge_table as edges, ScratchTable(
            _aggregate_neighbourhoods(_symmetrize_edges(edges))
        ) as neighbourhoods:
            if neighbourhoods.filter(
                (F.col("least") < F.col("node")) & (F.col("degree") > 1)
            ).isEmpty():
                return materialize(
                    neighbourhoods.select("node", F.col("least").alias("root"))
                )
            with ScratchTable(_large_star(edges, neighbourhoods)) as large_star_edges:
                edge_table = ScratchTable(_small_star(large_star_edges))
