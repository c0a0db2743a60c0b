"""Reconstruct reply trees from the parent links of current comments.

Both tree operators use pointer doubling: each iteration doubles the distance to the joined ancestor. A chain of depth
d takes about log2(d) iterations, and no iteration stores more rows than there are comments. Collected links can be
dangling or cyclic, so the operators neither trust the stored depth nor assume the graph is acyclic.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.text import parent_comment_id
from pollmood.operators.frames import union_tables
from pollmood.operators.joins import lookup_join
from pollmood.schemas import POST_PREFIX
from pollmood.sources.scratch import ScratchTable, materialize

_CYCLE_BLOCK = 65_536


def with_parent(current_comments: DataFrame, **parent_columns: str) -> DataFrame:
    """Inner join replies to their parent comments, adding the given parent columns under their aliases."""
    parents = current_comments.select(
        F.col("comment_id").alias("_parent"),
        *(F.col(name).alias(alias) for name, alias in parent_columns.items()),
    )
    replies = current_comments.withColumn(
        "_parent", parent_comment_id(F.col("parent_id"))
    )
    return lookup_join(
        replies.filter(F.col("_parent").isNotNull()), parents, ["_parent"], "inner"
    ).drop("_parent")


def sentiment_transitions(scored_current_comments: DataFrame) -> DataFrame:
    """Compute the reply count, share and mean vote score for each pair of parent and reply sentiment categories."""
    comments = scored_current_comments.select(
        "comment_id", "parent_id", "score", "sentiment_category"
    )
    share = F.col("n_replies") / F.sum("n_replies").over(
        Window.partitionBy("parent_category")
    )
    return (
        with_parent(comments, sentiment_category="parent_category")
        .groupBy("parent_category", F.col("sentiment_category").alias("reply_category"))
        .agg(F.count("*").alias("n_replies"), F.avg("score").alias("avg_reply_score"))
        .select(
            "parent_category",
            "reply_category",
            "n_replies",
            share.alias("share"),
            "avg_reply_score",
        )
    )


def _join_ancestor(df: DataFrame, ancestors: DataFrame, *columns: str) -> DataFrame:
    """Add `above`, a struct of `columns` from the ancestor that `jump` points to, or null if there is no match."""
    targets = ancestors.select(
        F.col("comment_id").alias("jump"), F.struct(*columns).alias("above")
    )
    return lookup_join(df, targets, ["jump"])


def _checkpoint_and_split(
    exit_stack: ExitStack, state: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint an iteration's state and split it into resolved rows (null `jump`) and pending rows."""
    checkpointed = exit_stack.enter_context(ScratchTable(state))
    return checkpointed.filter(F.col("jump").isNull()), checkpointed.filter(
        F.col("jump").isNotNull()
    )


def resolve_thread_roots(current_comments: DataFrame) -> DataFrame:
    """Return each comment's root `top_id`, its distance in `hops`, and whether that root `reaches_post`.

    Comments whose ancestor chain enters a cycle have no root.
    """
    with ExitStack() as exit_stack:
        return materialize(_resolve_roots(current_comments, exit_stack))


def _resolve_roots(current_comments: DataFrame, exit_stack: ExitStack) -> DataFrame:
    parent_id = F.col("parent_id")
    ancestor = F.col("above")
    resolved, pending = _checkpoint_and_split(
        exit_stack,
        current_comments.select(
            "comment_id",
            F.col("comment_id").alias("top_id"),
            F.lit(0).cast("long").alias("hops"),
            F.coalesce(parent_id.startswith(POST_PREFIX), F.lit(False)).alias(
                "reaches_post"
            ),
            parent_comment_id(parent_id).alias("jump"),
        ),
    )
    # Each iteration resolves at least one row unless all remaining chains lead into cycles.
    prev_count, pending_count = None, pending.count()
    while pending_count and pending_count != prev_count:
        newly_resolved, pending = _checkpoint_and_split(
            exit_stack,
            _join_ancestor(
                pending,
                resolved.unionByName(pending),
                "top_id",
                "hops",
                "reaches_post",
                "jump",
            ).select(
                "comment_id",
                F.coalesce(ancestor["top_id"], "top_id").alias("top_id"),
                (F.col("hops") + F.coalesce(ancestor["hops"] + 1, F.lit(0))).alias(
                    "hops"
                ),
                F.coalesce(ancestor["reaches_post"], F.lit(False)).alias(
                    "reaches_post"
                ),
                ancestor["jump"].alias("jump"),
            ),
        )
        resolved = resolved.unionByName(newly_resolved)
        prev_count = pending_count
        pending_count = pending.count()
    cyclic = pending.select("comment_id", F.lit(False).alias("reaches_post"))
    return union_tables(resolved.drop("jump"), cyclic).withColumn(
        "hops", F.col("hops").cast("int")
    )


def _aggregate_descendants(
    edges: DataFrame, exit_stack: ExitStack
) -> tuple[DataFrame, DataFrame | None]:
    """Aggregate the descendants of each comment in `edges` (`comment_id`, parent pointer `jump`, `sentiment`).

    Loop invariant: a row's totals cover its descendants fewer than `span` edges away, and `jump` points to its
    ancestor exactly `span` edges away. Propagating the totals to that ancestor doubles the depth each row covers.
    Return the totals and the IDs of comments whose chain enters a cycle (or None); totals for those IDs are invalid.
    """

    def merge_partial_totals(partials: DataFrame) -> DataFrame:
        return partials.groupBy("comment_id").agg(
            *(F.max(name).alias(name) for name in ("jump", "sentiment", "levels")),
            *(F.sum(name).alias(name) for name in ("n_below", "sum_below")),
        )

    zero = F.lit(0).cast("long")
    resolved, pending = _checkpoint_and_split(
        exit_stack,
        edges.withColumns({"levels": zero, "n_below": zero, "sum_below": F.lit(0.0)}),
    )
    span = 1
    prev_count = None
    pending_count = pending.count()
    while pending_count and pending_count != prev_count:
        advanced = (
            _join_ancestor(pending, pending, "jump")
            .withColumn("jump", F.col("above.jump"))
            .drop("above")
        )
        contributions = pending.select(
            F.col("jump").alias("comment_id"),
            (F.col("levels") + span).alias("levels"),
            (F.col("n_below") + 1).alias("n_below"),
            (F.col("sum_below") + F.col("sentiment")).alias("sum_below"),
        )
        newly_resolved, pending = _checkpoint_and_split(
            exit_stack, merge_partial_totals(union_tables(advanced, contributions))
        )
        resolved = resolved.unionByName(newly_resolved)
        span = 2 * span
        prev_count = pending_count
        pending_count = pending.count()
    # Drop totals propagated to parents that were never collected; those rows have a null sentiment.
    totals = (
        merge_partial_totals(resolved)
        .filter(F.col("sentiment").isNotNull())
        .drop("jump")
    )
    return totals, pending.select("comment_id") if pending_count else None


def _find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return cycle members with their cycle's minimum ID and the `steps` to it. All `edges` must lead into cycles."""
    start = F.struct(
        F.col("comment_id").alias("cycle"), F.lit(0).cast("long").alias("steps")
    )
    walks = ScratchTable(edges.select("comment_id", "jump", start.alias("least")))
    for iteration in range(walks.rows.count().bit_length()):
        ancestor_min = F.col("above.least").withField(
            "steps", F.col("above.least.steps") + 2**iteration
        )
        doubled = _join_ancestor(walks.rows, walks.rows, "jump", "least").select(
            "comment_id",
            F.col("above.jump").alias("jump"),
            F.least("least", ancestor_min).alias("least"),
        )
        walks = ScratchTable(doubled, replacing=walks)
    with walks as final_walks:
        # A walk longer than any chain ends on a cycle, and every cycle member is the endpoint of some walk.
        endpoints = final_walks.select(F.col("jump").alias("comment_id")).distinct()
        return materialize(
            final_walks.join(endpoints, "comment_id", "left_semi").select(
                "comment_id", "least.*"
            )
        )


def _aggregate_cyclic_descendants(edges: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Aggregate descendants for chains that enter cycles. A comment reaching a cycle descends from all its members."""
    members = _find_cycle_members(edges)
    on_cycle = F.col("cycle").isNotNull()
    steps = F.col("steps")
    distance = F.col("levels") + F.col("steps")
    acyclic_edges = edges.join(members, "comment_id", "left").withColumn(
        "jump", F.when(~on_cycle, F.col("jump"))
    )
    trees, _ = _aggregate_descendants(acyclic_edges.select(*edges.columns), exit_stack)
    trees = materialize(
        trees.join(members, "comment_id", "left").withColumn(
            "block", F.floor(steps / _CYCLE_BLOCK)
        )
    )

    # Members with fewer steps to the minimum ID must wrap around the cycle to reach the current member. Compute their
    # maximum distance block by block so that a long cycle is not processed in a single task.
    cycle_window = Window.partitionBy("cycle")
    preceding_blocks = cycle_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_in_block = (
        Window.partitionBy("cycle", "block")
        .orderBy(steps)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        trees.filter(on_cycle)
        .groupBy("cycle", "block")
        .agg(
            F.sum(F.count("*")).over(cycle_window).alias("length"),
            F.sum(F.sum(F.col("n_below") + 1)).over(cycle_window).alias("n_all"),
            F.sum(F.sum(F.col("sum_below") + F.col("sentiment")))
            .over(cycle_window)
            .alias("sum_all"),
            F.max(F.max(distance)).over(cycle_window).alias("reach_all"),
            F.max(F.max(distance)).over(preceding_blocks).alias("reach_earlier"),
        )
    )
    wraparound_distance = F.col("length") + F.greatest(
        "reach_earlier", F.max(distance).over(preceding_in_block)
    )
    cycle_totals = trees.join(blocks, ["cycle", "block"]).select(
        "comment_id",
        (F.greatest("reach_all", wraparound_distance) - steps).alias("levels"),
        (F.col("n_all") - 1).alias("n_below"),
        (F.col("sum_all") - F.col("sentiment")).alias("sum_below"),
    )
    return (
        trees.filter(~on_cycle).select(*cycle_totals.columns).unionByName(cycle_totals)
    )


def subtree_sentiment(scored_current_comments: DataFrame) -> DataFrame:
    """Compute the size, depth and mean sentiment of each comment's subtree, excluding the comment itself."""
    parent = parent_comment_id(F.col("parent_id")).alias("jump")
    edges = scored_current_comments.select("comment_id", parent, "sentiment")
    with ExitStack() as exit_stack:
        totals, cyclic_ids = _aggregate_descendants(edges, exit_stack)
        if cyclic_ids is not None:
            cyclic_edges = exit_stack.enter_context(
                ScratchTable(edges.join(cyclic_ids, "comment_id", "left_semi"))
            )
            totals = union_tables(
                totals, _aggregate_cyclic_descendants(cyclic_edges, exit_stack)
            )
        totals = materialize(totals)
    return totals.select(
        "comment_id",
        F.col("n_below").alias("n_descendants"),
        F.col("levels").cast("int").alias("levels_below"),
        F.try_divide("sum_below", "n_below").alias("avg_sentiment"),
    )
