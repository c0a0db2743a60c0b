"""Author metrics: distinct counts, community overlap, sentiment change and reply-graph influence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.dates import utc_date
from pollmood.operators.engagement import comments_in_communities
from pollmood.operators.frames import drop_null_rows, union_tables
from pollmood.operators.joins import lookup_join, repeated_lookups
from pollmood.operators.replies import with_parent
from pollmood.operators.weekly import with_week
from pollmood.schemas import DELETED_AUTHOR
from pollmood.sources.scratch import ScratchTable, materialize

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14

_COMMUNITIES_PER_BLOCK = 256


def _exclude_deleted_authors(comments: DataFrame) -> DataFrame:
    return comments.filter(F.col("author") != DELETED_AUTHOR)


def estimate_distinct_authors(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Estimate distinct authors per community and month. Rows with a null `month` hold the all-time estimate.

    Comments are scanned once to build monthly HyperLogLog sketches, which are then merged.
    """
    monthly_sketches = (
        comments_in_communities(
            _exclude_deleted_authors(drop_null_rows(comments, ["created_utc"])), posts
        )
        .groupBy(
            "subreddit", F.trunc(utc_date(F.col("created_utc")), "month").alias("month")
        )
        .agg(
            F.count("*").alias("n_comments"),
            F.hll_sketch_agg(F.xxhash64("author"), _SKETCH_BITS).alias("sketch"),
        )
    )
    return monthly_sketches.groupingSets(
        [["subreddit", "month"], ["subreddit"]], "subreddit", "month"
    ).agg(
        F.sum("n_comments").alias("n_comments"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_authors"),
    )


def community_author_overlap(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the shared author count and Jaccard similarity for each pair of communities with a common author.

    Authors are grouped by their set of communities, so pairs are generated per distinct set rather than per author
    or comment. Very large sets, such as a bot's, are split into blocks and paired across tasks to avoid skew.
    """
    community_sets = materialize(
        comments_in_communities(_exclude_deleted_authors(comments), posts)
        .select("author", "subreddit")
        .distinct()
        .groupBy("author")
        .agg(F.sort_array(F.collect_list("subreddit")).alias("communities"))
        .groupBy("communities")
        .agg(F.count("*").alias("n_authors"))
    )
    last_block = F.ceil(F.size("communities") / _COMMUNITIES_PER_BLOCK).cast("int") - 1
    blocks = {
        side: F.slice(
            "communities",
            F.col(side) * _COMMUNITIES_PER_BLOCK + 1,
            _COMMUNITIES_PER_BLOCK,
        )
        for side in "ab"
    }
    pairs = (
        community_sets.filter(F.size("communities") > 1)
        .withColumn("a", F.explode(F.sequence(F.lit(0), last_block)))
        .withColumn("b", F.explode(F.sequence("a", last_block)))
        .withColumns(blocks)
        .drop("communities")
        .repartition(comments.sparkSession.sparkContext.defaultParallelism, "a", "b")
        .withColumn("subreddit_a", F.explode("a"))
        .withColumn("subreddit_b", F.explode("b"))
        .filter(F.col("subreddit_a") < F.col("subreddit_b"))
        .groupBy("subreddit_a", "subreddit_b")
        .agg(F.sum("n_authors").alias("n_shared"))
    )
    sizes = (
        community_sets.select(F.explode("communities").alias("name"), "n_authors")
        .groupBy("name")
        .sum("n_authors")
    )
    for side in "ab":
        pairs = pairs.join(
            sizes.toDF(f"subreddit_{side}", f"n_authors_{side}"), f"subreddit_{side}"
        )
    union_size = F.col("n_authors_a") + F.col("n_authors_b") - F.col("n_shared")
    jaccard = (F.col("n_shared") / union_size).alias("jaccard")
    return pairs.select(
        "subreddit_a", "subreddit_b", "n_authors_a", "n_authors_b", "n_shared", jaccard
    )


def decompose_sentiment_change(scored_current_comments: DataFrame) -> DataFrame:
    """Decompose week-over-week sentiment change into the change among returning authors and a turnover residual.

    `tone` is an author's mean sentiment for a week, and authors are weighted equally. Both windows are bounded by the
    number of weeks: one covers a single author's weeks, the other all weeks.
    """
    previous_week = Window.orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    author_sentiment = (
        with_week(_exclude_deleted_authors(scored_current_comments))
        .groupBy("author", "week")
        .agg(F.avg("sentiment").alias("tone"))
    )
    total_change = F.col("avg_tone") - F.max("avg_tone").over(previous_week)
    return (
        author_sentiment.withColumn(
            "change",
            F.col("tone") - F.max("tone").over(previous_week.partitionBy("author")),
        )
        .groupBy("week")
        .agg(
            F.count("*").alias("n_authors"),
            F.avg("tone").alias("avg_tone"),
            F.count("change").alias("n_returning"),
            F.avg("change").alias("opinion_change"),
        )
        .select(
            "week",
            "n_authors",
            "avg_tone",
            "n_returning",
            total_change.alias("total_change"),
            "opinion_change",
        )
        .withColumn("turnover_change", F.col("total_change") - F.col("opinion_change"))
    )


def build_reply_graph(current_comments: DataFrame) -> DataFrame:
    """Count replies (`n_links`) from each `source` author to each `target` author, excluding self-replies."""
    authored_comments = _exclude_deleted_authors(current_comments).select(
        "comment_id", "parent_id", "author"
    )
    return (
        with_parent(authored_comments, author="target")
        .filter(F.col("author") != F.col("target"))
        .groupBy(F.col("author").alias("source"), "target")
        .agg(F.count("*").alias("n_links"))
    )


def _pagerank_score(inbound_rank: DataFrame, n_authors: int) -> Column:
    """Return an author's rank from incoming edges plus an equal share of the residual, so that scores sum to 1."""
    residual_rank = inbound_rank.agg(
        1 - F.coalesce(F.sum("earned"), F.lit(0.0))
    ).scalar()
    return F.coalesce("earned", F.lit(0.0)) + residual_rank / n_authors


def author_influence(
    current_comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the graph from `build_reply_graph`.

    The rank of dangling nodes (authors who reply to no one) is redistributed evenly across all authors.
    """
    edges = materialize(build_reply_graph(current_comments))
    authors = materialize(
        union_tables(
            edges.select(
                F.col("source").alias("author"), F.col("n_links").alias("sent")
            ),
            edges.select(
                F.col("target").alias("author"), F.col("n_links").alias("received")
            ),
        )
        .groupBy("author")
        .agg(
            F.sum("sent").alias("sent"),
            F.coalesce(F.sum("received"), F.lit(0)).alias("n_replies_received"),
        )
    )
    n_authors = max(authors.count(), 1)
    edge_weights = lookup_join(
        edges.withColumnRenamed("source", "author"), authors, ["author"], "inner"
    ).select(
        "author", "target", (damping * F.col("n_links") / F.col("sent")).alias("share")
    )
    inbound_rank = authors.select("author", F.lit(0.0).alias("earned")).limit(0)
    scratch = None
    with repeated_lookups(edge_weights, ["author"]) as join_edge_weights:
        for _ in range(iterations):
            contrib = F.col("share") * _pagerank_score(inbound_rank, n_authors)
            contribs = join_edge_weights(inbound_rank).select(
                F.col("target").alias("author"), contrib.alias("amount")
            )
            scratch = ScratchTable(
                contribs.groupBy("author").agg(F.sum("amount").alias("earned")),
                replacing=scratch,
            )
            inbound_rank = scratch.rows
    ranked = authors.join(inbound_rank, "author", "left")
    return ranked.select(
        "author",
        "n_replies_received",
        _pagerank_score(inbound_rank, n_authors).alias("influence"),
    )
