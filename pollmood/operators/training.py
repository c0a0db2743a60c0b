"""Build the training table: one row per week and party, with one sentiment column per community."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.measures import assign_era, encode_party
from pollmood.operators.approval import weekly_approval
from pollmood.operators.frames import drop_null_rows

LABEL = "approving"
ROW_KEY = ("week", "party")

MAX_COMMUNITIES = 2000


def _feature_column_name(community: str) -> str:
    return "sentiment_" + re.sub(r"[^a-z0-9]", "_", community.lower())


def list_communities(community_weeks: DataFrame) -> list[str]:
    """Return the sorted, distinct community names in `weekly_community_sentiment`, including spelling variants."""
    communities = [
        row.subreddit
        for row in community_weeks.select("subreddit")
        .distinct()
        .take(MAX_COMMUNITIES + 1)
    ]
    if len(communities) > MAX_COMMUNITIES:
        raise ValueError(
            f"There are more than {MAX_COMMUNITIES} communities; list those that are to be features"
        )
    return sorted(communities)


def community_columns(communities: Sequence[str]) -> dict[str, str]:
    """Map each community to its feature column name, sorted by community. Name collisions get a hash suffix."""
    if not 0 < len(communities) <= MAX_COMMUNITIES or len(set(communities)) < len(
        communities
    ):
        raise ValueError(
            f"List from 1 to {MAX_COMMUNITIES} communities as features, each of them once"
        )
    name_counts = Counter(map(_feature_column_name, communities))

    def make_unique_column_name(name: str) -> str:
        column = _feature_column_name(name)
        is_unambiguous = name_counts[column] == 1 or column == f"sentiment_{name}"
        return (
            column
            if is_unambiguous
            else f"{column}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
        )

    return {name: make_unique_column_name(name) for name in sorted(communities)}


def pivot_communities(
    community_weeks: DataFrame, communities: Sequence[str]
) -> DataFrame:
    """Pivot `weekly_community_sentiment` to one row per week and one column per listed community, null if missing.

    Community names are stored in the column metadata, so the list is preserved even when written to Parquet.
    """
    community = F.col("subreddit")
    agg_exprs = [
        F.max(F.when(community == name, F.col("avg_engagement"))).alias(
            column, metadata={"community": name}
        )
        for name, column in community_columns(communities).items()
    ]
    return (
        community_weeks.filter(community.isin(list(communities)))
        .groupBy("week")
        .agg(*agg_exprs)
    )


def get_pivoted_communities(df: DataFrame) -> list[str]:
    """Read the pivoted community names from the column metadata."""
    return [
        field.metadata["community"]
        for field in df.schema
        if "community" in field.metadata
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return the model's feature columns: the community columns, then `party`. Week, era and label are excluded."""
    return [*community_columns(get_pivoted_communities(df)).values(), "party"]


def join_features_labels(features: DataFrame, party_weeks: DataFrame) -> DataFrame:
    """Left join the encoded `party` and its `weekly_approval`, one row per party. Weeks without polls get nulls."""
    labels = party_weeks.select(
        "week", encode_party(F.col("party")).alias("party"), LABEL
    )
    # Safe to broadcast: there is only one row per week and encoded party.
    return features.join(F.broadcast(drop_null_rows(labels, ROW_KEY)), "week", "left")


def build_training_table(
    community_weeks: DataFrame, daily_approval: DataFrame, communities: Sequence[str]
) -> DataFrame:
    """Combine each week's approval, party and era with the previous week's sentiment for each listed community."""
    labelled = join_features_labels(
        pivot_communities(community_weeks, communities), weekly_approval(daily_approval)
    )
    return labelled.withColumn("era", assign_era(F.col("week")))


def filter_labelled_rows(training: DataFrame) -> DataFrame:
    """Return the rows with a non-null label, including those with missing features."""
    return drop_null_rows(training, [LABEL])


def filter_era(training: DataFrame, era: str) -> DataFrame:
    """Return the rows for the given era of office."""
    return training.filter(F.col("era") == era)


def era_counts(training: DataFrame) -> DataFrame:
    """Count total, labelled and complete (no null label or feature) rows per era, ranked by descending row count."""
    has_nulls = F.exists(F.array(LABEL, *feature_columns(training)), F.isnull)
    return (
        training.groupBy("era")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(LABEL).alias("n_labelled"),
            F.count_if(~has_nulls).alias("n_complete"),
        )
        .withColumn(
            "era_rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), "era"))
        )
    )
