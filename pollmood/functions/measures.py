"""Formulas for sentiment measures and model labels."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum absolute sentiment score that counts as non-neutral.
POLARITY_THRESHOLD = 0.05

# Inauguration dates, and labels for the eras before, between and after them.
ERA_CUTOFFS = (date(2017, 1, 20), date(2021, 1, 20), date(2025, 1, 20))
ERA_LABELS = ("era1", "era2", "era3", "era4")

# Numeric encoding of the party in office, used as a model feature.
PARTY_CODES = {"D": 0, "R": 1}


def classify_sentiment(
    sentiment: Column, threshold: float = POLARITY_THRESHOLD
) -> Column:
    """Classify sentiment as 'positive' (>= threshold), 'negative' (<= -threshold) or otherwise 'neutral'."""
    return (
        F.when(sentiment >= threshold, "positive")
        .when(sentiment <= -threshold, "negative")
        .otherwise("neutral")
    )


def category_share(category: Column, target_category: str) -> Column:
    """Aggregate: return the fraction of rows in `target_category`, ignoring null categories."""
    return F.avg((category == target_category).cast("int"))


def weighted_sentiment(
    post_sentiment: Column,
    post_weight: Column,
    comment_sentiment: Column,
    comment_weight: Column,
) -> Column:
    """Return the weighted mean sentiment, or 0 if the weights sum to 0. Mixed-sign weights can push it beyond ±1."""
    weighted_sum = post_sentiment * post_weight + comment_sentiment * comment_weight
    return F.coalesce(
        F.try_divide(weighted_sum, post_weight + comment_weight), F.lit(0.0)
    )


def sentiment_index(post_sentiment: Column, comment_sentiment: Column) -> Column:
    """Return the unweighted mean of post and comment sentiment, regardless of their row counts."""
    return (post_sentiment + comment_sentiment) / 2


def approval_gap(measure: Column, approval_pct: Column) -> Column:
    """Return a sentiment measure minus the approval rating expressed as a fraction."""
    return measure - approval_pct / 100


def engagement_sentiment(sentiment: Column, score_z: Column) -> Column:
    """Weight sentiment by the z-score of its votes. Downvoted negative text counts as positive."""
    return sentiment * score_z


def to_percent(fraction: Column) -> Column:
    """Convert a fraction to the 0-100 scale used by the polls."""
    return fraction * 100


def assign_era(
    day: Column,
    cutoffs: Sequence[date] = ERA_CUTOFFS,
    labels: Sequence[str] = ERA_LABELS,
) -> Column:
    """Return the era label for a date. Each cutoff is the first day of the next era."""
    if len(labels) != len(cutoffs) + 1:
        raise ValueError(
            f"{len(cutoffs)} cutoffs need {len(cutoffs) + 1} labels, not {len(labels)}"
        )
    era_index = sum((day >= F.lit(cutoff)).cast("int") for cutoff in cutoffs)
    return F.get(F.lit(list(labels)), era_index)


def encode_party(party: Column, codes: Mapping[str, int] = PARTY_CODES) -> Column:
    """Map a party to its numeric code, or null if it is not in `codes`."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(codes)), F.lit(list(codes.values()))), party
    )
