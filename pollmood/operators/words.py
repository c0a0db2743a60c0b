"""Word-level analysis: top sentiment contributors, lexicon coverage gaps and correlation with approval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollmood.functions.polarity import UNITS_PER_POINT
from pollmood.functions.statistics import clip, has_variance
from pollmood.functions.text import tokenize
from pollmood.operators.frames import drop_null_rows
from pollmood.operators.joins import lookup_join
from pollmood.operators.ordering import top_per_group
from pollmood.operators.scoring import LexiconScorer
from pollmood.operators.weekly import approval_by_week, with_week
from pollmood.sources.scratch import materialize


def weekly_top_words(
    comments: DataFrame, scorer: LexiconScorer, k: int = 5
) -> DataFrame:
    """Return the top `k` lexicon words per week, ranked by the absolute value of their total polarity."""
    totals = (
        scorer.polar_tokens(with_week(comments).select("week", "body"), "body")
        .groupBy("week", "word")
        .agg(F.count("*").alias("n_uses"), F.sum("worth").alias("units"))
    )
    top_words = top_per_group(
        totals, ["week"], [F.abs("units").desc(), "word"], k, "word_rank"
    )
    return top_words.select(
        "week",
        "word_rank",
        "word",
        "n_uses",
        (F.col("units") / UNITS_PER_POINT).alias("total_worth"),
    )


def frequent_unscored_words(
    comments: DataFrame, lexicon: DataFrame, one_in_n: int = 500
) -> DataFrame:
    """Return the out-of-lexicon words that make up at least 1/`one_in_n` of a topic's unscored tokens (`n_tokens`).

    Counts are exact. With map-side aggregation, shuffle size scales with the vocabulary rather than the text volume.
    """
    counts = materialize(
        comments.select(
            "search_query", F.explode(tokenize(F.col("body"))).alias("word")
        )
        .groupBy("search_query", "word")
        .agg(F.count("*").alias("n_uses"))
        .join(lexicon, "word", "left_anti")
    )
    totals = counts.groupBy("search_query").agg(F.sum("n_uses").alias("n_tokens"))
    frequent = lookup_join(counts, totals, ["search_query"]).filter(
        F.col("n_uses") * one_in_n >= F.col("n_tokens")
    )
    return frequent.select("search_query", "word", "n_tokens", "n_uses")


def correlate_words_with_approval(
    comments: DataFrame, daily_approval: DataFrame
) -> DataFrame:
    """Correlate the weekly share of comments containing each word with the next week's approval.

    Only weeks with comments and a poll in the following week are included. Weeks in which a word is absent count as
    a share of 0, but need no row because they contribute nothing to the sums.
    """
    comments_with_week = with_week(comments)
    all_weeks = Window.partitionBy()
    approving = F.col("approving")
    share = F.col("share")
    next_week_approval = drop_null_rows(
        approval_by_week(daily_approval), ["approving"]
    ).withColumn("week", F.date_sub("week", 7))
    weekly_stats = (
        comments_with_week.groupBy("week")
        .count()
        .join(next_week_approval, "week")
        .select(
            "week",
            F.col("count").alias("week_comments"),
            F.count("*").over(all_weeks).alias("n_weeks"),
            (approving - F.avg(approving).over(all_weeks)).alias("deviation"),
            F.when(
                has_variance(approving, all_weeks), F.var_pop(approving).over(all_weeks)
            ).alias("variance"),
        )
    )
    occurrences = comments_with_week.select(
        "week", F.explode(F.array_distinct(tokenize(F.col("body")))).alias("word")
    )
    n_weeks = F.max("n_weeks")
    n_used = F.count("*")
    variance = F.max("variance")
    sum_sq_dev = n_used * (
        F.var_pop(share) + F.avg(share) ** 2 * (n_weeks - n_used) / n_weeks
    )
    raw_corr = F.try_divide(
        F.sum(share * F.col("deviation")), F.sqrt(sum_sq_dev * n_weeks * variance)
    )
    corr = F.when(
        variance.isNotNull() & ((n_used < n_weeks) | has_variance(share)),
        clip(raw_corr, F.lit(-1.0), F.lit(1.0)),
    )
    return (
        occurrences.groupBy("word", "week")
        .count()
        # Safe to broadcast: the table has only one row per week.
        .join(F.broadcast(materialize(weekly_stats)), "week")
        .withColumn("share", F.col("count") / F.col("week_comments"))
        .groupBy("word")
        .agg(
            F.sum("count").alias("n_comments"),
            n_used.alias("n_weeks_used"),
            corr.alias("corr"),
        )
    )
