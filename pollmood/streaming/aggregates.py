"""Streaming jobs that maintain aggregate tables. Rows are aggregated by event time, however late they arrive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollmood.execution import estimated_bytes
from pollmood.functions.dates import utc_date
from pollmood.functions.measures import classify_sentiment
from pollmood.operators.bursts import aggregate_activity_slots, extend_bursts
from pollmood.operators.frames import drop_null_rows, union_with_source
from pollmood.operators.polls import clean_polls, expand_to_weeks
from pollmood.operators.scoring import Scorer
from pollmood.operators.weekly import MEASURES, with_indices, with_week
from pollmood.streaming.job import QUARANTINE, RESULT, StreamJob

_BURST_INTERVAL_SCHEMA = "post_id string, first_at timestamp, last_at timestamp, n_comments bigint, sentiment_sum double"


def _build_sum_inputs(side: str, condition: Column) -> dict[str, Column]:
    """Build the columns summed for one side's metrics (post or comment). Rows not matching `condition` add 0."""
    category = classify_sentiment(F.col("sentiment"))
    score = F.col("score")
    sum_inputs = {
        f"n_{side}s": F.lit(1),
        f"{side}_sentiment_sum": F.col("sentiment"),
        f"{side}_score_sum": score.cast("double"),
        f"n_voted_{side}s": score.isNotNull().cast("int"),
        f"n_positive_{side}s": (category == "positive").cast("int"),
        f"n_negative_{side}s": (category == "negative").cast("int"),
    }
    return {
        name: F.when(condition, expr).otherwise(0) for name, expr in sum_inputs.items()
    }


def _build_side_metrics(side: str) -> dict[str, Column]:
    return {
        f"avg_{side}_sentiment": F.try_divide(f"{side}_sentiment_sum", f"n_{side}s"),
        f"avg_{side}_score": F.try_divide(f"{side}_score_sum", f"n_voted_{side}s"),
        f"pct_positive_{side}s": F.try_divide(f"n_positive_{side}s", f"n_{side}s"),
        f"pct_negative_{side}s": F.try_divide(f"n_negative_{side}s", f"n_{side}s"),
    }


def _maintain_running_sums(
    job: StreamJob,
    stream: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    with_metrics: Callable[[DataFrame], DataFrame],
    output_columns: Sequence[str],
) -> None:
    """Maintain per-key running sums of each batch's `compute_increments` output, along with the derived metrics.

    Each micro-batch is a static DataFrame, so any scorer can be used, including one that joins a large lexicon.
    """
    empty_df = compute_increments(
        stream.sparkSession.createDataFrame([], stream.schema).limit(0)
    )

    def sum_by_key(increments: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in empty_df.columns if name not in keys
        )
        return with_metrics(increments.groupBy(*keys).agg(*sums))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_sums = table.read(before=batch_id).select(empty_df.columns)
        table.replace(
            sum_by_key(previous_sums.union(compute_increments(batch_df))),
            version=batch_id,
        )

    table = job.table(RESULT, sum_by_key(empty_df).schema)
    job.view(RESULT, lambda: table.read().select(*keys, *output_columns))
    job.for_each_batch(stream, process_batch)


def weekly_sentiment(
    job: StreamJob, posts: DataFrame, comments: DataFrame, scorer: Scorer
) -> None:
    """Maintain the row counts and the ten sentiment metrics for each week."""
    texts = union_with_source(
        "side",
        post=posts.select("created_utc", "score", F.col("title").alias("text")),
        comment=comments.select("created_utc", "score", F.col("body").alias("text")),
    )
    sum_inputs = _build_sum_inputs("post", F.col("side") == "post") | _build_sum_inputs(
        "comment", F.col("side") == "comment"
    )

    def compute_increments(df: DataFrame) -> DataFrame:
        return (
            scorer(with_week(df), "text")
            .withColumns(sum_inputs)
            .select("week", *sum_inputs)
        )

    def with_metrics(sums: DataFrame) -> DataFrame:
        return with_indices(
            sums.withColumns(
                _build_side_metrics("post") | _build_side_metrics("comment")
            )
        )

    _maintain_running_sums(
        job,
        texts,
        compute_increments,
        ["week"],
        with_metrics,
        ["n_posts", "n_comments", *MEASURES],
    )


def sliding_topic_sentiment(
    job: StreamJob, comments: DataFrame, scorer: Scorer, days: int = 7
) -> None:
    """Maintain comment sentiment per topic over sliding windows of `days` days, starting at each midnight UTC."""
    metrics = {
        "avg_sentiment": F.col("sentiment_sum") / F.col("n_comments"),
        "pct_negative": F.col("n_negative") / F.col("n_comments"),
    }

    def compute_increments(df: DataFrame) -> DataFrame:
        scored = scorer(drop_null_rows(df, ["created_utc"]), "body")
        daily = scored.groupBy(
            "search_query", utc_date(F.col("created_utc")).alias("day")
        ).agg(
            F.count("*").alias("n_comments"),
            F.sum("sentiment").alias("sentiment_sum"),
            F.count_if(classify_sentiment(F.col("sentiment")) == "negative").alias(
                "n_negative"
            ),
        )
        return daily.withColumn(
            "window_start", F.explode(F.sequence(F.date_sub("day", days - 1), "day"))
        ).drop("day")

    keys = ["search_query", "window_start"]
    output_columns = ["n_comments", *metrics]
    texts = comments.select("search_query", "created_utc", "body")
    _maintain_running_sums(
        job,
        texts,
        compute_increments,
        keys,
        lambda sums: sums.withColumns(metrics),
        output_columns,
    )


def weekly_approval(job: StreamJob, polls: DataFrame, terms: DataFrame) -> None:
    """Maintain approval per week and party as polls are published. Quarantine polls without valid dates or a party."""
    cleaned = clean_polls(polls, terms)
    is_valid = (F.col("status") == "ok") & F.col("party").isNotNull()
    days = F.col("days_in_week")
    approving = F.col("approving")
    job.keep_current(
        expand_to_weeks(cleaned.filter(is_valid))
        .groupBy("week", "party")
        .agg(
            F.count("*").alias("n_polls"),
            F.sum(days).alias("n_poll_days"),
            (
                F.sum(approving * days) / F.sum(F.when(approving.isNotNull(), days))
            ).alias("approving"),
        )
    )
    job.append(cleaned.filter(~is_valid), QUARANTINE)


def thread_bursts(
    job: StreamJob, comments: DataFrame, scorer: Scorer, compaction_ratio: float = 0.1
) -> None:
    """Maintain each post's bursts of comment activity, with their comment count and mean sentiment.

    Spark's session windows would sort all comments of a hot post in one task and, without a watermark, keep every
    burst in state. Instead, each batch is pre-aggregated into time slots. Pending slots are compacted into the
    bursts table once they reach `compaction_ratio` times its size, so a small batch does not rewrite a large table.
    Any slots still pending are merged on read.
    """
    slots, bursts = (
        job.table(name, StructType.fromDDL(_BURST_INTERVAL_SCHEMA))
        for name in ("slots", "bursts")
    )

    def read_compacted_and_pending() -> tuple[DataFrame, DataFrame]:
        first_pending_version = bursts.next_version()
        return bursts.read(before=first_pending_version), slots.written_since(
            first_pending_version
        )

    def process_batch(new_comments: DataFrame, batch_id: int) -> None:
        slots.append(
            aggregate_activity_slots(scorer(new_comments, "body")), version=batch_id
        )
        compacted, pending = read_compacted_and_pending()
        if estimated_bytes(pending) >= compaction_ratio * estimated_bytes(compacted):
            bursts.replace(extend_bursts(compacted, pending), version=batch_id)

    def read_current_bursts() -> DataFrame:
        compacted, pending = read_compacted_and_pending()
        df = (
            extend_bursts(compacted, pending) if estimated_bytes(pending) else compacted
        )
        return df.withColumn(
            "avg_sentiment", F.col("sentiment_sum") / F.col("n_comments")
        ).drop("sentiment_sum")

    job.view(RESULT, read_current_bursts)
    job.for_each_batch(comments.select("post_id", "created_utc", "body"), process_batch)
