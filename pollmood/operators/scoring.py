"""Sentiment scorers. A scorer takes a DataFrame and the name of a text column, and adds `sentiment`."""

import json
import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pollmood.functions.dates import day_of_week
from pollmood.functions.measures import classify_sentiment
from pollmood.functions.polarity import (
    ENTRY_TYPE,
    lexicon_entry,
    mean_polarity,
    score_polar_tokens,
)
from pollmood.functions.text import tokenize
from pollmood.operators.joins import lookup_join

Scorer = Callable[[DataFrame, str], DataFrame]

MAX_EMBEDDED_WORDS = 20_000


def _build_hash_lookup(lexicon_rows: list[Row]) -> Callable[[Column], Column]:
    """Build a constant-time lookup expression from an array of hash buckets, since Spark scans maps linearly."""
    buckets: list[dict] = [{} for _ in range(2 * len(lexicon_rows) + 1)]
    for row in lexicon_rows:
        buckets[row.hash % len(buckets)][row.word] = row.entry.asDict()
    buckets_json = json.dumps(
        [bucket or None for bucket in buckets], separators=(",", ":")
    )
    hash_table = F.from_json(F.lit(buckets_json), f"array<map<string, {ENTRY_TYPE}>>")
    return lambda token: F.try_element_at(
        F.get(hash_table, F.pmod(F.hash(token), len(buckets))), token
    )


class LexiconScorer:
    """Score text using a lexicon of unique lowercase `word`s, each with a `kind` and a `strength` in hundredths.

    See `pollmood.functions.polarity` for the scoring rules. Lexicons of up to `max_embedded_words` are embedded in the
    expression, which needs no shuffle or Python UDF and supports streaming. Larger lexicons are joined to the tokens.
    """

    def __init__(
        self, lexicon: DataFrame, max_embedded_words: int = MAX_EMBEDDED_WORDS
    ):
        self._lexicon = lexicon.select("word", lexicon_entry().alias("entry"))
        lexicon_rows = self._lexicon.withColumn("hash", F.hash("word")).take(
            max_embedded_words + 1
        )
        self._look_up = (
            _build_hash_lookup(lexicon_rows)
            if len(lexicon_rows) <= max_embedded_words
            else None
        )

    def __call__(self, df: DataFrame, text_column: str) -> DataFrame:
        return (
            self._with_entries(df, text_column)
            .withColumn("sentiment", mean_polarity("_entries"))
            .drop("_entries")
        )

    def polar_tokens(self, df: DataFrame, text_column: str) -> DataFrame:
        """Return one row per occurrence of a polar `word`, with its score (`worth`) scaled by `UNITS_PER_POINT`."""
        return self._with_entries(df, text_column).select(
            *df.columns, F.inline(score_polar_tokens("_entries"))
        )

    def with_unlisted_tokens(
        self, df: DataFrame, text_column: str, output_column: str
    ) -> DataFrame:
        """Add an array column of the text's out-of-vocabulary tokens."""
        oov_tokens = F.zip_with(
            tokenize(F.col(text_column)),
            "_entries",
            lambda token, entry: F.when(entry.isNull(), token),
        )
        return (
            self._with_entries(df, text_column)
            .withColumn(output_column, F.array_compact(oov_tokens))
            .drop("_entries")
        )

    def _with_entries(self, df: DataFrame, text_column: str) -> DataFrame:
        tokens = tokenize(F.col(text_column))
        if self._look_up:
            return df.withColumn("_entries", F.transform(tokens, self._look_up))
        if df.isStreaming:
            raise ValueError(
                "A lexicon this large is joined, so score each batch of the stream in foreachBatch"
            )
        keyed = df.withColumn("_digest", F.unhex(F.sha2(text_column, 256)))
        texts = keyed.select("_digest", text_column).distinct()
        token_entries = lookup_join(
            texts.select("_digest", F.posexplode(tokens).alias("at", "word")),
            self._lexicon,
            ["word"],
        )
        sorted_entries = F.sort_array(F.collect_list(F.struct("at", "entry")))["entry"]
        entries_per_text = token_entries.groupBy("_digest").agg(
            sorted_entries.alias("_entries")
        )
        return lookup_join(keyed, entries_per_text, ["_digest"]).select(
            *df.columns, "_entries"
        )


class FunctionScorer:
    """Score text with any Python function, run as a pandas UDF over Arrow batches on the executors.

    The score defaults to 0 if the text is null or empty, or if the function raises or returns None or NaN.
    """

    def __init__(self, score_fn: Callable[[str], float | None]):
        def safe_score(text: str | None) -> float:
            try:
                score = float(score_fn(text)) if text else 0.0
            except Exception:
                return 0.0
            return 0.0 if math.isnan(score) else score

        @F.pandas_udf("double")
        def score_batch(texts: pd.Series) -> pd.Series:
            return texts.map(safe_score).astype("float64")

        self._score_batch = score_batch

    def __call__(self, df: DataFrame, text_column: str) -> DataFrame:
        return df.withColumn("sentiment", self._score_batch(text_column))


def _score_and_label(df: DataFrame, text_column: str, scorer: Scorer) -> DataFrame:
    return scorer(df, text_column).withColumns(
        {
            "sentiment_category": classify_sentiment(F.col("sentiment")),
            "day_of_week": day_of_week(F.col("created_utc")),
        }
    )


def score_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `sentiment`, `sentiment_category` and `day_of_week`. Only the title is scored, never the self-text."""
    return _score_and_label(posts, "title", scorer)


def score_comments(comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each comment's body and add `sentiment`, `sentiment_category` and `day_of_week`."""
    return _score_and_label(comments, "body", scorer)
