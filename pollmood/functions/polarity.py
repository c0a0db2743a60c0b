"""Lexicon sentiment scoring, based on Taboada et al., "Lexicon-Based Methods for Sentiment Analysis" (2011).

A polar word's base score is its strength. An immediately preceding intensifier scales it, clipped to ±1. A negator
immediately before the word or its intensifier multiplies it by -0.5. A text's score is the mean over its polar words.

Token scores are fixed-point integers in units of 1/20,000 (1/100 * 1/100 * 1/2). Sums are therefore exact, so a text
on the boundary between two categories is classified deterministically.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_POINT = 20_000

# Lexicon entry schema. The field matching the word's kind holds its strength; the other two are null.
ENTRY_TYPE = "struct<word: string, polar: bigint, intensifier: bigint, negator: bigint>"

_TOKEN_SCORE_SQL = """
    IF(get(known, place - 1).intensifier IS NULL,
       entry.polar * 100 * IF(get(known, place - 1).negator IS NULL, 2, -1),
       greatest(-10000, least(10000, entry.polar * get(known, place - 1).intensifier))
           * IF(get(known, place - 2).negator IS NULL, 2, -1))"""


def lexicon_entry() -> Column:
    """Convert a lexicon table row to an `ENTRY_TYPE` struct."""
    field_exprs = (
        f"IF(kind = '{kind}', bigint(strength), NULL) AS {kind}"
        for kind in ("polar", "intensifier", "negator")
    )
    return F.expr(f"struct(word, {', '.join(field_exprs)})")


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding: `value` is evaluated once per row, however often `body` references it as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _polar_token_scores_sql(entries_col: str) -> str:
    token_sql = f"IF(entry.polar IS NULL, NULL, struct(entry.word AS word, {_TOKEN_SCORE_SQL} AS worth))"
    return _let_sql(
        "known",
        entries_col,
        f"array_compact(transform(known, (entry, place) -> {token_sql}))",
    )


def score_polar_tokens(entries_col: str) -> Column:
    """Return each polar token's `word` and score (`worth`). `entries_col` has one entry per token, null if unknown."""
    return F.expr(_polar_token_scores_sql(entries_col))


def mean_polarity(entries_col: str) -> Column:
    """Return the mean score of the polar tokens in `entries_col`, or 0 if the text is null or has no polar words."""
    sum_sql = "aggregate(uses.worth, 0L, (so_far, worth) -> so_far + worth)"
    mean_sql = _let_sql(
        "uses",
        _polar_token_scores_sql(entries_col),
        f"try_divide({sum_sql}, size(uses) * {UNITS_PER_POINT}D)",
    )
    return F.expr(f"coalesce({mean_sql}, 0D)")
