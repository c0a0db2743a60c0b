"""Test the sentiment scorers against worked examples and a pure Python reference implementation."""

import math
from fractions import Fraction
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollmood import schemas
from pollmood.operators.english import english_lexicon
from pollmood.operators.scoring import (
    FunctionScorer,
    LexiconScorer,
    score_comments,
    score_posts,
)
from tests.awkward_tables import SEPARATORS, WORDS
from tests.support import LEXICON, rows, table, values

EXAMPLES = {
    "good": 0.7,
    "very good": 0.91,
    "not good": -0.35,
    "not very bad": 0.455,
    "very great": 1.0,
    "not very great": -0.5,
    "not very very good": 0.91,
    "very not good": -0.35,
    "not plain good": 0.7,
    "Not. GOOD!": -0.35,
    "ISN’T NAÏVE": 0.15,
    "good_2 **good** goodness 'good'": 0.7,
    "good bad": 0.0,
    "very": 0.0,
    "": 0.0,
    None: 0.0,
    "plain " * 20_000 + "bad": -0.7,
}


def scores(spark, scorer, texts) -> list[float]:
    scored = scorer(table(spark, "place int, text string", enumerate(texts)), "text")
    return [sentiment for _, sentiment in rows(scored, "place", "sentiment")]


def reference_sentiment(text: str) -> float:
    entries = {
        word: (kind, Fraction(strength, 100)) for word, kind, strength in LEXICON
    }
    char_groups = groupby(
        text.lower().replace("’", "'"), lambda char: char.isalpha() or char == "'"
    )
    tokens = [(None, 0)] * 2 + [
        entries.get("".join(chars), (None, 0))
        for is_word, chars in char_groups
        if is_word
    ]
    polarities = []
    for (prev2_kind, _), (prev_kind, factor), (kind, polarity) in zip(
        tokens, tokens[1:], tokens[2:], strict=False
    ):
        if kind == "polar":
            if prev_kind == "intensifier":
                polarity = max(-1, min(1, polarity * factor))
                prev_kind = prev2_kind
            polarities.append(
                Fraction(-polarity, 2) if prev_kind == "negator" else polarity
            )
    return float(Fraction(sum(polarities), len(polarities) or 1))


@pytest.mark.parametrize("max_embedded_words", [100, 3], ids=["embedded", "joined"])
def test_worked_examples(spark, lexicon, max_embedded_words):
    scorer = LexiconScorer(lexicon, max_embedded_words)
    assert scores(spark, scorer, [*EXAMPLES] * 2) == [*EXAMPLES.values()] * 2


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(WORDS + SEPARATORS), max_size=30).map(" ".join),
        min_size=20,
        max_size=50,
    )
)
def test_scores_match_reference_implementation(spark, scorer, texts):
    assert scores(spark, scorer, texts) == [reference_sentiment(text) for text in texts]


def test_empty_lexicon_returns_zero_scores(spark):
    assert scores(
        spark, LexiconScorer(table(spark, schemas.LEXICON, [])), ["good", None]
    ) == [0.0, 0.0]


def test_mean_at_threshold_is_classified_as_positive(spark, scorer):
    comments = table(
        spark,
        "forum_comments",
        [{"body": "okay " * n} for n in range(1, 40)] + [{"body": "great bad"}],
    )
    assert set(values(score_comments(comments, scorer), "sentiment_category")) == {
        "positive"
    }


def test_post_sentiment_ignores_selftext(spark, scorer):
    posts = table(
        spark,
        "forum_posts",
        [{"title": "good", "selftext": "bad"}, {"selftext": "bad"}],
    )
    assert values(score_posts(posts, scorer), "sentiment") == [0.0, 0.7]


@pytest.mark.parametrize("max_embedded_words", [100, 3], ids=["embedded", "joined"])
def test_polar_tokens_returns_one_row_per_occurrence(
    spark, lexicon, max_embedded_words
):
    texts = table(spark, "text string", [("good, not good",), ("plain",), (None,)])
    tokens = LexiconScorer(lexicon, max_embedded_words).polar_tokens(texts, "text")
    assert rows(tokens, "word", "worth") == [("good", -7000), ("good", 14000)]


def test_function_scorer_isolates_failures_per_row(spark):
    return_values = {
        "fine": 0.25,
        "whole": 3,
        "none": None,
        "nan": math.nan,
        "word": "high",
    }
    scorer = FunctionScorer(return_values.__getitem__)
    assert scores(spark, scorer, [*return_values, "raises", "", None]) == [
        0.25,
        3.0,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_builtin_lexicon_scores_english_text(spark):
    assert scores(
        spark,
        LexiconScorer(english_lexicon(spark)),
        ["An excellent plan", "It isn't honest"],
    ) == [0.9, -0.3]
    words = values(english_lexicon(spark), "word")
    assert len(words) == len(set(words))
