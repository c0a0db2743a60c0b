"""A small default English sentiment lexicon."""

from pyspark.sql import DataFrame, SparkSession

from pollmood import schemas

# A small general-purpose word list, keyed by (kind, strength in hundredths).
_WORDS = {
    (
        "polar",
        90,
    ): "amazing brilliant excellent fantastic magnificent outstanding perfect superb wonderful",
    (
        "polar",
        75,
    ): "admirable awesome beautiful best delighted great impressive inspiring love loved thrilled",
    (
        "polar",
        60,
    ): "brave competent effective generous glad good grateful happy honest proud successful wise",
    (
        "polar",
        45,
    ): "better capable confident fair helpful hopeful nice optimistic reliable smart strong trustworthy",
    (
        "polar",
        25,
    ): "acceptable calm decent fine improved okay promising reasonable safe sensible solid stable useful",
    (
        "polar",
        -25,
    ): "boring confusing costly doubtful dull mediocre meh messy questionable risky shaky unclear",
    (
        "polar",
        -45,
    ): "annoying bitter broken careless failed poor sad unfair useless weak worried worrying worse wrong",
    (
        "polar",
        -60,
    ): "angry ashamed bad dangerous disappointing dishonest foolish harmful incompetent reckless stupid",
    (
        "polar",
        -75,
    ): "absurd corrupt cruel furious hate hated miserable outrageous pathetic ridiculous rotten shameful",
    (
        "polar",
        -90,
    ): "appalling atrocious awful catastrophic disastrous disgusting evil horrible terrible worst",
    ("intensifier", 160): "absolutely completely extremely incredibly totally utterly",
    ("intensifier", 130): "deeply highly really so too truly very",
    ("intensifier", 60): "fairly mildly rather slightly somewhat",
    (
        "negator",
        0,
    ): "aren't can't didn't doesn't don't hardly isn't neither never no nor not wasn't weren't won't",
}


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in word list as a lexicon DataFrame."""
    rows = [
        (word, kind, strength)
        for (kind, strength), words in _WORDS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(rows, schemas.LEXICON).coalesce(1)
