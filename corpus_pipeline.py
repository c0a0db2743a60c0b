"""Convert raw documents into packed training sequences: `python corpus_pipeline.py <tables> <output>`.

Each stage takes a SparkSession, the previous stage's output and the directory of tables used to train the models.
Every stage except the last preserves its input columns, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.execution import spread
from pollmood.llm.corpus import Corpus, build_training_sequences
from pollmood.llm.language import filter_by_language_score
from pollmood.llm.pii.model import PiiModel
from pollmood.llm.pii.redaction import redact_personal_data
from pollmood.llm.quality import filter_by_quality_score
from pollmood.llm.simhash import drop_near_duplicates
from pollmood.session import build_session
from pollmood.sources.scratch import ScratchTable


def filter_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, matches no trained language or matches several equally."""
    return filter_by_language_score(
        spread(docs), Corpus(spark, tables_dir).language_model(), min_score=0.5
    )


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return filter_by_quality_score(
        spread(docs), Corpus(spark, tables_dir).quality_model(), threshold=0.3
    )


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest ID, even if that row is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. Null text stays null and keeps its original `n_chars`."""
    redacted = redact_personal_data(spread(docs), PiiModel.load())
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize documents and return the packed sequence segments. Null text yields only the end-of-document token."""
    return build_training_sequences(docs)


STAGES = [
    ("language", filter_language),
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is materialized as Parquet and deleted once the next is written."""
    docs = Corpus(spark, tables_dir).table("documents")
    scratch_table = None
    for _, stage in STAGES:
        scratch_table = ScratchTable(
            stage(spark, docs, tables_dir), replacing=scratch_table
        )
        docs = scratch_table.rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
