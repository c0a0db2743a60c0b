"""Queries that run each corpus operator on a full table in a folder. Large outputs are summarised as digests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.execution import spread
from pollmood.llm.bpe import BpeCodec, decode_ids, encode_texts, read_tokenizer
from pollmood.llm.corpus import (
    Corpus,
    is_language_holdout,
    is_quality_holdout,
    build_training_sequences,
)
from pollmood.llm.language import identify_language
from pollmood.llm.neighbours import NeighbourIndex
from pollmood.llm.pii.candidates import KINDS
from pollmood.llm.pii.model import PiiModel
from pollmood.llm.pii.redaction import find_personal_data
from pollmood.llm.quality import score_quality
from pollmood.llm.sharding import assign_shards
from pollmood.llm.simhash import find_near_duplicate_groups
from pollmood.llm.warc import index_pages, read_archives, write_archives
from pollmood.sources.scratch import create_scratch_folder


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    corpus = Corpus(spark, folder)
    predictions = score_quality(corpus.texts, corpus.quality_model(), threshold=0.3)
    return predictions.select(
        "doc_id", is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether the document was held out from training."""
    corpus = Corpus(spark, folder)
    predictions = identify_language(corpus.texts, corpus.language_model())
    return predictions.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of each document's tokens in packed training sequences of up to 2,048 tokens."""
    return build_training_sequences(Corpus(spark, folder).table("documents")).drop(
        "ids"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-level BPE token count, with digests of its token ids and decoded text."""
    codec = BpeCodec(read_tokenizer("word_bpe_49k.json"))
    return decode_ids(encode_texts(Corpus(spark, folder).texts, codec), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards. Adding shards requires a full reshard."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded_df = assign_shards(
        Corpus(spark, folder).table("documents"),
        40,
        overhead=16,
        carry=["doc_id", checksum],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = Corpus(spark, folder).table("embeddings")
    return NeighbourIndex(vectors).nearest(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII spans in each document. The counts and digest include only spans flagged as `certain`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return find_personal_data(Corpus(spark, folder).texts, PiiModel.load()).select(
        "doc_id",
        *(count_spans(certain_spans, kind) for kind in KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and the minimum id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of three.
    """
    groups = find_near_duplicate_groups(
        Corpus(spark, folder).texts, shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read them back and index them."""
    archive_path = f"{create_scratch_folder(spark, 'crawl')}/archives"
    write_archives(
        spread(Corpus(spark, folder).table("pages")),
        archive_path,
        datetime.now(UTC),
        min_revisit_bytes=0,
    )
    return index_pages(read_archives(spark, archive_path))
