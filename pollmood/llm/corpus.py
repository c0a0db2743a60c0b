"""Read corpus tables from a directory and train models on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.execution import spread
from pollmood.llm.bpe import BpeCodec, read_tokenizer
from pollmood.llm.language import LanguageModel
from pollmood.llm.packing import pack_documents
from pollmood.llm.quality import QualityModel
from pollmood.sources.filesystem import literal_path
from pollmood.sources.tables import get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048


def is_quality_holdout() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from quality model training."""
    return _in_fold(0, folds=5)


def is_language_holdout() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return _in_fold(2, folds=4)


def _in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Run `pack_documents` with the corpus tokenizer and add `ids_crc32`, a checksum of each segment's token ids."""
    codec = BpeCodec(read_tokenizer(PACKING_TOKENIZER))
    segments = pack_documents(spread(docs), codec, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


class Corpus:
    """A directory containing the Parquet tables `documents`, `labels`, `embeddings` and `pages`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(get_table_path(self.folder, name)))

    @property
    def texts(self) -> DataFrame:
        return spread(self.table("documents")).select("doc_id", "text")

    def language_model(self) -> LanguageModel:
        return LanguageModel.fit(
            spread(self.table("documents").filter(~is_language_holdout()))
        )

    def quality_model(self) -> QualityModel:
        labels = (
            self.table("labels")
            .filter(~is_quality_holdout())
            .select("doc_id", F.col("quality").alias("label"))
        )
        return QualityModel.fit(self.table("documents"), labels)
