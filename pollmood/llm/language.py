"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, with an escape cost for each longer context. The predicted language is the one that encodes the text in
the fewest bits. Escapes use method C with full exclusion (Moffat, 1990), and counts are frozen after training. Scoring
includes an uncompressed baseline, so text in an unknown language or script gets a low score rather than a confident
match to the closest known language.

A tree node is packed into an integer: a leading 1 bit, then the context bytes, then the next byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollmood.llm.batches import (
    BLOCK_SIZE,
    PADDING_BYTE,
    flatten_bytes,
    map_blocks,
    whole_text,
)
from pollmood.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6
UNCODED_BITS_PER_BYTE = 8


def _pad_text(text_col: str, order: int) -> Column:
    """Return the text as bytes, prefixed with `order` padding bytes as the start-of-text context."""
    return F.concat(
        F.lit(bytes([PADDING_BYTE] * order)), whole_text(text_col).cast("binary")
    )


def _iter_deepest_nodes(
    data: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, nodes) for each block of padded text bytes, with one full-context node per byte."""
    for start in range(order, len(data), BLOCK_SIZE):
        end = min(start + BLOCK_SIZE, len(data))
        nodes = np.ones(end - start, np.int64)
        for lag in range(order, -1, -1):
            nodes <<= 8
            nodes |= data[start - lag : end - lag]
        yield start, nodes


def _suffix_nodes(nodes: np.ndarray, length: int) -> np.ndarray:
    return nodes & (1 << 8 * length) - 1 | 1 << 8 * length


class ContextTree:
    """Per-context byte encoding costs and escape costs, in bits, for one language."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[tuple[pd.Series, pd.Series]] = []
        # The empty context falls back to a uniform one (order -1), which counts every byte once and needs no escape.
        parent_counts = pd.Series({1: 1})
        parent_totals = pd.Series({1: 256})
        for depth in range(order + 1):
            at_depth = nodes >> 8 * (depth + 1) == 1
            node_counts = pd.Series(counts[at_depth], nodes[at_depth])
            contexts = nodes[at_depth] >> 8
            escapes = node_counts.groupby(contexts).size()
            totals = node_counts.groupby(contexts).sum() + escapes
            # After an escape, this context's bytes are excluded from the shorter parent context. That scales all the
            # remaining probabilities by the same factor, so the factor is included in the escape cost.
            excluded_counts = (
                parent_counts[_suffix_nodes(nodes[at_depth], depth)]
                .groupby(contexts)
                .sum()
            )
            backoff_totals = parent_totals[
                _suffix_nodes(totals.index.to_numpy(), max(depth - 1, 0))
            ].to_numpy()
            escape_bits = np.log2(
                totals
                / escapes
                * (backoff_totals - excluded_counts).clip(lower=1)
                / backoff_totals
            )
            self._levels.append(
                (np.log2(totals[contexts].to_numpy() / node_counts), escape_bits)
            )
            parent_counts, parent_totals = node_counts, totals

    def code_lengths(self, nodes: np.ndarray) -> np.ndarray:
        """Return the code length in bits for the last byte of each full-context node. Padding costs zero bits."""
        bits = np.zeros(len(nodes))
        pending = np.flatnonzero(nodes & 0xFF != PADDING_BYTE)
        for depth, (byte_bits, escape_bits) in reversed(list(enumerate(self._levels))):
            suffixes = _suffix_nodes(nodes[pending], depth + 1)
            suffix_bits = byte_bits.reindex(suffixes).to_numpy()
            escaped = np.isnan(suffix_bits)
            bits[pending[~escaped]] += suffix_bits[~escaped]
            pending = pending[escaped]
            bits[pending] += escape_bits.reindex(
                suffixes[escaped] >> 8, fill_value=0.0
            ).to_numpy()
        bits[pending] += UNCODED_BITS_PER_BYTE
        return bits


def _count_deepest_nodes(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            data, _ = flatten_bytes(
                batch["bytes"].filter(pc.equal(batch["lang"], language))
            )
            for _, nodes in _iter_deepest_nodes(data, order):
                nodes, counts = pc.value_counts(
                    nodes[nodes & 0xFF != PADDING_BYTE]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(nodes)),
                        "node": nodes,
                        "count": counts,
                    }
                )


def count_nodes(docs: DataFrame, order: int) -> DataFrame:
    """Return the `count` per `lang` and `node` over all labelled texts. Tasks pre-aggregate before the shuffle."""
    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", _pad_text("text", order).alias("bytes")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_deepest_nodes, order), "lang string, node long, count long"
    )
    leaf_counts = partial_counts.groupBy("lang", "node").agg(
        F.sum("count").alias("count")
    )
    leading_bits = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.explode(
        F.array(*(F.col("node") % bit + bit for bit in leading_bits))
    ).alias("node")
    return (
        leaf_counts.select("lang", suffixes, "count")
        .groupBy("lang", "node")
        .agg(F.sum("count").alias("count"))
    )


def _prune_rare_nodes(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language to an equal share of `max_nodes`, using the lowest count threshold that fits.

    A node is at least as frequent as any longer node it is a suffix of, so the result is still a tree.
    """
    binned = counts.withColumn("grade", F.floor(8 * F.log2("count")))
    histogram = binned.groupBy("lang", "grade").count()
    num_languages = counts.agg(F.count_distinct("lang")).scalar()
    cumulative_nodes = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    retained_bins = histogram.withColumn("nodes", cumulative_nodes).where(
        F.col("nodes") * num_languages <= max_nodes
    )
    # Every retained bin contains at least one node, so the broadcast has at most `max_nodes` rows.
    return binned.join(
        F.broadcast(retained_bins), ["lang", "grade"], "left_semi"
    ).select(*counts.columns)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
    ) -> "LanguageModel":
        """Fit the model by counting contexts of up to `order` bytes in the full `text` of rows with a non-null `lang`.

        The trees are shipped to every task, so their combined size is capped at `max_nodes`. Above that, each language
        drops its rarest nodes and encodes those bytes in shorter contexts. Languages with no text are omitted.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 1 to {MAX_ORDER}")
        nodes = (
            _prune_rare_nodes(materialize(count_nodes(docs, order)), max_nodes)
            .toArrow()
            .to_pandas()
        )
        trees = {
            language: ContextTree(
                lang_nodes["node"].to_numpy(), lang_nodes["count"].to_numpy(), order
            )
            for language, lang_nodes in nodes.groupby("lang")
        }
        return cls(order, trees)

    def code_lengths(self, padded_texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text in each language."""
        data, offsets = flatten_bytes(padded_texts)
        bits = np.zeros((len(padded_texts), len(self.trees)))
        for start, nodes in _iter_deepest_nodes(data, self.order):
            rows = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, start + len(nodes)),
            )
            text_starts = np.maximum(offsets[rows] - start, 0)
            codes, unique_nodes = pd.factorize(nodes)
            for column, tree in enumerate(self.trees.values()):
                bits[rows, column] += np.add.reduceat(
                    tree.code_lengths(unique_nodes).take(codes), text_starts
                )
        return bits

    def predict(self, padded_texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(padded_texts)
        min_bits = bits.min(axis=1)
        lengths = np.diff(flatten_bytes(padded_texts)[1]) - self.order
        candidate_bits = np.column_stack([bits, UNCODED_BITS_PER_BYTE * lengths])
        # Round away floating-point differences from summation order, which depends on a text's position in the batch.
        columns = {
            "lang_pred": pa.array(list(self.trees)).take(bits.argmin(axis=1)),
            "score": np.exp2(
                -np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1)
            ).round(9),
            "bits_per_byte": (min_bits / np.maximum(lengths, 1)).round(9),
        }
        return pa.record_batch(columns).to_struct_array()


def _predict_language(model: LanguageModel) -> Column:
    schema = "lang_pred string, score double, bits_per_byte double"
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(
        f"struct<{schema}>"
    )
    if not model.trees:
        return undetermined
    predicted = map_blocks(model.predict, _pad_text("text", model.order), schema)
    return F.when(F.col("text").rlike(r"\p{L}"), predicted).otherwise(undetermined)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` and its `bits_per_byte` over the full `text`, without a shuffle.

    `score` is the language's posterior probability under a uniform prior over all languages and a random-bytes
    baseline, so it is near 0 for text that no language can compress. Ties are broken alphabetically by language.

    Text that is null or contains no letters gets `und`, 0 and null, as does every text if the model has no languages.
    """
    predictions = docs.withColumn("lang_pred", _predict_language(model))
    return predictions.withColumns(
        {
            name: F.col("lang_pred")[name]
            for name in ("lang_pred", "score", "bits_per_byte")
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose `identify_language` score is above `min_score`, leaving the schema unchanged."""
    return docs.where(_predict_language(model)["score"] > min_score)
