"""Text quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks, which pass through a convolution, max pooling and a hidden layer. The hidden
activations are averaged over all chunks to produce one probability, so the entire text contributes to the score.

The filters are narrower than a word and cannot detect repeated words. The input therefore has an extra channel that
measures, at each position, how much of the text repeats the immediately preceding bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollmood.llm.batches import (
    PADDING_BYTE,
    unflatten_bytes,
    flatten_bytes,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    whole_text,
)

CHUNK_BYTES = 128
CHUNK_OVERLAP = 16
FILTER_WIDTH = 4
FILTERS = 32
HIDDEN_UNITS = 32
REPEAT_LOOKBACK_BYTES = 32

_POSITIONS = CHUNK_BYTES - FILTER_WIDTH + 1
_REPEAT_FRACTIONS = np.linspace(0, 1, REPEAT_LOOKBACK_BYTES + 1, dtype=np.float32)
_CHUNKS_PER_PASS = 32
_CHUNKS_PER_COPY = 512
_DOCUMENTS_PER_STEP = 32
_CHUNKS_PER_STEP = 4
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05

Weights = dict[str, np.ndarray]


class _Chunks:
    """Evenly spaced chunks spanning each text. Chunks overlap unless `limit` caps the number per text."""

    def __init__(self, texts: pa.Array, limit: int | None = None):
        data, offsets = flatten_bytes(texts)
        max_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = (1 - (-max_start // (CHUNK_BYTES - CHUNK_OVERLAP))).clip(1, limit)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        chunk_idx = concat_ranges(np.zeros_like(self.counts), self.counts)
        self._starts = (
            offsets[self.owners]
            + chunk_idx
            * max_start[self.owners]
            // np.maximum(self.counts - 1, 1)[self.owners]
        )
        self._ends = offsets[self.owners + 1]
        self._data = np.append(data, np.uint8(PADDING_BYTE))

    def __getitem__(self, key: slice) -> np.ndarray:
        """Return one row of bytes per chunk. Only texts shorter than a chunk are padded."""
        byte_idx = self._starts[key, None] + np.arange(CHUNK_BYTES)
        return self._data[np.where(byte_idx < self._ends[key, None], byte_idx, -1)]


def _count_repeats(chunks: np.ndarray) -> np.ndarray:
    """Count the repeats among the last `REPEAT_LOOKBACK_BYTES` windows, indexed by (position, chunk).

    A window is a repeat if it equals one that starts at most `REPEAT_LOOKBACK_BYTES` bytes earlier.
    """
    by_position = np.ascontiguousarray(chunks.T)
    windows = np.zeros((_POSITIONS, len(chunks)), np.uint32)
    for tap in range(FILTER_WIDTH):
        windows <<= 8
        windows |= by_position[tap : tap + _POSITIONS]
    is_repeat = np.zeros(windows.shape, bool)
    for lag in range(1, REPEAT_LOOKBACK_BYTES + 1):
        is_repeat[lag:] |= windows[lag:] == windows[:-lag]
    is_repeat &= by_position[:_POSITIONS] != PADDING_BYTE
    counts = is_repeat.astype(np.uint8)
    for lag in range(1, REPEAT_LOOKBACK_BYTES):
        counts[lag:] += is_repeat[:-lag].view(np.uint8)
    return counts


def _convolve(
    weights: Weights, chunks: np.ndarray, repeat_counts: np.ndarray
) -> np.ndarray:
    """Compute feature maps indexed by (position, chunk, filter).

    Inputs have few distinct values, so each filter tap is a table lookup.
    """
    by_position = np.ascontiguousarray(chunks.T, np.intp)
    feature_maps = np.outer(_REPEAT_FRACTIONS, weights["echo"]).take(
        repeat_counts, axis=0
    )
    for tap in range(FILTER_WIDTH):
        feature_maps += weights["filters"][tap].take(
            by_position[tap : tap + _POSITIONS], axis=0
        )
    return feature_maps


def _max_pool(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Convolve each chunk and max-pool over positions, in batches small enough to fit in the CPU cache."""
    repeat_counts = _count_repeats(chunks)
    slices = (
        slice(start, start + _CHUNKS_PER_PASS)
        for start in range(0, len(chunks), _CHUNKS_PER_PASS)
    )
    return np.concatenate(
        [
            _convolve(weights, chunks[batch], repeat_counts[:, batch]).max(axis=0)
            for batch in slices
        ]
    )


def _hidden_activations(weights: Weights, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)


def _output_probability(weights: Weights, mean_hidden: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        (mean_hidden @ weights["output"] + weights["output_bias"]) / 2
    )


def loss_gradients(
    weights: Weights, documents: Sequence[np.ndarray], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss. Each document is an array of chunks."""
    chunks = np.concatenate(documents)
    counts = np.array([len(document) for document in documents])
    repeat_counts = _count_repeats(chunks)
    feature_maps = _convolve(weights, chunks, repeat_counts)
    pooled = feature_maps.max(axis=0)
    hidden = _hidden_activations(weights, pooled)
    mean_hidden = (
        np.add.reduceat(hidden, lengths_to_offsets(counts)[:-1]) / counts[:, None]
    )

    grad_logit = (_output_probability(weights, mean_hidden) - labels) / len(labels)
    grad_hidden = np.outer(
        np.repeat(grad_logit / counts, counts), weights["output"]
    ) * (hidden > 0)
    grad_pooled = grad_hidden @ weights["hidden"].T
    grad_filters = np.zeros(weights["filters"].shape)
    max_idx = (feature_maps == pooled).argmax(axis=0)
    for tap in range(FILTER_WIDTH):
        np.add.at(
            grad_filters[tap],
            (np.take_along_axis(chunks, max_idx + tap, 1), np.arange(FILTERS)),
            grad_pooled,
        )
    return {
        "filters": grad_filters,
        "echo": (
            _REPEAT_FRACTIONS[np.take_along_axis(repeat_counts.T, max_idx, 1)]
            * grad_pooled
        ).sum(axis=0),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": mean_hidden.T @ grad_logit,
        "output_bias": grad_logit.sum(keepdims=True),
    }


def _train(
    documents: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train with mini-batch AdamW and linear learning rate decay. The initial weights predict the class prior."""
    rng = np.random.default_rng(seed)
    weights = {
        "filters": rng.normal(0, 0.1, (FILTER_WIDTH, 256, FILTERS)).astype(np.float32),
        "echo": rng.normal(0, 1, FILTERS).astype(np.float32),
        "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
    }
    if len(set(labels)) < 2:
        return weights
    exp_avg, exp_avg_sq = (
        {name: np.zeros(value.shape) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_DOCUMENTS_PER_STEP)
        batch = [
            documents[index][rng.permutation(len(documents[index]))[:_CHUNKS_PER_STEP]]
            for index in batch_idx
        ]
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for name, gradient in loss_gradients(weights, batch, labels[batch_idx]).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return weights


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chunks: int, seed: int
) -> pa.Table:
    """Collect `label` and `chunks` for the labelled documents with the lowest id hashes.

    No other text is shuffled or sent to the driver.
    """

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .orderBy(F.xxhash64("doc_id", F.lit(seed)), *df.columns)
            .limit(max_documents)
        )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = _Chunks(texts, max_chunks)
        return unflatten_bytes(
            chunks[:].ravel(), lengths_to_offsets(chunks.counts) * CHUNK_BYTES
        ).cast(pa.binary())

    valid_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .filter(F.col("label").isin(0, 1))
        .distinct()
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    chunks = map_blocks(chunk_texts, whole_text("text"), "binary")
    return sample_by_hash(
        labelled_docs.select("doc_id", "label", chunks.alias("chunks"))
    ).toArrow()


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Its weights take about 140 KB regardless of the training data."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8000,
        max_chunks: int = 16,
        steps: int = 800,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on `labels` (`doc_id`, `label`), where 1 is good and 0 is bad. Other labels and null ids are skipped.

        Training uses a deterministic sample of up to `max_documents` labelled documents, each with up to `max_chunks`
        chunks spaced evenly over its full length. Duplicate rows are dropped. Unless both classes are present, the
        model always predicts the smoothed positive rate, which is 0.5 for an empty sample.
        """
        sample = _sample_training_data(docs, labels, max_documents, max_chunks, seed)
        documents = [
            np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, CHUNK_BYTES)
            for value in sample["chunks"]
        ]
        return cls(_train(documents, sample["label"].to_numpy(), steps, seed))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        chunks = _Chunks(texts)
        hidden_sums = np.zeros((len(texts), HIDDEN_UNITS))
        for start in range(0, len(chunks.owners), _CHUNKS_PER_COPY):
            batch = slice(start, start + _CHUNKS_PER_COPY)
            hidden = _hidden_activations(
                self.weights, _max_pool(self.weights, chunks[batch])
            )
            text_idx, first_chunk_idx = np.unique(
                chunks.owners[batch], return_index=True
            )
            hidden_sums[text_idx] += np.add.reduceat(hidden, first_chunk_idx)
        # Round off differences caused by summation order, which depends on a text's position in the batch.
        return pa.array(
            _output_probability(
                self.weights, hidden_sums / chunks.counts[:, None]
            ).round(9)
        )


def _predict_quality(model: QualityModel) -> Column:
    return map_blocks(model.probabilities, whole_text("text"), "double")


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and `predicted` (1 if `score >= threshold`, else 0).

    Rows are scored independently, without a shuffle. Null or empty text is scored as one chunk of padding.
    """
    return docs.withColumn("score", _predict_quality(model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, preserving the input schema."""
    return docs.filter(_predict_quality(model) >= threshold)
