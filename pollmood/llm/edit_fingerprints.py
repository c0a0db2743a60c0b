"""Text fingerprints that embed edit distance into Hamming distance.

A random walk emits the current character, then uses a random bit to decide whether to advance. The bit depends only on
the step and the character, and is shared by all texts. Walks over identical substrings therefore stay aligned, and
quickly realign after an insertion or deletion (Chakraborty, Goldenberg and Koucký, 2016). A fingerprint samples
the output of several walks. Documents that match on a full band of samples become candidates and are verified against
all samples. When both texts are available, exact edit distance is the final check.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollmood.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_blocks,
    lengths_to_offsets,
    whole_text,
)
from pollmood.llm.edit_distance import edit_distance
from pollmood.llm.grouping import PairPredicate, group_similar_fingerprints

# A vectorized step costs about the same for one text as for hundreds, so large blocks are more efficient.
_BLOCK_BYTES = 32 << 20
_RANDOM_TABLE_SIZE = 1 << 15


def _encode_symbols(text: str) -> bytes:
    """Encode each character as one non-zero byte. ASCII characters never collide with each other."""
    return (
        (np.frombuffer(text.encode("utf-32-le"), "<u4") % 251 + 1)
        .astype(np.uint8)
        .tobytes()
    )


@dataclass(frozen=True)
class EditEmbedding:
    """Embeds texts as fingerprints of `walks * samples` bytes, comparable only when built with the same settings."""

    walks: int = 4
    samples: int = 64
    band_samples: int = 8
    min_likeness: float = 0.8
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.walks, self.samples, self.band_samples) < 1
            or self.samples % self.band_samples
        ):
            raise ValueError(
                "There must be a walk, and its samples must form whole bands"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint the full text. Null or empty text yields all zeros; no other fingerprint contains a zero byte."""
        return map_blocks(self.embed, whole_text(text), "binary", _BLOCK_BYTES)

    def cells(self, fingerprint: Column) -> Column:
        starts = range(1, self.walks * self.samples + 1, self.band_samples)
        return F.array(
            *(
                F.xxhash64(F.lit(pos), F.substring(fingerprint, pos, self.band_samples))
                for pos in starts
            )
        )

    def pair_test(self, fingerprints: pa.Array) -> PairPredicate:
        return (
            lambda left, right: self.likeness(
                fingerprints.take(left), fingerprints.take(right)
            )
            >= self.min_likeness
        )

    def likeness(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the fraction of equal samples (0 to 1) in the best-matching walk. Unrelated prose scores about 0.1."""
        return self._agreement(left, right, self.samples).mean(axis=2).max(axis=1)

    def share_a_band(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self._agreement(left, right, self.band_samples).all(axis=2).any(axis=1)

    def embed(self, texts: pa.Array) -> pa.Array:
        """Fingerprint texts with vectorized walks. Each runs for twice the text length, the average traversal time."""
        encoded_texts = [_encode_symbols(text.as_py()) for text in texts]
        lengths = np.array([len(text) for text in encoded_texts], np.int64)
        symbols = np.frombuffer(b"".join(encoded_texts), np.uint8)
        del encoded_texts
        order = np.argsort(lengths)
        starts = lengths_to_offsets(lengths)[order]
        steps = 2 * lengths[order]
        last_pos = starts + lengths[order] - 1

        rng = np.random.default_rng(self.seed)
        random_bits = rng.integers(2, size=_RANDOM_TABLE_SIZE + 256 * self.walks)
        # Track one position per walk per text, shortest text first, so the active walks are always at the end.
        positions = np.repeat(starts, self.walks)
        bit_offsets = np.tile(256 * np.arange(self.walks), len(texts))
        samples = np.zeros((len(texts), self.walks, self.samples), np.uint8)
        step = 0
        for sample_step, walk, sample in self._schedule(steps.max(initial=0)):
            num_done = steps.searchsorted(sample_step, "right")
            active_pos = positions[num_done * self.walks :]
            active_offsets = bit_offsets[num_done * self.walks :]
            for shift in (
                (rng.random(sample_step - step) * _RANDOM_TABLE_SIZE)
                .astype(int)
                .tolist()
            ):
                active_pos += random_bits[shift:].take(
                    symbols.take(active_pos, mode="clip") + active_offsets
                )
            samples[order[num_done:], walk, sample] = symbols[
                np.minimum(active_pos[walk :: self.walks], last_pos[num_done:])
            ]
            step = sample_step
        return unflatten_bytes(
            samples.ravel(), np.arange(len(texts) + 1) * self.walks * self.samples
        ).cast(pa.binary())

    def _schedule(self, num_steps: int) -> list[tuple[int, int, int]]:
        """Return the sorted (step, walk, sample) tuples at which samples are taken or replaced.

        Each sample uses reservoir sampling of size one. It is uniform over a walk of any length, and two walks take it
        at the same step as often as their lengths allow.
        """
        schedule = []
        for walk in range(self.walks):
            for sample in range(self.samples):
                rng = np.random.default_rng([self.seed, walk + 1, sample + 1])
                step = 0
                while step < num_steps:
                    schedule.append((step, walk, sample))
                    step = int((step + 1) / (1 - rng.random()))
        return sorted(schedule)

    def _agreement(
        self, left: pa.Array, right: pa.Array, group_size: int
    ) -> np.ndarray:
        """Return a mask of matching samples for each pair, in groups of `group_size` consecutive samples."""
        return (flatten_bytes(left)[0] == flatten_bytes(right)[0]).reshape(
            len(left), self.walks * self.samples // group_size, group_size
        )


def _compute_candidate_distances(
    text_lists: pa.Array, index: int, is_candidate: np.ndarray, max_edits: int
) -> pa.Array:
    """Compute the edit distance between each list's first text and the text at `index`.

    The result is null for non-candidates and for distances above `max_edits`.
    """
    distances = [None] * len(text_lists)
    for row in np.flatnonzero(is_candidate):
        distances[row] = edit_distance(
            text_lists[row][0].as_py(), text_lists[row][index].as_py(), max_edits
        )
    return pa.array(distances, pa.int32())


def compare_texts(
    df: DataFrame,
    other_cols: dict[str, str],
    embedding: EditEmbedding = EditEmbedding(),
    max_edits: int = 128,
) -> DataFrame:
    """Compare each row's `text` with other text columns, such as its revisions, without a shuffle.

    `other_cols` maps labels to column names. Adds `fingerprint` and, for each label, `<label>_fingerprint`, the
    similarity score `near_<label>`, `<label>_is_copy` and `<label>_edits`. A text is a copy if it shares a band, meets
    the embedding's `min_likeness` and has an edit distance of at most `max_edits`. The exact distance is reported for
    copies and is null otherwise. Null texts are treated as empty.
    """
    fields = {"fingerprint": "binary"}
    for label in other_cols:
        fields |= {f"{label}_fingerprint": "binary", f"near_{label}": "double"}
        fields |= {f"{label}_is_copy": "boolean", f"{label}_edits": "int"}

    def compare(text_lists: pa.Array) -> pa.Array:
        fingerprints = embedding.embed(text_lists.flatten())
        texts_per_row = 1 + len(other_cols)
        reference, *others = (
            fingerprints[index::texts_per_row] for index in range(texts_per_row)
        )
        columns = [reference]
        for index, other in enumerate(others, 1):
            similarity = embedding.likeness(reference, other)
            is_candidate = embedding.share_a_band(reference, other) & (
                similarity >= embedding.min_likeness
            )
            distances = _compute_candidate_distances(
                text_lists, index, is_candidate, max_edits
            )
            columns += [other, similarity, distances.is_valid(), distances]
        return pa.StructArray.from_arrays(columns, list(fields))

    texts = F.array(*map(whole_text, ["text", *other_cols.values()]))
    result_type = (
        f"struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in fields.items())}>"
    )
    compared = df.withColumn(
        "fingerprint", map_blocks(compare, texts, result_type, _BLOCK_BYTES)
    )
    return compared.withColumns({name: F.col("fingerprint")[name] for name in fields})


def edited_copy_groups(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its near-duplicate component.

    Identical texts are always grouped together, including null and empty ones. Texts a few edits apart are grouped
    with high probability, which increases with `walks`.
    """
    return group_similar_fingerprints(
        docs.select("doc_id", embedding.fingerprint("text").alias("fingerprint")),
        embedding,
    )
