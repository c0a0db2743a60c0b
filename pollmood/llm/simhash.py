"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a pivot distance table.

Pivots are fixed reference fingerprints. Each row of the table holds one fingerprint's Hamming distance to every pivot.
By the triangle inequality, the largest coordinate difference between two rows is a lower bound on the Hamming distance
between their fingerprints. Candidate pairs are pruned by this bound, and the rest are verified by exact distance.

Pivot distances also serve as blocking keys. Pivots are grouped into families, each with bits set only within its own
64-bit mask. Fingerprints that match under a mask have the same distances to that family, relative to the zero pivot.
The masks are chosen so that near-duplicate fingerprints always match under at least one, so no pair is missed.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pollmood.llm.batches import map_blocks
from pollmood.llm.grouping import (
    PairPredicate,
    group_similar_fingerprints,
    deduplicate_by_fingerprint,
)

HASH_SEED = 42

_MAX_SHINGLES_PER_BATCH = (1 << 16) - 1
_EXPECTED_COLLISIONS_PER_CELL = 256

# Additional pivots would prune very few extra pairs.
_FILTERING_PIVOTS = 64


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    return map(b" ".join, zip(*shifted_words, strict=False))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bit_weights = np.zeros((len(texts), 64), np.int64)
    for text_weights, text in zip(bit_weights, texts.to_pylist(), strict=True):
        hashes = map(
            xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(HASH_SEED)
        )
        while len(batch := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_BATCH), "<u8")):
            bit_counts = (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            text_weights += 2 * bit_counts.astype(np.int64) - len(batch)
    return pa.array(np.packbits(bit_weights > 0).view("<i8"))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint from the text's word shingles, including duplicate shingles.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace, and
    only A to Z are lowercased. Text with fewer than `shingle_words` words forms a single shingle. Null text and text
    with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_blocks(
        partial(_compute_fingerprints, shingle_words),
        F.coalesce(text, F.lit("")).cast("binary"),
        "long",
    )


class PivotTable:
    """Finds all fingerprints within Hamming distance `max_distance`. `num_blocks` and `seed` affect only performance.

    The differing bits fall in at most `max_distance` blocks, so there is one mask for each combination of
    `num_blocks - max_distance` blocks. More blocks give more pivot families, but wider masks and smaller cells.
    """

    def __init__(self, max_distance: int, num_blocks: int, seed: int = 0):
        self.max_distance = max_distance
        self._finer_blocks = min(2 * num_blocks, 64)
        self.finer_cell_count = (
            math.comb(self._finer_blocks, max_distance) if num_blocks < 64 else math.inf
        )
        block_masks = [
            sum(1 << bit for bit in range(block, 64, num_blocks))
            for block in range(num_blocks)
        ]
        rng = np.random.default_rng(seed)
        self._families = [
            (
                rng.integers(0, 1 << 64, mask.bit_count() // 2, np.uint64)
                & np.uint64(mask)
            )
            .view(np.int64)
            .tolist()
            for mask in map(sum, combinations(block_masks, num_blocks - max_distance))
        ]
        self.pivots = rng.permutation(np.concatenate([[0], *self._families]))[
            :_FILTERING_PIVOTS
        ]

    @classmethod
    def for_rows(cls, num_rows: int, max_distance: int) -> "PivotTable":
        """Build the table with the fewest blocks that keeps cell collisions low for `num_rows` random fingerprints."""
        if not 0 <= max_distance <= 8:
            raise ValueError("max_distance must be from 0 to 8")
        required_bits = (num_rows // _EXPECTED_COLLISIONS_PER_CELL).bit_length()
        num_blocks = next(
            n
            for n in count(max_distance + 1)
            if 64 * (n - max_distance) // n >= required_bits
        )
        return cls(max_distance, num_blocks)

    def finer(self) -> "PivotTable":
        return PivotTable(self.max_distance, self._finer_blocks)

    def cells(self, fingerprint: Column) -> Column:
        def relative_distance(pivot: Column) -> Column:
            return F.bit_count(fingerprint.bitwiseXOR(pivot)) - F.bit_count(fingerprint)

        families = F.from_json(
            F.lit(json.dumps(self._families)), "array<array<bigint>>"
        )
        return F.transform(
            families,
            lambda pivots, index: F.xxhash64(
                index, F.transform(pivots, relative_distance)
            ),
        )

    def pair_test(self, fingerprints: pa.Array) -> PairPredicate:
        bits = fingerprints.to_numpy().view(np.uint64)
        distances = np.stack(
            [np.bitwise_count(bits ^ pivot) for pivot in self.pivots.view(np.uint64)], 1
        ).view(np.int8)

        def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = (
                np.abs(distances.take(left, 0) - distances.take(right, 0)).max(axis=1)
                <= self.max_distance
            )
            is_match[is_match] = (
                np.bitwise_count(bits[left[is_match]] ^ bits[right[is_match]])
                <= self.max_distance
            )
            return is_match

        return is_within_distance


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (see `simhash`) and `component_id` for each row of `docs`.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is the minimum id in
    the connected component. All texts without words therefore share one component. Rows with null ids are included,
    but `component_id` is null only if the component has no non-null id.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_similar_fingerprints(
        fingerprints, PivotTable.for_rows(docs.count(), max_distance)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one copy of the row with the minimum id in each group from `find_near_duplicate_groups`."""
    return deduplicate_by_fingerprint(
        docs,
        simhash("text", shingle_words),
        PivotTable.for_rows(docs.count(), max_distance),
    )
