"""Byte-pair encoding (BPE) and decoding, with text split at unmergeable boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Text is split at all such boundaries,
each distinct fragment is merged independently, and the results are concatenated. The token ids exactly match those of
the `tokenizers` library, which is used only for the tokenizer file's normalizer, pre-tokenizer and decoder.
"""

import heapq
import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pollmood.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    map_blocks,
    lengths_to_offsets,
    concat_ranges,
    whole_text,
)
from pollmood.llm.pre_tokens import (
    DROPPED,
    LAST,
    compute_byte_roles,
    normalize_words,
    split_words,
)

ID_TYPE = np.dtype("<u4")

# Each distinct word in a block is encoded once, so larger blocks do less work per byte but use more memory.
ENCODING_BLOCK_BYTES = 3 << 20

# Fragments up to this many bytes are merged as matrix rows (vectorized); longer ones individually with a heap.
_MAX_ROW_WIDTH = 48

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_PROBE_TEXT = "It's one of the  2,048 ÉTÉ tokens\n\tin CamelCase, isn't it? 日本語 "


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory` or `$TOKENIZER_DIR`. The JSON is shipped to the tasks that need it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = enumerate(sorted(set(range(256)) - set(printable)), 256)
    return {chr(byte): byte for byte in printable} | {
        chr(code): byte for code, byte in non_printable
    }


def _concat_id_lists(
    id_lists: pa.Array, indices: pa.Array, bounds: np.ndarray
) -> pa.Array:
    """Concatenate the packed id lists at `indices` into one packed list per pair of consecutive `bounds`."""
    data, offsets = flatten_bytes(id_lists.take(indices))
    return unflatten_bytes(data, offsets[bounds])


class _MergeTable:
    """Ranked BPE merge rules. The lowest rank is applied first, with ties going to the leftmost pair."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs = pd.Index(self._rank_of, np.int64)
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    def apply(self, fragments: pa.Array) -> pa.Array:
        """Apply merges to each packed id list until no mergeable pair remains."""
        data, offsets = flatten_bytes(fragments)
        ids = data.view(ID_TYPE).copy()
        starts = offsets[:-1] // ID_TYPE.itemsize
        lengths = np.diff(offsets) // ID_TYPE.itemsize
        long_indices = np.flatnonzero(lengths > _MAX_ROW_WIDTH)
        self._merge_short_in_place(ids, starts, lengths)
        for index, start in zip(long_indices, starts[long_indices], strict=True):
            merged = self._merge_long(ids[start : start + lengths[index]].tolist())
            ids[start : start + len(merged)], lengths[index] = merged, len(merged)
        return unflatten_bytes(
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths) * ID_TYPE.itemsize,
        )

    def _merge_short_in_place(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply one merge per matrix row in each iteration, adding fragments as the matrix narrows to their length."""
        indices = np.empty(0, np.intp)
        rows = np.empty((0, _MAX_ROW_WIDTH), np.int64)
        for width in range(_MAX_ROW_WIDTH, 1, -1):
            columns = np.arange(width)
            new_indices = np.flatnonzero(lengths == width)
            indices = np.append(indices, new_indices)
            rows = np.vstack([rows, ids[starts[new_indices, None] + columns]])
            # Unknown pairs return -1, which ranks last when viewed as unsigned.
            ranks = self._pairs.get_indexer(
                (rows[:, :-1] << 32 | rows[:, 1:]).ravel()
            ).reshape(-1, width - 1)
            pos = ranks.view(np.uintp).argmin(axis=1)
            rank = ranks[np.arange(len(rows)), pos]
            done = rank < 0
            ids[starts[indices[done], None] + columns], lengths[indices[done]] = (
                rows[done],
                width,
            )
            indices = indices[~done]
            rows = rows[~done]
            pos = pos[~done]
            rank = rank[~done]
            rows[np.arange(len(rows)), pos] = self._results[rank]
            rows = rows[columns != pos[:, None] + 1].reshape(-1, width - 1)
        ids[starts[indices]], lengths[indices] = rows[:, 0], 1

    def _merge_long(self, ids: list[int]) -> list[int]:
        tombstone, end = -1, len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(left: int) -> int | None:
            return (
                self._rank_of.get(ids[left] << 32 | ids[next_pos[left]])
                if left >= 0 and next_pos[left] < end
                else None
            )

        heap = sorted(
            (rank, left) for left in range(end) if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._results[rank]), tombstone
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for changed_pos in (prev_pos[left], left):
                    if (rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in ids if token != tombstone]


class _Encoder:
    """Converts words to symbols, splits them at unmergeable boundaries and merges each fragment.

    A symbol is a byte value, plus 256 if it ends a pre-token. No token extends past such a symbol.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        vocabulary = config["model"]["vocab"]
        end_suffix = config["model"].get("end_of_word_suffix") or ""
        self._library = tokenizer
        self._merges = _MergeTable(vocabulary, config["model"]["merges"])
        self._special_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        special_ids = np.array(
            [token["id"] for token in config["added_tokens"]], ID_TYPE
        )
        self._special_ids = unflatten_bytes(
            special_ids, np.arange(len(special_ids) + 1) * ID_TYPE.itemsize
        )

        char_to_byte = _byte_alphabet()
        chars = sorted(char_to_byte, key=char_to_byte.get)
        self._symbol_ids = np.array(
            [vocabulary[c + suffix] for suffix in ("", end_suffix) for c in chars],
            ID_TYPE,
        )
        self._joinable = np.zeros((512, 512), bool)
        for left, right in {pair for token in vocabulary for pair in pairwise(token)}:
            self._joinable[char_to_byte[left], char_to_byte[right]] = True
        for ending in {
            token.removesuffix(end_suffix)[-2:]
            for token in vocabulary
            if token.endswith(end_suffix)
        }:
            if len(ending) == 2:
                self._joinable[
                    char_to_byte[ending[0]], char_to_byte[ending[1]] + 256
                ] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        words, bounds = split_words(texts, self._special_tokens)
        words = words.dictionary_encode()
        special_indices = pc.index_in(
            words.dictionary, pa.array(self._special_tokens, pa.large_binary())
        )
        ids = pc.coalesce(
            self._special_ids.take(special_indices),
            self._encode_words(words.dictionary),
        )
        return _concat_id_lists(ids, words.indices, bounds)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = normalize_words(words, self._library)
        (data, offsets), roles = flatten_bytes(words), compute_byte_roles(
            words, self._library
        )
        retained_indices = np.flatnonzero(roles != DROPPED)
        symbols = (data + np.uint16(256) * (roles == LAST))[retained_indices]
        is_split_point = np.ones(len(symbols) + 1, bool)
        is_split_point[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        split_points = np.flatnonzero(is_split_point)
        fragments = unflatten_bytes(
            self._symbol_ids[symbols], split_points * ID_TYPE.itemsize
        ).dictionary_encode()
        bounds = np.searchsorted(
            split_points, np.searchsorted(retained_indices, offsets)
        )
        return _concat_id_lists(
            self._merges.apply(fragments.dictionary), fragments.indices, bounds
        )


class BpeCodec:
    """A byte-level BPE tokenizer defined by a tokenizer file's JSON. Lookup tables are rebuilt in each task.

    Truncation and padding are ignored, and no tokens are added. Special tokens that appear in the text are recognized.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = json.dumps(config["pre_tokenizer"])
        if model["type"] != "BPE" or '"ByteLevel"' not in pre_tokenizer:
            raise ValueError("The tokenizer must be a byte-level BPE")
        unsupported = [
            option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)
        ]
        unsupported += [
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            if any(t[name] for t in config["added_tokens"])
        ]
        if unsupported:
            raise ValueError(
                f"These tokenizer options are not supported: {', '.join(unsupported)}"
            )
        self._json = tokenizer_json

    def __getstate__(self) -> dict[str, str]:
        return {"_json": self._json}

    @cached_property
    def _encoder(self) -> _Encoder:
        encoder = _Encoder(json.loads(self._json), self._library)
        expected = np.array(
            self._library.encode(_PROBE_TEXT, add_special_tokens=False).ids, ID_TYPE
        )
        if encoder(pa.array([_PROBE_TEXT]))[0].as_py() != expected.tobytes():
            raise ValueError(
                "This tokenizer is not supported, because it does not treat each word on its own"
            )
        return encoder

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(
                self._library.id_to_token,
                range(max(self._library.get_vocab().values()) + 1),
            )
        )

    def encode_packed(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as the raw bytes of an `ID_TYPE` array."""
        return self._encoder(texts)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(self.encode_packed(texts))
        return pa.ListArray.from_arrays(
            (offsets // ID_TYPE.itemsize).astype(np.int32), data.view("<i4")
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        if self._library.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            map(self._library.decoder.decode, token_lists.to_pylist()), pa.string()
        )


def encode_texts(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without a shuffle. Null text yields an empty array."""
    return docs.withColumn(
        "ids",
        map_blocks(
            codec.encode, whole_text("text"), "array<int>", ENCODING_BLOCK_BYTES
        ),
    )


def decode_ids(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add a `decoded` column with the text of each row's `ids`, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the tokenizer file defines no
    decoder, tokens are joined with spaces.
    """
    return encoded.withColumn(
        "decoded", map_blocks(codec.decode, F.col("ids"), "string")
    )
