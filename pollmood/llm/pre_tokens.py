"""Pre-tokenization for byte-pair encoding: split texts into words, and words into the tokenizer's pre-tokens."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pollmood.llm.batches import unflatten_bytes, flatten_bytes

# Byte roles: outside any pre-token, inside a pre-token, or the last byte of a pre-token.
DROPPED, INNER, LAST = range(3)

# Whether a byte can end a UTF-8 whitespace character. There are no whitespace characters above U+3000.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# The UTF-8 lead byte shared by all accented Latin-1 letters.
_ACCENT_LEAD_BYTE = 0xC3


def _build_shape_table(
    prefix: bytes, last_bytes: range, lowercase: str, uppercase: str
) -> np.ndarray:
    """Map the last byte of each letter starting with `prefix` to that of a canonical letter of the same case."""
    table = np.arange(256, dtype=np.uint8)
    for byte in last_bytes:
        if (letter := (prefix + bytes([byte])).decode()).isalpha():
            table[byte] = (lowercase if letter.islower() else uppercase).encode()[-1]
    return table


_PLAIN_SHAPES = _build_shape_table(b"", range(0x80), "a", "A")
_ACCENTED_SHAPES = _build_shape_table(
    bytes([_ACCENT_LEAD_BYTE]), range(0x80, 0xC0), "à", "À"
)


def split_words(
    texts: pa.Array, special_tokens: list[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words. Return a flat array of words and each text's offsets into that array.

    Each special token is its own word. Other words end before a space that follows a non-whitespace character.
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    before_spaces = np.flatnonzero(data[1:] == ord(" "))
    is_boundary[before_spaces[~_IS_WHITESPACE_LAST_BYTE[data[before_spaces]]] + 1] = (
        is_boundary[offsets]
    ) = True
    if special_tokens:
        special_pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(offsets.tolist()):
            for match in special_pattern.finditer(data, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[[*match.span()]] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def normalize_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    if tokenizer.normalizer is None:
        return words
    return pa.array(
        map(tokenizer.normalizer.normalize_str, words.cast(pa.string()).to_pylist()),
        pa.string(),
    )


def compute_byte_roles(words: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Return the role (`DROPPED`, `INNER` or `LAST`) of every byte in the normalized words.

    Pre-tokenizers distinguish Latin letters of the same case only in contractions. Words without an apostrophe are
    therefore reduced to their word shape ("Tree," becomes "Aaaa,"), and the pre-tokenizer runs once per distinct shape.
    """

    def compute_roles(shape: str) -> bytes:
        roles, prev_end = [], 0
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(shape):
            roles += [DROPPED] * len(shape[prev_end:start].encode()) + [INNER] * len(
                shape[start:end].encode()
            )
            roles[-1], prev_end = LAST, end
        return bytes(roles + [DROPPED] * len(shape[prev_end:].encode()))

    data, offsets = flatten_bytes(words)
    shape_bytes = _PLAIN_SHAPES[data]
    accent_indices = np.flatnonzero(data == _ACCENT_LEAD_BYTE) + 1
    shape_bytes[accent_indices] = _ACCENTED_SHAPES[data[accent_indices]]
    has_apostrophe = (
        np.diff(np.searchsorted(np.flatnonzero(data == ord("'")), offsets)) > 0
    )
    shapes = unflatten_bytes(
        np.where(has_apostrophe.repeat(np.diff(offsets)), data, shape_bytes), offsets
    ).dictionary_encode()
    shape_roles = pa.array(
        [compute_roles(shape.decode()) for shape in shapes.dictionary.to_pylist()],
        pa.large_binary(),
    )
    return flatten_bytes(shape_roles.take(shapes.indices))[0]
