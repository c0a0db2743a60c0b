"""Helpers for processing columns with NumPy in blocks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 21

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
PADDING_BYTE = 0xFF


def whole_text(text: Column | str) -> Column:
    """Sanitize input text for all operators: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null values, and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of consecutive offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _cumulative_sizes(values: pa.Array) -> np.ndarray:
    if not pa.types.is_list(values.type):
        return flatten_bytes(values)[1]
    offsets = values.offsets.to_numpy().astype(np.int64)
    return (
        offsets
        if pa.types.is_primitive(values.type.value_type)
        else _cumulative_sizes(values.values)[offsets]
    )


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_SIZE
) -> Iterator[slice]:
    """Yield slices totalling at most `block_size` text bytes or list elements. Oversized values get their own slice."""
    offsets, start = _cumulative_sizes(values), 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply `func` to `column` in an Arrow UDF, splitting each batch into blocks with `iter_block_slices`."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block_slice in iter_block_slices(batch, block_size):
                yield func(batch[block_slice])

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each reference to its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(column)
