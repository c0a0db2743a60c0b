"""Pack documents into training sequences using best-fit bin packing with a bounded number of open windows.

Each partition keeps a fixed number of windows open and assigns every piece to the best-fitting one. If no window has
room, the fullest is emitted. The windows still open at the end are merged with those of neighbouring partitions.
Only these leftovers are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pollmood.llm.batches import iter_block_slices, whole_text
from pollmood.llm.bpe import ENCODING_BLOCK_BYTES, ID_TYPE, BpeCodec
from pollmood.sources.scratch import materialize

_PARTITIONS_PER_MERGE = 64
_WINDOWS_PER_BATCH = 256
_SEQUENCE_BITS = 32

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> "_Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize],
        )


@dataclass
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> "_Window":
        self.pieces.append(piece)
        self.free -= piece.length
        return self


class _Packer:
    """Best-fit packer that keeps its open windows sorted fullest first. Its methods yield the windows they close."""

    def __init__(self, capacity: int, max_open: int, max_padding: int):
        self.capacity = capacity
        self.max_open = max_open
        self.max_padding = max_padding
        self.open: list[_Window] = []

    def add_document(self, document: _Piece) -> Iterator[_Window]:
        for start in range(0, document.length, self.capacity):
            yield from self.place(document.part(start, start + self.capacity))

    def place(self, piece: _Piece) -> Iterator[_Window]:
        best_fit_index = bisect_left(self.open, piece.length, key=attrgetter("free"))
        if best_fit_index < len(self.open):
            yield from self._keep_unless_full(self.open.pop(best_fit_index).add(piece))
        elif len(self.open) < self.max_open or piece.length == self.capacity:
            yield from self._keep_unless_full(_Window(self.capacity).add(piece))
        else:
            fullest = self.open.pop(0)
            if (padding := fullest.free) > self.max_padding:
                fullest.add(piece.part(0, padding))
                piece = piece.part(padding, piece.length)
            yield fullest
            yield from self.place(piece)

    def drain(self) -> Iterator[_Window]:
        """Flush all windows, filling any that exceed `max_padding` with tokens from the emptiest window."""
        while self.open:
            fullest = self.open.pop(0)
            while fullest.free > self.max_padding and self.open:
                emptiest = self.open.pop()
                piece = emptiest.pieces.pop()
                emptiest.free += piece.length
                if overflow := max(piece.length - fullest.free, 0):
                    emptiest.add(piece.part(0, overflow))
                fullest.add(piece.part(overflow, piece.length))
                if emptiest.pieces:
                    self.open.append(emptiest)
            yield fullest

    def _keep_unless_full(self, window: _Window) -> Iterator[_Window]:
        if window.free:
            insort(self.open, window, key=attrgetter("free"))
        else:
            yield window


def _to_record_batches(
    windows: Iterable[_Window], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    windows_with_ids = zip(windows, sequence_ids, strict=False)
    while batch := list(islice(windows_with_ids, _WINDOWS_PER_BATCH)):
        rows = []
        for window, sequence_id in batch:
            offset = 0
            for piece in window.pieces:
                rows.append((*piece, piece.length, sequence_id, offset))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    codec: BpeCodec,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack all tokens into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` in the document, `ids` as little-endian unsigned 32-bit
    integers, `length`, `sequence_id` (unique but not consecutive) and `offset` in that sequence. Pieces within a
    sequence are contiguous.

    A document is split if it exceeds `capacity`, or to fill a window that would otherwise be emitted with more than
    `max_padding` unused tokens; only the last sequence of every 64 partitions may have more. If `max_padding` equals
    `capacity`, documents that fit are never split. A null or empty text produces only `end_id`. Every row is packed,
    including duplicates and rows with a null id.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], ENCODING_BLOCK_BYTES):
                encoded = codec.encode_packed(batch["text"][block])
                for doc_id, ids in zip(
                    batch["doc_id"][block].to_pylist(), encoded.to_pylist(), strict=True
                ):
                    yield _Piece(
                        doc_id,
                        len(ids) // ID_TYPE.itemsize + 1,
                        0,
                        ids + end_token_bytes,
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        packer = _Packer(capacity, open_windows, max_padding)
        closed_windows = (
            window
            for doc in tokenize_documents(batches)
            for window in packer.add_document(doc)
        )
        yield from _to_record_batches(closed_windows, count(first_id))
        yield from _to_record_batches(packer.open, count(~first_id, -1))

    def merge_leftovers(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        longest_first = leftovers.sort_by(
            [(name, "descending") for name in ("length", "sequence_id", "offset")]
        )
        pieces = map(
            _Piece, *(longest_first[name].to_pylist() for name in _Piece._fields)
        )
        packer = _Packer(capacity, len(leftovers), max_padding)
        windows = [
            *(window for piece in pieces for window in packer.place(piece)),
            *packer.drain(),
        ]
        first_id = (key[0].as_py() * _PARTITIONS_PER_MERGE << _SEQUENCE_BITS) + (
            1 << _SEQUENCE_BITS - 1
        )
        return pa.Table.from_batches(
            _to_record_batches(windows, count(first_id)), _PIECE_SCHEMA
        )

    # Leftover windows have negative ids. Materialize so closed and leftover windows come from the same task attempt.
    texts = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    packed = materialize(
        texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )
    merge_group = F.floor(
        F.shiftright(F.bitwise_not("sequence_id"), _SEQUENCE_BITS)
        / _PARTITIONS_PER_MERGE
    )
    leftovers = packed.where(F.col("sequence_id") < 0).withColumn(
        "merge_group", merge_group
    )
    merged = leftovers.groupBy("merge_group").applyInArrow(
        merge_leftovers, packed.schema
    )
    return packed.where(F.col("sequence_id") >= 0).unionByName(merged)
