import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pollmood.llm import queries
from pollmood.llm.bpe import BpeCodec
from pollmood.llm.packing import pack_documents
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_records,
    generate_prose,
)
from tests.support import table


@pytest.fixture(scope="module")
def codec(byte_tokenizer):
    return BpeCodec(byte_tokenizer)


@pytest.fixture(scope="module")
def ids_of(byte_tokenizer):
    reference_tokenizer = Tokenizer.from_str(byte_tokenizer)
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def get_piece_lengths_by_sequence(pieces) -> list[list[int]]:
    """Return the piece lengths for each sequence, asserting that the pieces are contiguous."""
    lengths = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.sequence_id >= 0
            and piece.length > 0
            and piece.offset == sum(lengths[piece.sequence_id])
        )
        lengths[piece.sequence_id].append(piece.length)
    return list(lengths.values())


def make_documents_with_lengths(spark, *token_counts: int):
    return make_documents(
        spark, [" a" * (count - 1) for count in token_counts]
    ).coalesce(1)


def test_packing_uses_best_fit_and_emits_fullest_window(spark, codec):
    docs = make_documents_with_lengths(spark, 5, 7, 2, 6, 4, 23, 8)
    pieces = pack_documents(
        docs, codec, 1, capacity=10, open_windows=2, max_padding=10
    ).collect()
    assert get_piece_lengths_by_sequence(pieces) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [8],
        [5, 3],
    ]


def test_splits_documents_to_respect_max_padding(spark, codec):
    pieces = pack_documents(
        make_documents_with_lengths(spark, *[11] * 30),
        codec,
        1,
        capacity=20,
        open_windows=4,
        max_padding=1,
    )
    assert sorted(map(sum, get_piece_lengths_by_sequence(pieces.collect())))[1] >= 19


def test_merges_partial_sequences_across_partitions(spark, codec):
    docs = (
        make_documents_with_lengths(spark, 6)
        .union(make_documents_with_lengths(spark, 3))
        .union(make_documents_with_lengths(spark, 1))
    )
    assert get_piece_lengths_by_sequence(
        pack_documents(docs, codec, 1, capacity=10).collect()
    ) == [[6, 3, 1]]


def test_packs_each_token_exactly_once_on_edge_cases(spark, codec, ids_of):
    records = [
        *make_edge_case_records(),
        (30, generate_prose(9, 30_000)),
        (31, "a <|endoftext|> b"),
    ]
    docs = (
        table(spark, DOCUMENT_SCHEMA, records)
        .selectExpr("*", "'x' AS length", "-1 AS sequence_id")
        .coalesce(3)
    )
    pieces = pack_documents(
        docs, codec, 1, capacity=64, open_windows=3, max_padding=2
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in records]
    assert packed_tokens == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in tokenized
        for indexed_token in enumerate(token_ids)
    )
    assert set(sorted(map(sum, get_piece_lengths_by_sequence(pieces)))[1:]) <= {
        62,
        63,
        64,
    }


def test_packed_pieces_query_covers_all_tokens_with_low_padding(
    spark, generated_tables, generated_documents, ids_of
):
    pieces = queries.packed_pieces(spark, generated_tables).collect()
    tokens_by_doc = {
        doc_id: np.array(ids_of(document["text"]), "<u4")
        for doc_id, document in generated_documents.items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequence_lengths = list(map(sum, get_piece_lengths_by_sequence(pieces)))
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) >= 0.99 * 2048
