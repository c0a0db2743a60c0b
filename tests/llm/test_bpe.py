import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pollmood.llm import queries
from pollmood.llm.bpe import BpeCodec, decode_ids, encode_texts, read_tokenizer
from tests.llm.texts import DOCUMENT_SCHEMA, make_edge_case_records, generate_prose
from tests.support import get_physical_plan, rows, table

EDGE_CASE_FRAGMENTS = (
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        " ",
        "  ",
        "\n",
        "\xa0",
        "\u3000",
        "\x1c",
        "\x85",
    ),
    *(
        "'s",
        "'LL",
        "don't",
        "ΟΔΟΣ",
        "İ",
        "e\u0301",
        "\u0301",
        "ß",
        "à",
        "12",
        "the",
        "aaa",
        "...",
        "😀",
        "한글",
    ),
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    tokenizer_json = read_tokenizer(request.param)
    return BpeCodec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def round_trip_with_reference(
    reference_tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6), max_size=20
        ).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, reference_tokenizer = codec_and_library
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [*zip(ids.to_pylist(), codec.decode(ids).to_pylist())] == [
        round_trip_with_reference(reference_tokenizer, text) for text in texts
    ]


def test_edge_cases_and_long_words_match_reference_without_shuffle(
    spark, codec_and_library
):
    codec, reference_tokenizer = codec_and_library
    text_without_spaces = generate_prose(1, 20_000).replace(" ", "")
    long_words = [
        "a" * 100_001,
        text_without_spaces,
        " " * 5000 + "!" * 5000,
        *(text_without_spaces[:n] for n in range(45, 52)),
    ]
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [*make_edge_case_records(), *enumerate(long_words)]
    ).selectExpr("*", "1 AS ids", "2 AS decoded")
    round_trip_df = decode_ids(encode_texts(docs_df, codec), codec)
    assert rows(round_trip_df) == [
        (doc_id, text, *round_trip_with_reference(reference_tokenizer, text))
        for doc_id, text, *_ in rows(docs_df)
    ]
    assert (
        "Exchange" not in get_physical_plan(round_trip_df)
        and get_physical_plan(round_trip_df).count("over_blocks") == 2
    )


def test_decode_skips_null_and_unknown_ids(spark, codec_and_library):
    codec, reference_tokenizer = codec_and_library
    encoded_df = table(
        spark,
        "n int, ids array<int>",
        [(0, [300, None, -1, 99_999, 301]), (1, None), (2, [])],
    )
    assert rows(decode_ids(encoded_df.coalesce(1), codec), "n", "decoded") == [
        *enumerate([reference_tokenizer.decode([300, 301]), "", ""])
    ]


def test_rejects_unsupported_tokenizer_config(byte_tokenizer):
    tokenizer_config = json.loads(byte_tokenizer)
    tokenizer_config["model"]["ignore_merges"] = True
    with pytest.raises(ValueError, match="ignore_merges"):
        BpeCodec(json.dumps(tokenizer_config))


def test_token_digests_match_reference_for_all_documents(
    spark, generated_tables, generated_documents
):
    reference_tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    expected = []
    for doc_id, document in sorted(generated_documents.items()):
        ids, decoded = round_trip_with_reference(reference_tokenizer, document["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.token_digests(spark, generated_tables)) == expected
