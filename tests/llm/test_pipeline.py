"""Tests for the pipeline from raw documents to packed sequences. The injected texts and addresses are synthetic."""

import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.support import assert_rows_equal, table

EXTENDED_DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long, score string, fingerprint string, spans string"


def with_extra_columns(records) -> list[tuple]:
    return [(doc_id, text, len(text or ""), "a", "b", "c") for doc_id, text in records]


@pytest.fixture(scope="module")
def clean(generated_documents):
    texts = (document["text"] for document in generated_documents.values())
    return [
        text
        for text in texts
        if len(text) > 2000 and not re.search(r"[^\w\s.,]|\d|(\b\w+ )\1\1", text)
    ][:3]


@pytest.fixture(scope="module")
def cases(clean):
    """Map each filtering or rewriting stage to its input rows and expected output rows."""
    first, second, third = clean
    base_records = [(1, first), (1, first), (None, second), (2, third * 40)]
    low_quality_text = " ".join(
        word + "#$%&*"[i % 5] * 3 for i, word in enumerate(first.split())
    )
    return {
        "language": ([*base_records, (3, None), (4, ""), (5, "12 + 34")], base_records),
        "quality": ([*base_records, (3, low_quality_text)], base_records),
        "near_duplicates": (
            [*base_records, (3, third * 41), (4, None), (5, "")],
            [*base_records[1:], (4, None)],
        ),
        "personal_data": (
            [*base_records, (3, "To jo@example.org"), (4, None)],
            [*base_records, (3, "To [EMAIL]"), (4, None)],
        ),
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, generated_tables, cases, name, stage
):
    input_records, expected_records = cases[name]
    docs = table(spark, EXTENDED_DOCUMENT_SCHEMA, with_extra_columns(input_records))
    result = stage(spark, docs, generated_tables)
    assert result.dtypes == docs.dtypes
    assert_rows_equal(result, with_extra_columns(expected_records))


def test_pipeline_packs_filtered_deduplicated_redacted_documents(
    spark, generated_tables, generated_documents, byte_tokenizer, clean
):
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, generated_tables).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {tokens.pop() for tokens in tokens_by_doc.values()} == {1}
    texts = Tokenizer.from_str(byte_tokenizer).decode_batch(
        list(tokens_by_doc.values())
    )
    assert set(clean) <= set(texts) and len(set(texts)) == len(texts) > 0.7 * len(
        generated_documents
    )
    assert not any(re.search(r"@|\d\.\d+\.\d|(\$\$\$.*){9}", text) for text in texts)
    assert any("[EMAIL]" in text for text in texts)
