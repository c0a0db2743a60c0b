import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pollmood.llm import queries
from pollmood.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language_score,
)
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    make_edge_case_records,
    generate_prose,
)
from tests.support import get_physical_plan, rows, table, values

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_prose(n, 40, language), language)
    for language in SYLLABLES
    for n in range(12)
]
START_PADDING = b"\xff\xff\xff"


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        table(
            spark,
            LABELLED_SCHEMA,
            [*EXAMPLES, ("unlabelled", None), (None, "dd"), ("", "ee")],
        )
    )


def reference_code_length(text: str, language: str) -> float:
    """Compute the code length in bits using PPM method C with full exclusion, one byte and context at a time."""
    context_counts = defaultdict(Counter)
    for data in (
        START_PADDING + example.encode()
        for example, label in EXAMPLES
        if label == language
    ):
        for i in range(3, len(data)):
            for order in range(4):
                context_counts[data[i - order : i]][data[i]] += 1
    data, bits = START_PADDING + text.encode(), 0.0
    for i in range(3, len(data)):
        excluded = set()
        for byte_counts in filter(
            None, (context_counts[data[i - order : i]] for order in (3, 2, 1, 0))
        ):
            total = len(byte_counts) + sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            )
            bits += math.log2(total / (byte_counts[data[i]] or len(byte_counts)))
            if data[i] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_and_scores_match_reference(spark, model):
    texts = [
        generate_prose(90, 9, "bb"),
        generate_prose(91, 9, "cc"),
        "e",
        "n",
        "thq 日本 ungx",
        generate_prose(92, 2) + generate_prose(93, 2, "cc"),
    ]
    predictions = identify_language(make_documents(spark, texts).coalesce(1), model)
    for text, language, score, bits_per_byte in rows(
        predictions, "text", "lang_pred", "score", "bits_per_byte"
    ):
        bits = {name: reference_code_length(text, name) for name in SYLLABLES}
        assert language == min(bits, key=bits.get)
        assert bits_per_byte * len(text.encode()) == pytest.approx(bits[language])
        candidate_bits = [*bits.values(), 8 * len(text.encode())]
        assert score == pytest.approx(
            1 / sum(2 ** (bits[language] - other) for other in candidate_bits),
            rel=1e-6,
            abs=1e-9,
        )


def test_filters_out_unknown_languages(spark, model):
    known = [
        generate_prose(70),
        generate_prose(71, 5, "bb"),
        f"{generate_prose(72, 60, 'cc')} 日本語 2024",
    ]
    unknown = [
        "Это текст на другом языке. " * 500,
        "日本語のテキスト",
        "qxj vvw 0x7f zzk " * 20,
    ]
    assert values(
        filter_by_language_score(make_documents(spark, known + unknown), model),
        "doc_id",
    ) == [0, 1, 2]


@pytest.mark.parametrize("max_nodes", [10_000, 150])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_nodes):
    model = LanguageModel.fit(
        table(spark, LABELLED_SCHEMA, EXAMPLES), max_nodes=max_nodes
    )
    assert list(model.trees) == list(SYLLABLES)
    for context in (START_PADDING, b"ing", b"xth", b"qqq"):
        nodes = np.array(
            [
                int.from_bytes(b"\x01" + context + bytes([byte]))
                for byte in [*range(255), 254]
            ]
        )
        assert np.exp2(-model.trees["aa"].code_lengths(nodes)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(spark, model):
    prefix = generate_prose(1, 300)
    chunk = f" {generate_prose(2, 100, 'bb')}"
    bits_once, bits_twice = (
        reference_code_length(prefix + chunk * repeats, "bb") for repeats in (1, 2)
    )
    text = prefix + chunk * 7000
    [(language, bits_per_byte)] = rows(
        identify_language(make_documents(spark, [text]), model),
        "lang_pred",
        "bits_per_byte",
    )
    assert language == "bb" and bits_per_byte * len(text.encode()) == pytest.approx(
        bits_once + 6999 * (bits_twice - bits_once)
    )


def test_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    spark, model
):
    assert list(model.trees) == list(SYLLABLES)
    docs = table(spark, DOCUMENT_SCHEMA, make_edge_case_records()).selectExpr(
        "*", "'old' AS score", "1 AS lang_pred", "'zz' AS lang"
    )
    predictions = identify_language(docs, model)
    assert rows(predictions, "doc_id", "text", "lang") == rows(
        docs, "doc_id", "text", "lang"
    )
    for text, language, score in rows(predictions, "text", "lang_pred", "score"):
        has_letter = any(map(str.isalpha, text or ""))
        assert language in SYLLABLES if has_letter else (language, score) == ("und", 0)
        assert 0 <= score < 0.5 if text in EDGE_CASE_TEXTS else 0.99 < score <= 1
    assert values(filter_by_language_score(docs, model), "text") == values(
        predictions.filter("score > 0.5"), "text"
    )
    assert (
        "Exchange" not in get_physical_plan(predictions)
        and get_physical_plan(predictions).count("over_blocks") == 1
    )


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = make_documents(spark, ["same"])
    tied_model = LanguageModel.fit(
        table(spark, LABELLED_SCHEMA, [("same", "b"), ("same", "a")])
    )
    assert rows(identify_language(docs, tied_model), "lang_pred", "score") == [
        ("a", pytest.approx(0.5))
    ]
    assert filter_by_language_score(docs, tied_model).isEmpty()
    empty_model = LanguageModel.fit(table(spark, LABELLED_SCHEMA, []))
    assert rows(identify_language(docs, empty_model), "lang_pred", "score") == [
        ("und", 0.0)
    ]


def test_predicts_language_of_held_out_documents(
    spark, generated_tables, generated_documents
):
    predictions = rows(
        queries.document_languages(spark, generated_tables),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id in sorted(generated_documents)
    ]
    assert (
        np.mean(
            [
                lang_pred == generated_documents[doc_id]["lang"]
                for doc_id, held_out, lang_pred in predictions
                if held_out
            ]
        )
        >= 0.98
    )
