"""Tests for PII detection and redaction. All addresses, card numbers, phone numbers and tokens are synthetic."""

import hashlib
import random
import re

import pytest

from pollmood.llm import queries
from pollmood.llm.pii.examples import generate_synthetic_examples
from pollmood.llm.pii.model import PiiModel
from pollmood.llm.pii.redaction import find_personal_data, redact_personal_data
from tests.llm.texts import DOCUMENT_SCHEMA, make_documents, make_edge_case_records
from tests.support import get_physical_plan, rows, table


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model():
    return PiiModel.load()


def redact_texts(spark, model, texts) -> list[str]:
    return [
        text
        for _, text in rows(
            redact_personal_data(make_documents(spark, texts).repartition(2), model)
        )
    ]


def test_spans_flagged_certain_match_strict_rules_on_fuzzed_text(spark, model):
    base_fragments = (
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "(555)",
        "0",
        "25",
        "256",
        "1.2.3",
        "0001",
        "é",
        "😀",
        "\n",
        "x",
    )
    fragments = (
        *base_fragments,
        "4111 1111 1111 1111",
        "+44 20 7946 0000",
        "10.0.0.1",
        "0" * 14,
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for text, spans in (
        find_personal_data(make_documents(spark, texts).repartition(4), model)
        .drop("doc_id")
        .collect()
    ):
        assert [span[:3] for span in spans if span.certain] == find_strict_spans(
            text
        ), text
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_model_redacts_pii_missed_by_strict_rules(spark, model):
    expected = {
        "ring (415) 555-0132 today": "ring [PHONE] today",
        "Tel: 4155550132.": "Tel: [PHONE].",
        "ask jane [at] example [dot] org!": "ask [EMAIL]!",
        "pour éloïse.34@mail7.example.com et": "pour [EMAIL] et",
        "from 2001:db8::8a2e:370 on": "from [IP] on",
        "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
        "so +1 (605) 555-0105 4111111111111111 ends": "so [PHONE] [CARD] ends",
        "so +1 (843) 555-0172 192.0.2.218 ends": "so [PHONE] [IP] ends",
    }
    assert redact_texts(spark, model, expected) == list(expected.values())


def test_does_not_redact_pii_lookalikes(spark, model):
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0, on 2021-03-14 at 12:30:45.",
        "From 1990-2004 it grew to 1 250 000, or 3.14159265 times as much.",
        "Your order 4155550132 has tracking number 9400111899223344.",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" at 1700000000',
    ]
    assert redact_texts(spark, model, non_pii_texts) == non_pii_texts


def test_training_reproduces_pretrained_model(spark, model, tmp_path):
    PiiModel.fit(generate_synthetic_examples(spark)).save(tmp_path / "model.json")
    retrained_model = PiiModel.load(tmp_path / "model.json")
    assert (
        retrained_model.votes == model.votes
        and retrained_model.thresholds == pytest.approx(model.thresholds)
    )


def test_recall_and_specificity_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "true"
    )
    predictions = (
        find_personal_data(held_out_df, model).select("true", "spans").collect()
    )
    is_true_positive = [
        tuple(true_spans[0]) in [span[:3] for span in spans]
        for true_spans, spans in predictions
        if true_spans
    ]
    is_true_negative = [
        all(span.certain for span in spans)
        for true_spans, spans in predictions
        if not true_spans
    ]
    assert sum(is_true_positive) >= 0.97 * len(is_true_positive) and sum(
        is_true_negative
    ) >= 0.97 * len(is_true_negative)


def test_redaction_merges_overlapping_spans_and_preserves_unicode(spark, model):
    texts = ["\ufeff😀 10.0.0.1@example.org\ufeff é 10.0.0.2", "a@b.cd", None]
    assert redact_texts(spark, model, texts) == [
        "\ufeff😀 [EMAIL]\ufeff é [IP]",
        "[EMAIL]",
        None,
    ]


def test_redaction_handles_long_character_runs_and_many_spans(spark, model):
    runs = ["a" * 500_000 + " @", "12 " * 3 + "7" * 300_000, "x@" + "ab-" * 100_000]
    texts = [f"{run} and jo@example.org" for run in runs] + [
        "é jo@example.org " * 20_000
    ]
    assert redact_texts(spark, model, texts) == [
        f"{run} and [EMAIL]" for run in runs
    ] + ["é [EMAIL] " * 20_000]


def test_redaction_preserves_edge_case_rows_without_shuffles_or_udfs(
    spark, model, tmp_path
):
    table(spark, DOCUMENT_SCHEMA, make_edge_case_records()).selectExpr(
        "*", "1 AS x", "2 AS total"
    ).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    result = redact_personal_data(docs, model)
    assert rows(result) == rows(docs)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(result))


def test_untrained_model_redacts_only_strict_matches(spark):
    untrained_model = PiiModel.fit(generate_synthetic_examples(spark, 0))
    assert redact_texts(
        spark, untrained_model, ["call 415-555-0132 or jo@example.org"]
    ) == ["call 415-555-0132 or [EMAIL]"]


def test_personal_data_query_matches_reference(
    spark, generated_tables, generated_documents
):
    result = rows(queries.personal_data(spark, generated_tables))
    assert [row[0] for row in result] == sorted(generated_documents)
    for doc_id, *counts, digest, spans in result:
        text = generated_documents[doc_id]["text"]
        strict_spans = [":".join(map(str, span)) for span in find_strict_spans(text)]
        assert counts == [
            sum(span.startswith(pii_type) for span in strict_spans)
            for pii_type in STRICT_RULES
        ]
        assert digest == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        assert set(strict_spans) <= set(spans.split(","))
        assert bool(spans) == bool(strict_spans or re.search(r"\b[0-9]{16}\b", text))
