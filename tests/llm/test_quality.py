import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pollmood.llm import quality, queries
from pollmood.llm.quality import QualityModel, filter_by_quality_score, score_quality
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_records,
    generate_prose,
)
from tests.support import get_physical_plan, rows, table, values

LABEL_SCHEMA = "doc_id long, label int"


def generate_low_quality_text(seed: int, num_words: int = 60) -> str:
    """Generate prose deliberately corrupted with symbol noise."""
    return generate_prose(seed, num_words).replace(" ", "$$$ | ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = make_documents(
        spark,
        [
            generate_low_quality_text(n) if n % 3 == 0 else generate_prose(n)
            for n in range(60)
        ],
    )
    return docs, table(spark, LABEL_SCHEMA, [(n, int(n % 3 > 0)) for n in range(60)])


@pytest.fixture(scope="module")
def model(examples):
    return QualityModel.fit(*examples, steps=60)


def reference_probability(weights, chunks) -> float:
    def convolve_and_max_pool(chunk):
        width = quality.FILTER_WIDTH
        lookback = quality.REPEAT_LOOKBACK_BYTES
        windows = [bytes(chunk[i : i + width]) for i in range(len(chunk) - width + 1)]
        repeat_flags, activations = [], []
        for i, window in enumerate(windows):
            repeat_flags.append(
                window[0] != 0xFF and window in windows[max(i - lookback, 0) : i]
            )
            byte_activation = sum(
                taps[byte]
                for taps, byte in zip(weights["filters"], window, strict=True)
            )
            activations.append(
                byte_activation
                + weights["echo"] * sum(repeat_flags[-lookback:]) / lookback
            )
        return np.max(activations, axis=0)

    hidden = [
        np.maximum(
            convolve_and_max_pool(chunk) @ weights["hidden"] + weights["hidden_bias"], 0
        )
        for chunk in chunks
    ]
    return 1 / (
        1
        + np.exp(
            -np.mean(hidden, axis=0) @ weights["output"] - weights["output_bias"][0]
        )
    )


def test_scores_match_reference_convolution_over_overlapping_chunks(model):
    mixed_text = (generate_prose(1)[:200] + generate_low_quality_text(2))[:300].encode()
    expected_chunks = [
        [mixed_text[:128], mixed_text[86:214], mixed_text[172:]],
        [b"short".ljust(128, b"\xff")],
    ]
    scores = model.probabilities(pa.array([mixed_text, b"short"])).to_pylist()
    assert scores == pytest.approx(
        [reference_probability(model.weights, chunks) for chunks in expected_chunks],
        abs=1e-6,
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.2, value.shape) for name, value in model.weights.items()
    }
    chunks = rng.integers(256, size=(2, quality.CHUNK_BYTES), dtype=np.uint8)
    chunks[:, 30:50] = chunks[:, 10:30]
    for name, gradient in quality.loss_gradients(
        weights, [chunks], np.array([1.0])
    ).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        prob_plus, prob_minus = (
            reference_probability(weights | {name: weights[name] + delta}, chunks)
            for delta in (perturbation, -perturbation)
        )
        assert np.log(prob_minus / prob_plus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_long_texts_are_scored_without_truncation(spark, model):
    texts = [
        generate_prose(1, 2000) + generate_low_quality_text(2, 300_000),
        generate_low_quality_text(3, 2000) + generate_prose(4, 400_000),
        generate_prose(100),
        generate_low_quality_text(101),
    ]
    assert rows(
        score_quality(make_documents(spark, texts), model), "doc_id", "predicted"
    ) == [*enumerate([0, 1, 1, 0])]


def test_detects_repetition_of_words_unseen_in_training(spark):
    def duplicate_words(text: str) -> str:
        """Repeat each word to simulate low-quality text."""
        return " ".join(f"{word} {word}" for word in text.split())

    docs = make_documents(
        spark,
        [
            generate_prose(n) if n % 2 else duplicate_words(generate_prose(n, 30))
            for n in range(60)
        ],
    )
    model = QualityModel.fit(
        docs, table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(60)]), steps=100
    )
    held_out_df = make_documents(
        spark,
        [
            (
                generate_prose(100 + n, 20)
                if n % 2
                else duplicate_words(generate_prose(100 + n, 10))
            )
            for n in range(40)
        ],
    )
    assert rows(score_quality(held_out_df, model), "doc_id", "predicted") == [
        (n, n % 2) for n in range(40)
    ]


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs = table(spark, DOCUMENT_SCHEMA, make_edge_case_records()).selectExpr(
        "*", "'old' AS score", "map(1, 2) AS label"
    )
    scored_df = score_quality(docs, model)
    assert scored_df.columns == [*docs.columns, "predicted"]
    assert rows(scored_df, "doc_id", "text") == rows(docs, "doc_id", "text")
    scores_by_text = dict(rows(scored_df, "text", "score"))
    assert scores_by_text[None] == scores_by_text[""] and all(
        0 <= score <= 1 for score in scores_by_text.values()
    )
    assert values(filter_by_quality_score(docs, model), "score") == ["old"] * sum(
        values(scored_df, "predicted")
    )
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("over_blocks") == 1
    )


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs, labels = examples
    invalid_labels = table(
        spark, LABEL_SCHEMA, [(1, None), (None, 0), (2, 7), (999, 0)]
    )
    retrained_model = QualityModel.fit(
        docs.union(docs).repartition(3),
        labels.union(labels).union(invalid_labels),
        steps=60,
    )
    assert all(
        np.array_equal(retrained_model.weights[name], value)
        for name, value in model.weights.items()
    )


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, examples):
    docs, labels = examples
    positive_only_model = QualityModel.fit(
        docs, labels.where("label = 1"), max_documents=8
    )
    assert set(values(score_quality(docs, positive_only_model), "score")) == {0.9}
    untrained_model = QualityModel.fit(make_documents(spark, []), labels)
    assert set(values(score_quality(docs, untrained_model), "score")) == {0.5}


def test_quality_scores_query_predicts_held_out_labels(
    spark, generated_tables, generated_documents
):
    scored_pdf = queries.quality_scores(spark, generated_tables).toPandas()
    assert sorted(scored_pdf.doc_id) == sorted(generated_documents)
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(f"{generated_tables}/labels.parquet").to_pandas()
    )
    recall = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.95
