import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pollmood.llm import queries
from pollmood.llm.components import connected_components
from pollmood.llm.edit_distance import edit_distance
from pollmood.llm.edit_fingerprints import (
    EditEmbedding,
    compare_texts,
    edited_copy_groups,
)
from pollmood.llm.grouping import group_similar_fingerprints
from pollmood.llm.simhash import (
    PivotTable,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    reference_component_ids,
    make_edge_case_records,
    generate_prose,
)
from tests.support import assert_rows_equal, rows, table


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_duplicate_groups(
    ids: list, fingerprints: list[int], max_distance: int = 3
) -> list[tuple]:
    component_ids = reference_component_ids(
        ids,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count()
        <= max_distance,
    )
    return list(zip(ids, map(signed, fingerprints), component_ids, strict=True))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "Q", "Q" + text[pos]]) + text[pos + 1 :]
    return text


def reference_edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[i] + (left_char != right_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(200, 300)),
        (500, 200),
        (7000, 7000),
        (8000, None),
    ]
    components_df = connected_components(table(spark, "node long, other long", edges))
    assert rows(components_df) == [
        *((n, 0) for n in range(100)),
        *((n, 200) for n in [*range(200, 300), 500]),
    ]


@pytest.mark.parametrize(
    ("max_distance", "expected_rows", "slice_rows"),
    [(3, 1, 8), (3, 10**9, 1024), (5, 1, 40)],
)
def test_grouping_matches_brute_force_across_pivot_and_slice_settings(
    spark, no_broadcast, max_distance, expected_rows, slice_rows
):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        )
    ids = rng.sample(range(1000), len(fingerprints))
    input_df = table(
        spark, "doc_id long, fingerprint long", zip(ids, map(signed, fingerprints))
    )
    grouped_df = group_similar_fingerprints(
        input_df, PivotTable.for_rows(expected_rows, max_distance), slice_rows
    )
    assert_rows_equal(
        grouped_df, reference_duplicate_groups(ids, fingerprints, max_distance)
    )


def test_skewed_cell_is_split_with_finer_pivots(spark, monkeypatch):
    rng = random.Random(0)
    finer_calls = []
    original_finer = PivotTable.finer
    monkeypatch.setattr(
        PivotTable,
        "finer",
        lambda pivots: finer_calls.append(1) or original_finer(pivots),
    )
    bits_outside_block = [bit for bit in range(40) if bit % 4]
    fingerprints = [
        sum(1 << bit for bit in rng.sample(bits_outside_block, rng.randint(4, 6)))
        for _ in range(300)
    ]
    input_df = table(spark, "doc_id long, fingerprint long", enumerate(fingerprints))
    assert_rows_equal(
        group_similar_fingerprints(input_df, PivotTable(3, 4), slice_rows=5),
        reference_duplicate_groups([*range(300)], fingerprints),
    )
    assert finer_calls


def test_simhash_groups_match_reference_on_edge_cases(spark):
    tokenization_cases = [
        "ÉA b",
        "Éa B",
        "éa b",
        "a\xa0b c\x1cd e",
        "a b c d",
        "a b a b a b a",
    ]
    records = [
        *make_edge_case_records(),
        *enumerate(
            [
                *tokenization_cases,
                generate_prose(7, 70_000),
                generate_prose(7, 70_001),
                generate_prose(3),
            ],
            30,
        ),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, records).selectExpr(
        "*", "1 AS fingerprint", "2 AS component_id"
    )
    expected = reference_duplicate_groups(
        [doc_id for doc_id, _ in records],
        [reference_simhash(text) for _, text in records],
    )
    assert_rows_equal(find_near_duplicate_groups(docs), expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_deduplication_keeps_one_row_per_group(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = [
        (1, None),
        (2, generate_prose(1)),
        (2, generate_prose(2)),
        (None, generate_prose(3)),
        (5, generate_prose(4, 3000)),
        (-7, generate_prose(5)),
    ]
    duplicates = [
        (3, ""),
        (2, generate_prose(1)),
        (None, generate_prose(1)),
        (None, generate_prose(3)),
        (6, generate_prose(4, 3001)),
        (1, generate_prose(5).upper()),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, duplicates * 3 + expected).selectExpr(
        "*", "map(1, 2) AS count", "0 AS component_id"
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), expected)


def test_near_duplicates_query_matches_reference(
    spark, generated_tables, generated_documents
):
    fingerprints = [
        reference_simhash(document["text"]) for document in generated_documents.values()
    ]
    expected = [
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in reference_duplicate_groups(
            [*generated_documents], fingerprints
        )
    ]
    assert_rows_equal(queries.near_duplicates(spark, generated_tables), expected)


def test_edit_fingerprint_is_independent_of_batching():
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            generate_prose(1, 2000),
            generate_prose(2),
            generate_prose(2),
        )
    ]
    embed = EditEmbedding().embed
    assert embed(pa.array(texts)).to_pylist() == [
        embed(pa.array([text]))[0].as_py() for text in texts
    ]


def test_edit_fingerprint_samples_text_uniformly():
    fingerprint = (
        EditEmbedding()
        .embed(pa.array(["".join(letter * 20_000 for letter in "abcd")]))[0]
        .as_py()
    )
    assert len(set(fingerprint)) == 4 and all(
        40 < fingerprint.count(symbol) < 90 for symbol in set(fingerprint)
    )


def test_similarity_decreases_with_edit_distance(spark):
    texts = [generate_prose(n, 400) for n in range(40)]
    variants = [
        (
            text,
            "Q" + text,
            apply_random_edits(text, 60, n),
            generate_prose(n + 100, 400),
        )
        for n, text in enumerate(texts)
    ]
    input_df = table(
        spark, "text string, shifted string, worn string, unrelated string", variants
    ).coalesce(1)
    result = compare_texts(
        input_df, {name: name for name in input_df.columns[1:]}
    ).toPandas()
    assert (
        result.near_shifted.mean()
        > 0.98
        > 0.8
        > result.near_worn.mean()
        > result.near_unrelated.mean() + 0.05
    )
    assert result.shifted_is_copy.all() and not result.unrelated_is_copy.any()


def test_bounded_edit_distance_matches_reference():
    short_texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a😀", repeat=length)
    ]
    edited_pairs = [
        (generate_prose(n, 12), apply_random_edits(generate_prose(n, 12), n % 9, n))
        for n in range(60)
    ]
    for left, right in [*product(short_texts, repeat=2), *edited_pairs]:
        exact_distance = reference_edit_distance(left, right)
        for limit in (0, 1, 3, 9):
            assert edit_distance(left, right, limit) == (
                exact_distance if exact_distance <= limit else None
            )


def test_candidate_is_a_copy_only_within_max_edits(spark):
    text = generate_prose(1, 5000)
    input_df = table(
        spark,
        "text string, other string",
        [(text, text + "Q" * num_insertions) for num_insertions in (0, 20, 21)],
    )
    result = compare_texts(
        input_df.coalesce(1), {"other": "other"}, max_edits=20
    ).collect()
    assert all(row.near_other > 0.95 for row in result)
    assert [(row.other_is_copy, row.other_edits) for row in result] == [
        (True, 0),
        (True, 20),
        (False, None),
    ]


def test_compare_texts_treats_null_as_empty(spark):
    input_df = table(
        spark, "text string, other string", [(None, ""), ("", "\x00"), ("x", "x")]
    )
    result = compare_texts(
        input_df.withColumn("fingerprint", F.lit(1)), {"other": "other"}
    )
    expected = [(None, 1.0, True), ("", 0.0, False), ("x", 1.0, True)]
    assert rows(result, "text", "near_other", "other_is_copy") == expected


def test_groups_edited_copies_but_not_unrelated_texts(spark):
    copies = [
        (
            100 + 5 * n + num_edits,
            apply_random_edits(generate_prose(50 + n, 400), num_edits, n),
        )
        for n in range(20)
        for num_edits in range(4)
    ]
    grouped_rows = rows(
        edited_copy_groups(
            table(spark, DOCUMENT_SCHEMA, make_edge_case_records() + copies)
        ),
        "doc_id",
        "component_id",
    )
    expected_edge_cases = [
        (doc_id, doc_id if text else 0) for doc_id, text in make_edge_case_records()
    ]
    assert_rows_equal(
        grouped_rows,
        expected_edge_cases + [(doc_id, doc_id - doc_id % 5) for doc_id, _ in copies],
    )
