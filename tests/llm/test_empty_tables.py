import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pollmood.llm import queries
from pollmood.llm.edit_fingerprints import compare_texts, edited_copy_groups
from pollmood.llm.simhash import drop_near_duplicates
from tests.llm.texts import make_documents
from tests.support import running

QUERIES = (
    queries.quality_scores,
    queries.packed_pieces,
    queries.document_languages,
    queries.token_digests,
    queries.document_shards,
    queries.nearest_embeddings,
    queries.personal_data,
    queries.near_duplicates,
    queries.archived_pages,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def results(spark, generated_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "embeddings.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(f"{generated_tables}/{name}").empty_table(), folder / name
        )
    with running(spark, QUERIES, str(folder)) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES)
def test_queries_return_no_rows_for_empty_tables(results, query):
    assert len(results[query].result()) == 0


@pytest.mark.parametrize(
    "operator",
    [
        edited_copy_groups,
        drop_near_duplicates,
        lambda docs: compare_texts(docs, {"same": "text"}),
    ],
)
def test_operators_return_no_rows_for_empty_input(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
