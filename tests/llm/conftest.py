import pyarrow.parquet as pq
import pytest

from pollmood.llm.bpe import read_tokenizer


@pytest.fixture(scope="session")
def generated_documents(generated_tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{generated_tables}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_tokenizer("byte_bpe_50k.json")
