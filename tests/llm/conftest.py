import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(small_data_dir):
    """Return the rows of the smallest documents table, sorted by ``doc_id``."""
    return (
        pq.read_table(f"{small_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
