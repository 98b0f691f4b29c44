import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def supplied_texts(corpus_folder) -> dict[int, str]:
    """Return the supplied documents' texts, keyed and sorted by ``doc_id``."""
    table = pq.read_table(f"{corpus_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
