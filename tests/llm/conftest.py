from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> list[tuple[int, str]]:
    """Return the sample corpus as (doc_id, text) pairs sorted by doc_id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def corpus_labels(corpus_dir) -> dict[int, int]:
    """Map doc_id to quality label for the labelled documents in the sample corpus."""
    table = pq.read_table(f"{corpus_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))
