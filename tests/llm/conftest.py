import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the sample corpus directory."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
