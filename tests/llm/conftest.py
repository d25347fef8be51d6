import pytest

from tests.support.tables import read_rows, get_shared_data_dir


@pytest.fixture(scope="session")
def sample_dir():
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return read_rows(f"{sample_dir}/documents.parquet")
