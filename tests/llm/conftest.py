import os

import pytest


@pytest.fixture(scope="session")
def small_corpus_dir() -> str:
    """Return the path to 200 documents with pages, labels and a benchmark, sized for brute force."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"
