"""Data directory fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the directory of a sample dataset with enough labelled documents for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
