"""Fixtures for the corpus tests."""

import random

import pytest

from tests.support import append_input_file, read_input


@pytest.fixture
def rng() -> random.Random:
    """Return a seeded random number generator for reproducible test text."""
    return random.Random(7)


@pytest.fixture(scope="session")
def empty_corpus(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty corpus tables."""
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        append_input_file(data_dir, name, read_input(sample, name).slice(0, 0))
    return str(data_dir)
