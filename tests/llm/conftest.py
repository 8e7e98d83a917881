"""Fixtures for a synthetic corpus with known test cases."""

import pytest

from lexiloupe.session import MAX_BROADCAST_BYTES
from tests.llm.made_up import write_corpus


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> tuple[str, dict[str, set[int]]]:
    """The synthetic corpus directory and its document ids by category."""
    corpus_dir = tmp_path_factory.mktemp("planted")
    return str(corpus_dir), write_corpus(corpus_dir)


@pytest.fixture(scope="session", params=["planted", "sample"])
def corpus_folder(request, planted, sample_folder) -> str:
    """Corpus directory, parametrized over the synthetic and sample datasets."""
    return planted[0] if request.param == "planted" else sample_folder


@pytest.fixture
def salted_joins(configure) -> None:
    """Force salted joins by disabling lookup broadcasts and AQE, which would handle the skew."""
    configure(MAX_BROADCAST_BYTES, 1)
    configure("spark.sql.adaptive.enabled", False)
