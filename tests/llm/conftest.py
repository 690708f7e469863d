import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Return a corpus directory whose ``documents`` are regular prose followed by edge cases."""
    return corpora.write_documents(
        tmp_path_factory.mktemp("odd-corpus"), corpora.ALL_TEXTS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    corpora.write_embeddings(corpus_dir, {})
    corpora.write_pages(corpus_dir, [])
    return corpora.write_documents(corpus_dir, [])


@pytest.fixture(scope="session")
def sample_corpus(medium_shop):
    return medium_shop
