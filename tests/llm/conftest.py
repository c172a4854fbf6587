"""Small odd documents that every text operator must handle."""

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and long texts, with a column no operator knows."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    texts = [None, "", " \n\t", "one", "Two words.", "Two words.", long, long + " more", "1234 5678", "é ß 日本 \x1c x"]
    rows = [(i, t, "en" if i % 2 else None, None, None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, word int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
