import pytest

# Made-up texts for the tests: null, empty, blank, one word, signs only, and a long one.
ODD_TEXTS = [None, "", " \n\t ", "one", "*** $$$", "über  blau\r\nstraße", "long words " * 20_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with columns whose names operators might use themselves."""
    rows = [(i, text, "x", 1) for i, text in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, features int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
