import pytest

ODD_TEXTS = [None, "", " \n\t ", "one", "One", "é ü ñ", "...", " ", "x" * 5000]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Make a documents table from texts, or from (doc_id, text) pairs, with further columns whose
    names clash with those that operators use inside."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, "made", 7, "n") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, key int, hash string")
    return make
