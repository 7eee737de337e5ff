import pytest

# Odd rows that every operator must bear: nulls, no words, repeated rows, a clashing extra column. All made up.
ODD = [
    (1, "Alpha beta gamma delta.", "a", 7),
    (1, "Alpha beta gamma delta.", "a", 7),
    (None, "Alpha beta gamma delta.", "b", 7),
    (2, None, None, None),
    (3, "", "a", 1),
    (4, " \n\t \n", "b", 1),
    (5, "é" * 3000 + "  x\n" * 40, "", 0),
]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows, schema="doc_id long, text string, source string, size long"):
        return spark.createDataFrame([tuple(r) + (None,) * (4 - len(r)) for r in rows], schema)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
