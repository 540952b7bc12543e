import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, length int"


@pytest.fixture()
def documents(spark):
    """Build documents with columns whose names the operators also use."""

    def build(texts):
        rows = [(i, t, "en", "a", len(t or ""), "own", 7) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


@pytest.fixture()
def labels(spark):
    return lambda marks: spark.createDataFrame(list(marks), "doc_id bigint, quality int, toxic int")
