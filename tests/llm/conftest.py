import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, n string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; the last two columns only bear names that operators use."""

    def build(texts, lang="en", sources=None):
        rows = [(i, t, lang, (sources or ["a"] * len(texts))[i], len(t or ""), "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOC_SCHEMA)

    return build
