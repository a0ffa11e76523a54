import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs or triples with a source."""
    def build(rows):
        full = [(i, t, "en", (s or ["a"])[0], None) for i, t, *s in rows]
        return spark.createDataFrame(full, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return build
