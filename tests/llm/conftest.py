import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from (doc_id, text) pairs, with a column whose name
    clashes with what the operators add."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "made-up", len(t or ""), "own") for i, t in rows], schema)

    return build
