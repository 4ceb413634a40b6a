import pytest


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return build
