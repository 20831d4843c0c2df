import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table with clashing extra columns from a dictionary of texts."""
    def build(texts: dict):
        rows = [(key, text, "x", 0, True) for key, text in texts.items()]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, page int, kept boolean").repartition(3)
    return build
