import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a stored-like documents table from (doc_id, text) pairs, with odd extra columns."""

    def build(rows, partitions=3):
        schema = "doc_id long, text string, name string, key long, _1 int"
        return spark.createDataFrame([(d, t, "x", None, 1) for d, t in rows], schema).repartition(partitions, "doc_id")

    return build
