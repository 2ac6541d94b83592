import pytest
from pyspark.sql import Row


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) pairs, with columns whose names the operators use too."""
    def build(*rows, source="a"):
        schema = "doc_id long, text string, source string, size string, score string, spans string, kept string, n_tokens string"
        return spark.createDataFrame([Row(d, t, source, "own", "own", "own", "own", "own") for d, t in rows], schema)
    return build
