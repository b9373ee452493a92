import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts (ids count from 0) or from (doc_id, text) pairs."""

    def make(texts, **columns):
        pairs = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        rest = [columns.get(c, [None] * len(pairs)) for c in ("lang", "source")]
        rows = [(i, x, rest[0][k], rest[1][k], None if x is None else len(x)) for k, (i, x) in enumerate(pairs)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
