import pytest

DOCUMENTS = "doc_id bigint, text string, n_words string, shard int, print string, found int"


@pytest.fixture()
def documents(spark):
    """Make a documents table from (id, text) pairs; it has further columns named like the operators' own."""

    def make(rows):
        return spark.createDataFrame([(i, text, "x", 1, "y", 2) for i, text in rows], DOCUMENTS)

    return make
