import pytest

from floorboard.llm import frames


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code path for corpora too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def documents(spark):
    """Return a function that builds a DataFrame from (id, text) pairs or texts numbered from 0.

    ``clashing`` names extra columns, to test for collisions with an operator's internal columns.
    """

    def build_documents(texts, clashing=""):
        rows = [
            item if isinstance(item, tuple) else (doc_id, item)
            for doc_id, item in enumerate(texts)
        ]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return docs.selectExpr(
            "*", *[f"'extra' AS `{name}`" for name in clashing.split()]
        )

    return build_documents
