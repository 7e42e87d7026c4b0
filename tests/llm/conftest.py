import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_need_no_package(monkeypatch):
    """Assert that broadcast values do not reference ``petalvault.llm``.

    Task code is shipped to executors with the job, but the classes of a broadcast value are not.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert b"petalvault.llm" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
