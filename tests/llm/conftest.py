from __future__ import annotations

import pytest

from flagfall.llm.corpus import BROADCAST_BYTES, BROADCAST_CONFIG_KEY


@pytest.fixture(params=[BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    """Run a test with broadcast joins, then with the shuffle joins used when a lookup is too large to broadcast."""
    spark.conf.set(BROADCAST_CONFIG_KEY, request.param)
    yield
    spark.conf.unset(BROADCAST_CONFIG_KEY)
