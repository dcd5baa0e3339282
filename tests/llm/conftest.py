from __future__ import annotations

from collections.abc import Iterator

import pytest

from casechatter.llm.joins import BROADCAST_THRESHOLD_KEY
from casechatter.session import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark) -> Iterator[None]:
    """Run a test twice: with the default settings and with broadcast joins disabled."""
    no_broadcast_conf = {
        BROADCAST_THRESHOLD_KEY: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield
