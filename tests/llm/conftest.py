import pytest

from gasalloc.execution import BROADCAST_LIMIT_SETTING
from gasalloc.operators.skew import HOT_KEY_SETTING


@pytest.fixture(scope="session")
def huge(spark):
    """Return a session that simulates large tables by disabling broadcasts and lowering the hot-key threshold."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, "8")
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["small", "huge"])
def session(request, spark, huge):
    """Run a test with both the small-table and the large-table query plans."""
    return spark if request.param == "small" else huge
