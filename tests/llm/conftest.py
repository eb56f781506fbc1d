import pytest

from eventlens.llm.frames import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def never_broadcast(spark):
    """Disable broadcast joins for the duration of the test."""
    config_keys = (BROADCAST_THRESHOLD_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)
