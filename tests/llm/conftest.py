"""Spark settings that force large-scale code paths on small corpora."""

import pytest

from squadledger.llm.execution import MAX_BROADCAST_KEYS_SETTING
from tests.support.settings import CLUSTER_LIKE_CONF, changed_settings

DISTRIBUTED_CONF = CLUSTER_LIKE_CONF | {
    MAX_BROADCAST_KEYS_SETTING: "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture
def spread_out(spark):
    """Disable broadcasts, and use multiple shuffle partitions and small Arrow batches."""
    with changed_settings(spark, DISTRIBUTED_CONF):
        yield
