"""Temporarily override Spark session configuration."""

from contextlib import contextmanager

from squadledger.operators.joins import MAX_BROADCAST_ROWS_SETTING
from squadledger.operators.skew import MIN_HOT_ROWS_SETTING

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    MAX_BROADCAST_ROWS_SETTING: "0",
    MIN_HOT_ROWS_SETTING: "5",
}


@contextmanager
def changed_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
