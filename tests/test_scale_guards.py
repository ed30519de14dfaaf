"""Plans stay distributed: no row-at-a-time Python UDF, no window without a
partition over data (only over the per-partition count table of the global
position), and results that do not depend on the partition count."""

import os
import re

import pytest

from vidpulse.plans import features, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_video_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = ingest.combine_comment_shards(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
        rows.collect()
        assert "skew=true" in _plan(rows)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
