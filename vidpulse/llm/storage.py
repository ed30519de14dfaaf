"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import gc
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from vidpulse.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back, so
    that later steps don't compute it again, also after a lost executor."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps that are written.

    They keep these until the garbage collector of Spark's driver finds that nothing
    refers to a step's plan any more, which can take half an hour. Listeners of the
    session still hold the plan for a moment after a query ends, hence the pauses.
    """
    for _ in range(2):
        time.sleep(0.7)
        gc.collect()
        spark.sparkContext._jvm.System.gc()
