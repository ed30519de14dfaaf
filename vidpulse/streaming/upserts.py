"""A keyed Parquet table that streams keep up to date, one micro-batch at a time.

Rows lie in buckets by a hash of their key. A batch writes new versions of only the
buckets it touches and then records, in a new marker file, which version of each bucket
is current. Readers see a batch whole or not at all, a replayed batch changes nothing,
and no earlier file is replaced or removed.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse.sources import fs

MARKER = "_current."


def _current(spark: SparkSession, table_dir: str) -> dict | None:
    text = fs.latest_marker(spark, table_dir, MARKER)
    return json.loads(text) if text else None


def _read_buckets(spark: SparkSession, table_dir: str, state: dict, wanted: set[int] | None = None) -> DataFrame:
    """The current rows of the ``wanted`` buckets, or of all."""
    schema = StructType.fromJson(state["schema"])
    by_version = defaultdict(list)
    for bucket, version in state["versions"].items():
        if wanted is None or int(bucket) in wanted:
            by_version[version].append(int(bucket))
    rows = spark.createDataFrame([], schema)
    for version, buckets in by_version.items():
        part = spark.read.schema(schema).parquet(f"{table_dir}/{version}")
        rows = rows.unionByName(part.where(F.col("_bucket").isin(buckets)))  # prunes the other folders
    return rows


def upsert_batches(table_dir: str, key: str, buckets: int = 64) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the rows whose ``key`` is in the batch.

    A batch holds each key at most once. Choose ``buckets`` so that one bucket fits a task;
    a table keeps the number it was created with.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{table_dir}/{MARKER}{batch_id:012d}"
        if fs.exists(spark, marker):
            return
        state = _current(spark, table_dir) or {"buckets": buckets, "versions": {}}
        rows = batch.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(state["buckets"])).cast("int"))
        state["schema"] = json.loads(rows.schema.json())
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        touched = {r._bucket for r in rows.select("_bucket").distinct().collect()}
        if touched:
            version = f"v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            kept = _read_buckets(spark, table_dir, state, touched).join(rows.select(key), key, "left_anti")
            kept.unionByName(rows).repartition("_bucket").write.partitionBy("_bucket").parquet(f"{table_dir}/{version}")
            state["versions"] |= {str(b): version for b in touched}
        fs.write_new_text(spark, marker, json.dumps(state))
        rows.unpersist()
    return apply


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as the last finished batch left it."""
    state = _current(spark, table_dir)
    if state is None:
        raise FileNotFoundError(f"no finished batch in {table_dir}")
    return _read_buckets(spark, table_dir, state).drop("_bucket")
