"""Session helpers: a tuned local session and a shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "vidpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and Arrow enabled.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` so one partition fits comfortably in an executor
    (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master and master.startswith("local"):
        # local mode runs everything in the driver JVM
        builder = builder.config("spark.driver.memory", "8g")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and saved models.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder, so that tests and single
    machine runs work; a cluster session without the setting is an error,
    because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    directory = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if directory:
        return directory
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    directory = tempfile.mkdtemp(prefix="vidpulse-")
    sc.setCheckpointDir(directory)
    return directory


def run_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back, so
    that later steps read the same rows instead of computing them again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
