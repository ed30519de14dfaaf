"""The per-video feature table, kept current while snapshots and comments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions.ids import is_valid_id, trim_ws
from vidpulse.operators.clean import COMMENT_SCORES, distinct_comments, drop_comment_headers
from vidpulse.operators.features import COUNTERS, VIDEO_FEATURE_COLUMNS, engagement_features, with_neutral_scores
from vidpulse.sources.tables import SCHEMAS
from vidpulse.streaming.comments import apply_trigger, comment_stream
from vidpulse.streaming.upserts import upsert_batches

SNAPSHOT = ["channel_id", "published_at", *COUNTERS]


def video_states(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per video id: its latest snapshot, and count and mean scores of its comments.

    Both inputs go through one aggregate, so neither has to wait for the other: comments
    of a video that is not known yet stay in its state, with ``known`` false.
    """
    snapshots = (videos.select(trim_ws("video_id").alias("video_id"), "collected_at", F.struct(*SNAPSHOT).alias("snapshot"))
                 .withColumns({s: F.lit(None).cast("double") for s in COMMENT_SCORES}))
    seen = distinct_comments(drop_comment_headers(comments)).select(
        trim_ws("video_id").alias("video_id"), F.lit(None).cast("timestamp").alias("collected_at"),
        F.lit(None).cast(snapshots.schema["snapshot"].dataType).alias("snapshot"), *COMMENT_SCORES)
    size = F.count(F.when(F.isnull("snapshot"), 1))
    return (snapshots.unionByName(seen).where(is_valid_id("video_id")).groupBy("video_id")
            .agg(F.max(F.isnotnull("snapshot")).alias("known"), F.max_by("snapshot", "collected_at").alias("snapshot"),
                 F.when(size > 0, size).alias("comment_sample_size"), *[F.avg(s).alias(f"avg_{s}") for s in COMMENT_SCORES]))


def features_of_states(states: DataFrame) -> DataFrame:
    """Feature rows of the videos that have a snapshot."""
    rows = states.where("known").select("*", "snapshot.*").drop("snapshot", "known")
    return engagement_features(with_neutral_scores(rows)).select(*VIDEO_FEATURE_COLUMNS)


def start_video_features(spark: SparkSession, videos_dir: str, comments_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, trigger: str = "available_now") -> StreamingQuery:
    """Revise the feature table at ``table_dir`` as files arrive in the two folders.

    Whatever the order and size of batches, the table ends as a batch build over all files
    would have it. The checkpoint holds the identity of every comment, to count repeats
    once, and one row per video; for large streams keep it in the RocksDB state store.
    """
    reader = spark.readStream.schema(SCHEMAS["videos"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    states = video_states(reader.parquet(videos_dir), comment_stream(spark, comments_dir, files_per_batch))
    writer = (features_of_states(states).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(upsert_batches(table_dir, "video_id")))
    return apply_trigger(writer, trigger).start()
