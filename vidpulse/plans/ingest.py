"""Ingest jobs: current snapshots, combined comment and metadata shards,
metadata audits and ordered slices of the video list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.ids import is_valid_id, trim_ws
from vidpulse.operators import clean
from vidpulse.operators.clean import current_videos, drop_comment_headers, normalize_metadata
from vidpulse.operators.ordering import with_position
from vidpulse.plans.sqlparts import (
    CLEAN_COMMENTS_CTE,
    CURRENT_VIDEOS_CTE,
    META_CTE,
    trim_sql,
    with_ctes,
)
from vidpulse.session import saved
from vidpulse.sources.tables import load_table, load_tables


def current_video_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The current table: one row per valid video id, the latest snapshot
    winning. Re-applying snapshots in any order or batching gives the same
    table; ``vidpulse.sources.shards.upsert_latest`` maintains it incrementally."""
    return clean.current_videos(load_table(spark, root, "videos"))


CURRENT_VIDEO_SNAPSHOTS_SQL = with_ctes(CURRENT_VIDEOS_CTE) + """
SELECT video_id, video_url, channel_id, channel_title, title, description, published_at,
       view_count, likes, dislikes, comment_count, collected_at FROM cur"""


def combine_comment_shards(spark: SparkSession, root: str) -> DataFrame:
    """All comment shards merged into one clean table of comments of known
    videos, identifying and text columns dropped, tagged with the shard."""
    return clean.combine_comment_shards(load_table(spark, root, "comments"),
                                        load_table(spark, root, "videos"))


COMBINE_COMMENT_SHARDS_SQL = f"""
WITH known AS (
  SELECT DISTINCT {trim_sql('video_id')} AS video_id FROM videos
  WHERE {trim_sql('video_id')} <> ''
),
c_dist AS (SELECT DISTINCT * FROM comments WHERE video_id IS DISTINCT FROM 'video_id')
SELECT {trim_sql('video_id')} AS video_id, comment_index, time, pos, neu, neg, compound,
       fetched_at, shard AS source_file
FROM c_dist WHERE {trim_sql('video_id')} IN (SELECT video_id FROM known)"""


def combine_metadata_shards(spark: SparkSession, root: str) -> DataFrame:
    """Combined metadata rows with clean genre and duration and the sorted
    genre dictionary id; incomplete rows dropped, repeated ids kept."""
    rows, _ = clean.combine_metadata_shards(load_table(spark, root, "video_meta"))
    return rows


COMBINE_METADATA_SHARDS_SQL = with_ctes(META_CTE) + """
SELECT video_id, duration, genre, genre_id, row_index, source_file FROM meta_rows"""


def write_combined_metadata(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write combined metadata rows and the genre dictionary (Parquet and CSV)
    to ``out_dir``, which must lie outside the input folder."""
    if out_dir.rstrip("/").startswith(root.rstrip("/")):
        raise ValueError("write combined metadata outside the input folder")
    rows, dictionary = clean.combine_metadata_shards(load_table(spark, root, "video_meta"))
    rows.write.mode("errorifexists").parquet(f"{out_dir}/combined_metadata")
    dictionary.write.mode("errorifexists").parquet(f"{out_dir}/genre_dictionary")
    dictionary.coalesce(1).write.mode("errorifexists").option("header", True).csv(
        f"{out_dir}/genre_dictionary_csv")


def metadata_missing_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per metadata shard: rows, and rows missing genre, duration or both."""
    return clean.missing_by_source(load_table(spark, root, "video_meta"))


_MISSING = "({x} IS NULL OR lower({t}) IN ('', 'na', 'n/a', 'none', 'nan'))"
METADATA_MISSING_BY_SOURCE_SQL = f"""
SELECT source_file, count(*) AS total,
  count(*) FILTER (WHERE {_MISSING.format(x='genre', t=trim_sql('genre'))}) AS missing_genre,
  count(*) FILTER (WHERE {_MISSING.format(x='duration', t=trim_sql('duration'))}) AS missing_duration,
  count(*) FILTER (WHERE {_MISSING.format(x='genre', t=trim_sql('genre'))}
                     AND {_MISSING.format(x='duration', t=trim_sql('duration'))}) AS missing_both
FROM video_meta GROUP BY source_file"""


def quarantine_metadata_rows(spark: SparkSession, root: str) -> DataFrame:
    """Metadata rows that cannot be used, each with its ordered reasons."""
    _, quarantined = clean.quarantine_metadata(load_table(spark, root, "video_meta"))
    return quarantined.select("video_id", "source_file", "row_index", "fetched_at", "reasons")


def write_quarantine(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write clean and quarantined metadata rows; return rows per reason."""
    clean_rows, quarantined = clean.quarantine_metadata(load_table(spark, root, "video_meta"))
    clean_rows.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return clean.reason_counts(spark.read.parquet(f"{out_dir}/quarantine"))


def first_snapshot_per_video(spark: SparkSession, root: str) -> DataFrame:
    """The first collected row of every valid id with its position in the
    collection order (collected_at, raw id, then the other columns; identical
    rows share a position)."""
    videos = load_table(spark, root, "videos")
    # rows equal in (collected_at, raw video_id) are copies, so these two
    # columns order every distinct row; copies take the first copy's position
    positioned = with_position(videos, ["collected_at", "video_id"])
    valid = positioned.withColumn("video_id", trim_ws("video_id")).filter(is_valid_id("video_id"))
    others = [c for c in clean.VIDEO_COLUMNS if c != "video_id"] + ["position"]
    first = valid.groupBy("video_id").agg(F.min_by(F.struct(*others), F.col("position")).alias("_r"))
    return first.select("video_id", *[F.col(f"_r.{c}").alias(c) for c in others])


FIRST_SNAPSHOT_PER_VIDEO_SQL = f"""
WITH ranked AS (
  SELECT *, rank() OVER (ORDER BY collected_at, video_id, video_url NULLS FIRST,
    channel_id NULLS FIRST, channel_title NULLS FIRST, title NULLS FIRST,
    description NULLS FIRST, published_at NULLS FIRST, view_count NULLS FIRST,
    likes NULLS FIRST, dislikes NULLS FIRST, comment_count NULLS FIRST) AS position
  FROM videos
),
t AS (SELECT * REPLACE ({trim_sql('video_id')} AS video_id) FROM ranked)
SELECT video_id, video_url, channel_id, channel_title, title, description, published_at,
       view_count, likes, dislikes, comment_count, collected_at, position
FROM t WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{{11}}')
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY position) = 1"""


def video_row_range(spark: SparkSession, root: str, start: int = 101, end: int = 200) -> DataFrame:
    """Inclusive 1-based slice of the current videos ordered by
    (collected_at, video_id). Bad bounds are an error."""
    if start < 1 or end < start:
        raise ValueError(f"invalid row range {start}..{end}")
    cur = clean.current_videos(load_table(spark, root, "videos"), ["video_id", "collected_at"])
    positioned = with_position(cur, ["collected_at", "video_id"])
    return positioned.filter(F.col("position").between(start, end)).select(
        "position", "video_id", "collected_at")


VIDEO_ROW_RANGE_SQL = with_ctes(CURRENT_VIDEOS_CTE) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY collected_at, video_id) AS position, video_id, collected_at
  FROM cur) WHERE position BETWEEN 101 AND 200"""


_TRIM_GENRE = trim_sql("replace(replace(replace(replace(replace(" + trim_sql("genre")
                       + ", '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), '&amp;', '&')")
QUARANTINE_METADATA_ROWS_SQL = f"""
WITH m AS (SELECT *, {_TRIM_GENRE} AS g, {trim_sql('duration')} AS d FROM video_meta),
q AS (
  SELECT video_id, source_file, row_index, fetched_at, list_filter([
    CASE WHEN coalesce(regexp_full_match({trim_sql('video_id')}, '[A-Za-z0-9_-]{{11}}'), false) THEN NULL
         ELSE 'no_valid_id' END,
    CASE WHEN coalesce(regexp_full_match(d, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND isfinite(TRY_CAST(d AS DOUBLE)), false) THEN NULL ELSE 'missing_duration' END,
    CASE WHEN g IS NULL OR g IN ('', 'nan', 'None') THEN 'missing_genre' END], lambda x: x IS NOT NULL) AS reasons
  FROM m)
SELECT * FROM q WHERE len(reasons) > 0"""


def rescrape_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Current videos that still lack comments, comment scores or usable metadata, with
    what they need and how often their metadata was fetched, written in the order in
    which the videos were collected. Videos with no comments to fetch need none."""
    videos, comments, meta = load_tables(spark, root, "videos", "comments", "video_meta")
    listed = with_position(current_videos(videos, ["video_id", "collected_at", "comment_count"]), ["collected_at", "video_id"])
    scored = drop_comment_headers(comments).groupBy(trim_ws("video_id").alias("video_id")).agg(
        F.bool_or(F.col("compound").isNotNull()).alias("scored"))
    fetched = normalize_metadata(meta).groupBy(trim_ws("video_id").alias("video_id")).agg(
        F.count("*").alias("attempts"), F.bool_or(F.col("genre").isNotNull() & F.col("duration").isNotNull()).alias("usable"))
    needs = F.array_compact(F.array(
        F.when(F.col("scored").isNull() & (F.coalesce("comment_count", F.lit(1)) > 0), "comments"),
        F.when(~F.col("scored"), "scores"), F.when(~F.coalesce("usable", F.lit(False)), "metadata")))
    work = listed.join(scored, "video_id", "left").join(fetched, "video_id", "left").select(
        "video_id", "position", needs.alias("needs"), F.coalesce("attempts", F.lit(0)).alias("attempts"))
    return saved(work.where(F.size("needs") > 0).orderBy("position"), "worklist")


RESCRAPE_WORKLIST_SQL = with_ctes(CURRENT_VIDEOS_CTE, CLEAN_COMMENTS_CTE, META_CTE) + f""",
p AS (SELECT video_id, comment_count, row_number() OVER (ORDER BY collected_at, video_id) AS position FROM cur),
c AS (SELECT video_id, count(compound) AS scores FROM clean_comments GROUP BY video_id),
a AS (SELECT {trim_sql("video_id")} AS video_id, count(*) AS attempts FROM video_meta GROUP BY 1),
n AS (SELECT p.video_id, position, coalesce(attempts, 0) AS attempts, list_filter([
    CASE WHEN scores IS NULL AND coalesce(comment_count, 1) > 0 THEN 'comments' END, CASE WHEN scores = 0 THEN 'scores' END,
    CASE WHEN p.video_id NOT IN (SELECT {trim_sql("video_id")} FROM meta_rows WHERE video_id IS NOT NULL) THEN 'metadata' END],
    lambda x: x IS NOT NULL) AS needs FROM p LEFT JOIN c USING (video_id) LEFT JOIN a USING (video_id))
SELECT video_id, position, needs, attempts FROM n WHERE len(needs) > 0"""
