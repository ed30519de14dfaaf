"""Cleaning of the raw inputs: current video snapshots, clean comments and
combined metadata shards, plus the quarantine of unusable rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.ids import is_valid_id, trim_ws
from vidpulse.functions.numeric import is_missing_text, parse_number, parse_whole
from vidpulse.functions.text import clean_category
from vidpulse.operators.ordering import with_position

VIDEO_COLUMNS = ["video_id", "video_url", "channel_id", "channel_title", "title", "description",
                 "published_at", "view_count", "likes", "dislikes", "comment_count", "collected_at"]
COMMENT_SCORES = ["pos", "neu", "neg", "compound"]


def current_videos(videos: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per valid trimmed video id: its latest snapshot by collected_at.

    Rows with an invalid id are left out. Snapshots that share id and
    collected_at are identical, so ``max_by`` picks a well-defined row. The
    aggregate runs partially on the map side, so a hot id costs one row per
    task before the shuffle. Pass ``columns`` to carry only what a job needs.
    """
    cols = list(columns) if columns else list(videos.columns)
    if "video_id" not in cols:
        cols = ["video_id", *cols]
    carried = [c for c in cols if c != "video_id"]
    if "collected_at" not in carried:
        carried.append("collected_at")
    v = (videos.withColumn("video_id", trim_ws("video_id"))
         .filter(is_valid_id("video_id"))
         .groupBy("video_id")
         .agg(F.max_by(F.struct(*carried), F.col("collected_at")).alias("_row")))
    return v.select("video_id", *[F.col(f"_row.{c}").alias(c) for c in cols if c != "video_id"]) \
        .select(*cols)


def known_video_ids(videos: DataFrame, valid_only: bool = True) -> DataFrame:
    """Trimmed ids of the video table, for semi-joins: valid ids only, or any
    non-empty id. Repeats stay: without an aggregate between its shuffle and the
    join, adaptive execution can split a video that holds many rows."""
    ids = videos.select(trim_ws("video_id").alias("video_id"))
    ids = ids.filter(is_valid_id("video_id")) if valid_only else ids.filter(F.col("video_id") != "")
    return ids


def drop_comment_headers(comments: DataFrame) -> DataFrame:
    """Remove header lines embedded in the shards (the id column holds its name)."""
    return comments.filter(~F.col("video_id").eqNullSafe(F.lit("video_id")))


def distinct_comments(comments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact repeats counted once. Rows equal in (cid, fetched_at) are copies,
    so with ``columns`` a plain distinct over them and the two keys (a hash
    aggregate) gives the same rows; without, the shuffle is keyed on the two
    columns and Catalyst prunes the rest."""
    if columns:
        return comments.select(*dict.fromkeys(["cid", "fetched_at", *columns])).distinct()
    return comments.dropDuplicates(["cid", "fetched_at"])


def clean_comments(comments: DataFrame, videos: DataFrame, valid_only: bool = True,
                   columns: list[str] | None = None) -> DataFrame:
    """Comments minus header rows and repeats, id trimmed, of known videos only.

    With ``columns`` only those (plus the identifying cid and fetched_at) are
    kept, and repeats are removed by a plain distinct over them, which plans
    as a hash aggregate; copies agree on every column, so it is the same set.
    """
    c = drop_comment_headers(comments)
    if columns:
        keep = list(dict.fromkeys(["video_id", "cid", "fetched_at", *columns]))
        c = c.select(*keep).distinct()
    else:
        c = distinct_comments(c)
    c = c.withColumn("video_id", trim_ws("video_id"))
    return c.join(known_video_ids(videos, valid_only), "video_id", "left_semi")


def deduped_comments(comments: DataFrame, columns: list[str]) -> DataFrame:
    """Comments without header rows or repeats, id trimmed, of any id. Jobs
    reduce these per video first and keep known videos afterwards with
    ``keep_known``, so the id filter joins one row per video, not every
    comment of a hot video."""
    c = distinct_comments(drop_comment_headers(comments), ["video_id", *columns])
    return c.withColumn("video_id", trim_ws("video_id"))


def keep_known(df: DataFrame, videos: DataFrame, valid_only: bool = True) -> DataFrame:
    """Rows whose video_id is a (valid) trimmed id of the video table."""
    return df.join(known_video_ids(videos, valid_only), "video_id", "left_semi")


def combine_comment_shards(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """The combined comment table: clean comments of any known (non-empty) id,
    without the identifying and text columns, tagged with their shard."""
    c = clean_comments(comments, videos, valid_only=False,
                       columns=["comment_index", "time", *COMMENT_SCORES, "shard"])
    return c.select("video_id", "comment_index", "time", *COMMENT_SCORES, "fetched_at",
                    F.col("shard").alias("source_file"))


def drop_meta_headers(meta: DataFrame) -> DataFrame:
    return meta.filter(~F.col("video_id").eqNullSafe(F.lit("video_id")))


def normalize_metadata(meta: DataFrame) -> DataFrame:
    """Header rows removed; genre cleaned; duration parsed to whole seconds."""
    return (drop_meta_headers(meta)
            .withColumn("genre", clean_category("genre"))
            .withColumn("duration", parse_whole("duration")))


def genre_dictionary(clean_meta: DataFrame) -> DataFrame:
    """(genre, genre_id): 0-based rank of each distinct genre in code-point order."""
    genres = clean_meta.select("genre").filter(F.col("genre").isNotNull()).distinct()
    return (with_position(genres, ["genre"], "genre_id")
            .select("genre", (F.col("genre_id") - 1).cast("int").alias("genre_id")))


def combine_metadata_shards(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Combined metadata rows and the genre dictionary.

    Rows missing genre or duration are dropped; repeated ids are kept.
    Returns ``(rows, dictionary)``; rows carry video_id as given, duration,
    genre, genre_id, row_index and source_file.
    """
    kept = normalize_metadata(meta).filter(F.col("genre").isNotNull() & F.col("duration").isNotNull())
    dictionary = genre_dictionary(kept)
    rows = kept.join(dictionary, "genre").select(
        "video_id", "duration", "genre", "genre_id", "row_index", "source_file")
    return rows, dictionary


# Reasons a metadata row is quarantined, in reporting order.
QUARANTINE_REASONS = ("no_valid_id", "missing_duration", "missing_genre")


def quarantine_metadata(meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split metadata rows into ``(clean, quarantined)``; quarantined rows get
    an ordered ``reasons`` array. Header rows are quarantined (no valid id)."""
    reasons = F.array_compact(F.array(
        F.when(~is_valid_id(trim_ws("video_id")), F.lit("no_valid_id")),
        F.when(parse_number("duration").isNull(), F.lit("missing_duration")),
        F.when(clean_category("genre").isNull(), F.lit("missing_genre")),
    ))
    tagged = meta.withColumn("reasons", reasons)
    quarantined = tagged.filter(F.size("reasons") > 0)
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return clean, quarantined


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per quarantine reason."""
    return quarantined.select(F.explode("reasons").alias("reason")).groupBy("reason").count()


def missing_by_source(meta: DataFrame, source: str = "source_file",
                      genre: str = "genre", duration: str = "duration") -> DataFrame:
    """Per shard: total rows and rows missing genre, duration or both. An absent
    column counts as missing on every row."""
    g = is_missing_text(genre) if genre in meta.columns else F.lit(True)
    d = is_missing_text(duration) if duration in meta.columns else F.lit(True)
    return meta.groupBy(F.col(source).alias("source_file")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(g).alias("missing_genre"),
        F.count_if(d).alias("missing_duration"),
        F.count_if(g & d).alias("missing_both"),
    )
