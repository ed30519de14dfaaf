"""Streamed feature rows equal a batch build, in whatever order the files arrive."""

from datetime import datetime

import pytest

from vidpulse.operators.features import video_features
from vidpulse.sources.tables import SCHEMAS
from vidpulse.streaming.features import start_video_features
from vidpulse.streaming.upserts import read_upserted

A, B, C = "aaaaaaaaaaa", "bbbbbbbbbbb", "ccccccccccc"


def table(spark, name, rows):
    columns = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])


def snapshot(video, day, likes, **more):
    return {"video_id": video, "likes": likes, "dislikes": 2, "view_count": 100, "collected_at": datetime(2024, 1, day), **more}


def comment(video, cid, compound, day=1):
    return {"video_id": video, "cid": cid, "pos": 0.5, "compound": compound, "fetched_at": datetime(2024, 1, day)}


# made-up rows: an older snapshot that comes late, comments before their video, repeats, a header row, odd ids
VIDEOS = [[snapshot(A, 5, 50)], [snapshot(A, 2, 20), snapshot("short", 1, 1), snapshot(None, 1, 1)],
          [snapshot(f" {B} ", 3, None), snapshot(A, 5, 50)]]
COMMENTS = [[comment(B, "1", 0.5), comment("video_id", "video_id", None), comment(C, "9", 0.1)],
            [comment(B, "1", 0.5), comment(B, "2", None), comment(None, "3", 0.2)], [comment(f"{A} ", "4", -0.5), comment(B, "1", 0.5, day=2)]]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_streamed_features_equal_a_batch_build(spark, tmp_path, order):
    videos, comments, sink, progress = (str(tmp_path / n) for n in ("videos", "comments", "sink", "progress"))
    for i in order:  # a stop and a restart after each arrival
        table(spark, "videos", VIDEOS[i]).write.mode("append").parquet(videos)
        table(spark, "comments", COMMENTS[i]).write.mode("append").parquet(comments)
        start_video_features(spark, videos, comments, sink, progress, files_per_batch=1).awaitTermination()
        want = video_features(spark.read.parquet(videos), spark.read.parquet(comments))
        got = read_upserted(spark, sink)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.video_id: r.comment_sample_size for r in got.collect()} == {A: 1, B: 3}
