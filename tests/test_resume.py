"""A stopped feature build goes on with the videos that are missing, and reads only their comments."""

import os

import pytest
from pyspark.sql import functions as F

from vidpulse.plans import features
from vidpulse.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resumed_build_equals_a_whole_one(spark, tmp_path, folder):
    root, sink = os.path.join(os.environ["TEST_DATA_DIR"], folder), str(tmp_path / "features")
    whole = features.build_video_features(spark, root).cache()
    assert 0 < whole.where("video_id < 'M'").count() < whole.count()
    whole.where("video_id < 'M'").write.parquet(sink)
    kept = {name: os.path.getmtime(os.path.join(sink, name)) for name in os.listdir(sink) if name.endswith(".parquet")}
    found = features.resume_video_features(spark, root, sink)
    exact = [c for c in whole.columns if not c.startswith("avg_")] + [F.round(c, 9) for c in whole.columns if c.startswith("avg_")]
    assert sorted(map(repr, found.select(*exact).collect())) == sorted(map(repr, whole.select(*exact).collect()))
    assert features.resume_video_features(spark, root, sink).count() == whole.count()
    assert all(os.path.getmtime(os.path.join(sink, name)) == time for name, time in kept.items())


@pytest.mark.parametrize("limit", [500_000, 0])
def test_only_comments_of_pending_videos_are_read(spark, small_root, monkeypatch, limit):
    monkeypatch.setattr(features, "PENDING_IDS", limit)
    videos, comments = load_tables(spark, small_root, "videos", "comments")
    done = features.build_video_features(spark, small_root).select("video_id").where("video_id < 'M'")
    own, said = features.pending_inputs(videos, comments, done)
    assert own.where("video_id < 'M'").count() == 0 < own.count()
    assert (said.count() == comments.count()) if limit == 0 else (said.where("video_id < 'M'").count() == 0 < said.count())
