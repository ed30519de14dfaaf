"""CSV shards round-trip by column name; resumable appends are idempotent."""

from pyspark.sql import functions as F
from vidpulse.sources.shards import append_missing, drop_header_rows, read_shards
from vidpulse.sources.tables import SCHEMAS


def test_shards_by_header_round_trip(spark, tmp_path):
    # made-up comment rows written as dirty shards
    a = tmp_path / "comments_0.csv"
    a.write_text('﻿video_id,cid,text,compound\n'
                 'AbCdEfGhIj_,c1,"two\nlines",0.5\n'
                 'video_id,cid,text,compound\n'
                 'AbCdEfGhIj_,c2,plain,-0.25\n', encoding="utf-8")
    b = tmp_path / "comments_1.csv"
    b.write_text('CID,Compound,Video_ID\nc3,0.1,ZZZZZZZZZZZ\n', encoding="utf-8")
    aliases = {"video_id": ["Video_ID"], "cid": ["CID"], "compound": ["Compound"]}
    df = read_shards(spark, [str(a), str(b)], SCHEMAS["comments"], aliases)
    df = drop_header_rows(df, "video_id")
    rows = sorted(df.select("cid", "video_id", "text", "compound", "source_file").collect())
    assert [tuple(r) for r in rows] == [
        ("c1", "AbCdEfGhIj_", "two\nlines", 0.5, "comments_0.csv"),
        ("c2", "AbCdEfGhIj_", "plain", -0.25, "comments_0.csv"),
        ("c3", "ZZZZZZZZZZZ", None, 0.1, "comments_1.csv")]


def test_append_missing_is_idempotent(spark, tmp_path):
    sink = str(tmp_path / "sink")
    rows = spark.range(10).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    rows.filter("id < 4").write.parquet(sink)
    assert append_missing(spark, rows, sink, "k") == 6
    assert append_missing(spark, rows, sink, "k") == 0
    out = spark.read.parquet(sink)
    assert out.count() == 10 and out.select("k").distinct().count() == 10


def test_upsert_latest_is_order_free_and_idempotent(spark, tmp_path):
    from vidpulse.sources.shards import read_latest, upsert_latest
    rows = [("a", 1, "x1"), ("a", 3, "x3"), ("b", 2, "y2"), ("a", 2, "x2"), ("c", 1, "z1")]
    schema = "k string, ver int, val string"
    one = str(tmp_path / "one")
    upsert_latest(spark, spark.createDataFrame(rows, schema), one, "k", "ver")
    many = str(tmp_path / "many")
    for part in (rows[3:], rows[:2], rows[2:3], rows[:2]):
        out = upsert_latest(spark, spark.createDataFrame(part, schema), many, "k", "ver")
    got = sorted(map(tuple, out.select("k", "ver", "val").collect()))
    assert got == sorted(map(tuple, read_latest(spark, one).select("k", "ver", "val").collect()))
    assert sorted(map(tuple, read_latest(spark, many).select("k", "ver", "val").collect())) == got
    assert got == [("a", 3, "x3"), ("b", 2, "y2"), ("c", 1, "z1")]
