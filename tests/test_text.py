"""Lexicon sentiment rules and language identification."""

import os

from pyspark.sql import functions as F

from vidpulse.operators import text as TX


def _lexicon(spark):
    # a small made-up lexicon for the rules below
    rows = [("good", 1.9, "word"), ("bad", -2.5, "word"), ("great", 3.1, "word"),
            ("very", 0.293, "booster"), ("barely", -0.293, "booster"), ("not", -0.74, "negation")]
    return spark.createDataFrame(rows, "token string, valence double, kind string")


def _score(spark, texts, **kw):
    df = spark.createDataFrame(list(enumerate(texts)), "k long, t string")
    out = TX.score_sentiment(df, ["k"], "t", _lexicon(spark), **kw).orderBy("k").collect()
    return {r.k: r for r in out}


def test_sentiment_rules(spark):
    texts = ["good", "very good", "not good", "GOOD movie", "good but bad", "good!!!", "", None,
             "barely good", "it was good", "Good, bad."]
    s = _score(spark, texts)
    assert s[0].compound > 0 and s[0].pos == 1.0
    assert s[1].compound > s[0].compound
    assert s[2].compound < 0
    assert s[3].compound > s[0].compound
    assert s[4].compound < 0          # the clause after "but" weighs more
    assert s[5].compound > s[0].compound
    assert (s[6].pos, s[6].neu, s[6].neg, s[6].compound) == (0.0, 0.0, 0.0, 0.0)
    assert s[7].compound == 0.0
    assert 0 < s[8].compound < s[0].compound
    assert abs(s[9].pos + s[9].neu + s[9].neg - 1.0) < 0.002
    assert s[10].pos > 0 and s[10].neg > 0


def test_blank_description_is_neutral(spark):
    s = _score(spark, ["  ", None], blank_neutral=True)
    assert all(r.neu == 1.0 and r.compound == 0.0 for r in s.values())


def test_language_detection_held_out(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    samples = spark.read.parquet(f"{root}/lang_samples.parquet")
    prof = TX.fit_language_profiles(samples.filter(F.col("sample_id") % 2 == 0))
    odd = samples.filter(F.col("sample_id") % 2 == 1)
    pred = TX.detect_language(odd, "sample_id", "text", prof).join(odd, "sample_id")
    acc = pred.agg(F.avg((F.col("desc_lang") == F.col("lang")).cast("double"))).first()[0]
    assert acc >= 0.9
    upper = TX.detect_language(odd.withColumn("text", F.upper("text")), "sample_id", "text", prof)
    same = upper.join(pred.select("sample_id", F.col("desc_lang").alias("d0")), "sample_id")
    assert same.filter(F.col("desc_lang") != F.col("d0")).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "   "), (3, "")], "sample_id long, text string")
    assert all(r.desc_lang is None for r in TX.detect_language(blank, "sample_id", "text", prof).collect())


class _FixedModel:
    # a made-up model: logits from the presence of two marker words
    def logits(self, texts):
        import numpy as np
        return np.array([[3.0 if "boo" in t else 0.0, 1.0, 3.0 if "yay" in t else 0.0] for t in texts])


def _fixed_factory():
    return _FixedModel()


def test_classify_text_batches_and_blank(spark):
    from vidpulse.operators.classify import classify_text
    df = spark.createDataFrame([(1, "yay"), (2, "boo"), (3, "   "), (4, None), (5, "plain")], "k long, t string")
    out = {r.k: r for r in classify_text(df, "t", _fixed_factory, ["neg", "neu", "pos"], batch_size=2).collect()}
    assert "t" not in classify_text(df, "t", _fixed_factory, ["neg", "neu", "pos"]).columns
    assert out[1].sentiment_pred == "pos" and out[2].sentiment_pred == "neg" and out[5].sentiment_pred == "neu"
    assert out[3].sentiment_pred == "empty" and out[3].sentiment_pos is None and out[4].sentiment_pred == "empty"
    r = out[1]
    assert abs(r.sentiment_neg + r.sentiment_neu + r.sentiment_pos - 1) < 1e-12
    assert r.sentiment_pred_score == max(r.sentiment_neg, r.sentiment_neu, r.sentiment_pos)
