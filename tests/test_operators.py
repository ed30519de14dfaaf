"""Operators against brute-force versions on generated rows."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vidpulse.operators import ordering as O
from vidpulse.operators import split as SP
from vidpulse.operators.evaluate import rolling_error_std


@pytest.fixture(scope="module")
def skewed(spark):
    # one group holds most rows, with many tied values
    return (spark.range(0, 5000)
            .withColumn("g", F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id") % 7)))
            .withColumn("v", F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.pmod(F.col("id") * 7919, F.lit(97)))
                        .cast("double")))


def test_with_position_matches_row_number(spark, skewed):
    for parts in (1, 3, 8):
        p = O.with_position(skewed, ["g", "v", "id"], partitions=parts)
        r = p.withColumn("rn", F.row_number().over(Window.orderBy("g", "v", "id")))
        assert r.filter("rn != position").count() == 0


def test_position_within_groups(spark, skewed):
    p = O.position_within(skewed, ["g"], ["v", "id"])
    r = p.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert r.filter("rn != position").count() == 0


def test_position_within_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "g string, v int")
    got = {(r.g, r.v): (r.position, r._vp_n) for r in O.position_within(df, ["g"], ["v"]).collect()}
    assert got == {(None, 1): (1, 2), (None, 2): (2, 2), ("a", 3): (1, 1)}


@pytest.mark.parametrize("parts", [1, 7])
def test_exact_quantiles_match_numpy(spark, parts):
    """One group holds most rows, and one value most rows of that group."""
    rng = np.random.default_rng(4)
    values = {"hot": np.where(rng.random(3000) < 0.9, 0.0, rng.normal(size=3000)), "cold": rng.normal(size=41),
              "one": np.array([2.5]), None: np.array([1.0, 4.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("cold", None)],
                               "g string, v double")
    probs = [0.0, 0.03, 0.25, 0.5, 0.95, 1.0]
    got = {(r.g, r.p): (r.n, r.value) for r in O.exact_quantiles(df.repartition(parts), ["g"], "v", probs).collect()}
    assert len(got) == len(values) * len(probs)
    for g, vs in values.items():
        for p in probs:
            assert got[g, p][0] == len(vs) and np.isclose(got[g, p][1], np.quantile(vs, p), atol=1e-12)


def test_exact_quantiles_of_tied_values(spark, skewed):
    probs = [0, 0.1, 0.25, 0.5, 0.99, 1]
    got = O.exact_quantiles(skewed, ["g"], "v", probs).collect()
    pdf = skewed.toPandas()
    assert len(got) == pdf.g.nunique() * len(probs)
    for row in got:
        x = pdf[(pdf.g == row.g) & pdf.v.notna()].v.values
        assert row.n == len(x)
        assert abs(np.quantile(x, row.p) - row.value) < 1e-9


def test_exact_quantiles_of_no_rows(spark):
    assert O.exact_quantiles(spark.createDataFrame([], "v double"), [], "v", [0.5]).count() == 0


def test_first_n_per_key_is_exact(spark, skewed):
    top = O.first_n_per_key(skewed, "g", [F.col("v").desc_nulls_last(), "id"], 7, salts=16)
    want = (skewed.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last(), "id")))
            .filter("r <= 7"))
    assert sorted(map(tuple, top.select("g", "id", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "id", "r").collect()))


def test_split_sizes_are_exact(spark):
    rows = spark.range(0, 30867).select(F.format_string("v%010d", "id").alias("video_id"))
    counts = {r.split: r["count"] for r in SP.random_split(rows, 0.25, 0.6, 42).groupBy("split").count().collect()}
    assert counts == {"train": 23150, "validation": 3086, "test": 4631}
    folds = sorted(r["count"] for r in SP.assign_folds(rows.limit(1003), 5).groupBy("fold").count().collect())
    assert folds == [200, 200, 201, 201, 201]


def test_split_membership_ignores_partitioning(spark):
    rows = spark.range(0, 2000).select(F.format_string("v%05d", "id").alias("video_id"))
    a = SP.random_split(rows.repartition(1), seed=7).orderBy("video_id").collect()
    b = SP.random_split(rows.repartition(13), seed=7).orderBy("video_id").collect()
    assert a == b


def test_stratified_quotas(spark):
    rows = spark.range(0, 1001).select(F.format_string("v%05d", "id").alias("video_id"),
                                       F.when(F.col("id") < 980, 4).when(F.col("id") < 995, 3).otherwise(0).alias("c"))
    out = SP.stratified_split(rows, "c", 0.2, 42)
    per = {r.c: r["n"] for r in out.filter("split = 'test'").groupBy("c").agg(F.count("*").alias("n")).collect()}
    assert sum(per.values()) == 201
    for c, total in ((4, 980), (3, 15), (0, 6)):
        assert abs(per.get(c, 0) - 0.2 * total) < 1


def test_rolling_std_against_numpy(spark):
    rng = np.random.default_rng(3)
    n = 700
    data = [("m", f"v{i:04d}", "test", float(a), float(p))
            for i, (a, p) in enumerate(zip(rng.normal(size=n), rng.normal(size=n)))]
    pred = spark.createDataFrame(data, "model string, video_id string, split string, actual_log double, predicted_log double")
    got = rolling_error_std(pred, 300, block=320).orderBy("position").toPandas()
    order = sorted(range(n), key=lambda i: (data[i][4], data[i][1]))
    err = np.array([data[i][3] - data[i][4] for i in order])
    full = [np.std(err[i - 150:i + 150], ddof=1) for i in range(150, n - 149)]
    fill = float(np.mean(full))
    want = [fill] * 150 + full + [fill] * 149
    assert np.allclose(got.rolling_std.values, want, rtol=1e-9, atol=1e-12)


def test_fold_modes(spark):
    rows = spark.range(0, 103).select(F.format_string("v%04d", "id").alias("video_id"),
                                      F.when(F.col("id") < 90, "a").otherwise("b").alias("c"))
    cont = SP.assign_folds(rows, 5, mode="contiguous").orderBy("video_id").collect()
    assert [r.fold for r in cont[:21]] == [0] * 21 and cont[-1].fold == 4
    strat = SP.assign_folds(rows, 5, mode="stratified", stratum="c")
    per = {(r.c, r.fold): r["count"] for r in strat.groupBy("c", "fold").count().collect()}
    assert sorted(per[("a", f)] for f in range(5)) == [18] * 5
    assert sorted(per.get(("b", f), 0) for f in range(5)) == [2, 2, 3, 3, 3]


def test_quarantine_law_and_genre_dictionary(spark):
    import os
    from vidpulse.operators import clean
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    meta = spark.read.parquet(f"{root}/video_meta.parquet")
    ok, bad = clean.quarantine_metadata(meta)
    assert ok.count() + bad.count() == meta.count()
    assert bad.filter(F.size("reasons") == 0).count() == 0
    _, dictionary = clean.combine_metadata_shards(meta)
    d = sorted((r.genre_id, r.genre) for r in dictionary.collect())
    assert [g for _, g in d] == sorted(g for _, g in d) and [i for i, _ in d] == list(range(len(d)))


def test_chronological_cuts(spark):
    rows = spark.range(0, 101).select(F.format_string("v%04d", "id").alias("video_id"),
                                      F.format_string("2020-01-%02d 10:00:00", (F.col("id") % 28) + 1)
                                      .alias("published_at"))
    floor = {r.split: r["count"] for r in SP.chronological_split(rows).groupBy("split").count().collect()}
    assert floor == {"train": 75, "validation": 10, "test": 16}
    ceil = {r.split: r["count"] for r in
            SP.chronological_split(rows, (0.70, 0.15), "ceil_holdout").groupBy("split").count().collect()}
    assert ceil == {"train": 69, "validation": 16, "test": 16}
    first = SP.chronological_split(rows).filter("position = 1").first()
    assert first.published_at == "2020-01-01 10:00:00"
