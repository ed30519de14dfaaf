"""Column expressions on hand-built rows, odd ones included."""

import math
import statistics

from pyspark.sql import functions as F

from vidpulse.functions.ids import extract_video_id, is_valid_id, trim_ws
from vidpulse.functions.numeric import is_missing_text, parse_whole
from vidpulse.functions.stats import norm_ppf, t_two_sided_p
from vidpulse.functions.text import clean_category, code_points, flat_text, social_text
from vidpulse.functions.times import age_days, calendar_parts, upload_epoch


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_extract_video_id(spark):
    # made-up links and ids in every accepted form, plus malformed ones
    links = [
        "https://www.vidhub.example/watch?v=AbCdEfGhIj_",
        "https://m.vidhub.example/watch?feature=share&v=McGqyPoEtBw&t=89s",
        "https://vhub.example/MnhTAkDdS6y?t=536",
        "https://vidhub.example/embed/KV8Nhiio2OB?autoplay=1",
        "https://www.vidhub.example/shorts/PLfPM44BHq_",
        "vidhub.example/watch?v=-bcdefghijk",
        '  "HqD2Xt7EPKy"\n',
        "https://www.vidhub.example/shorts/A2xdvtbBF2",   # truncated
        "https://www.vidhub.example/watch?v=A2xdvtbBF2SX",  # too long
        "https://example.org/about",
        "just some words",
        "",
        None,
        "nan",
    ]
    got = _one(spark, links, extract_video_id)
    assert got == ["AbCdEfGhIj_", "McGqyPoEtBw", "MnhTAkDdS6y", "KV8Nhiio2OB", "PLfPM44BHq_", "-bcdefghijk",
                   "HqD2Xt7EPKy", None, None, None, None, None, None, None]


def test_trim_and_validity(spark):
    got = _one(spark, [" \tAbCdEfGhIj_\n", "AbCdEfGhIj", "#NAME?", None], lambda c: is_valid_id(trim_ws(c)))
    assert got == [True, False, False, False]


def test_upload_epoch_forms(spark):
    vals = ["2021-02-27T19:57:04Z", "2021-02-27T19:57:04-08:00", "2021-02-27 19:57:04", "2021-02-27T19:57:04",
            "27/02/2021 19:57", "9/1/2020 9:05", "unknown", "32/13/2020 25:61", None]
    got = _one(spark, vals, upload_epoch)
    assert got[:6] == [1614455824, 1614484624, 1614455824, 1614455824, 1614455820, 1578560700]
    assert got[6:] == [None, None, None]


def test_calendar_and_age(spark):
    df = spark.createDataFrame([("2021-02-27T19:57:04Z",), ("2022-01-01 00:00:00",), ("junk",)], "p string")
    rows = df.select(*calendar_parts("p"), age_days(upload_epoch("p"), 1639353600).alias("age")).collect()
    assert (rows[0].hour, rows[0].weekday, rows[0].month) == (19, 5, 2)  # a Saturday
    assert rows[0].age == 288
    assert rows[1].age == -19  # uploaded 19 days after the reference time
    assert (rows[2].hour, rows[2].age) == (None, 0)


def test_numbers_and_missing(spark):
    got = _one(spark, ["397", "397.0", " 12.9 ", "#NUM!", "inf", "NaN", "N/A", "PT6M37S", "", None, "-3.7"],
               parse_whole)
    assert got == [397, 397, 12, None, None, None, None, None, None, None, -3]
    miss = _one(spark, ["", " NA ", "n/a", "None", "nan", "#NUM!", "inf", None], is_missing_text)
    assert miss == [True, True, True, True, True, False, False, True]


def test_clean_category(spark):
    got = _one(spark, [" Autos &amp; Vehicles ", "DIY &amp; Style", "nan", "None", "  ", None, "Music"],
                clean_category)
    assert got == ["Autos & Vehicles", "DIY & Style", None, None, None, None, "Music"]


def test_text_forms(spark):
    vals = ["Hello\r\nworld\n  again ", "@bob  check https://x.y/z  NOW", "@", "  ", None]
    assert _one(spark, vals, flat_text) == ["Hello world   again", "@bob  check https://x.y/z  NOW", "@", "", None]
    assert _one(spark, vals, social_text) == ["Hello world again", "@user check http NOW", "@", "", ""]
    assert _one(spark, ["héllo 👍🏻", None], code_points) == [8, 0]  # the skin-tone modifier counts


def test_norm_ppf_matches_reference_quantiles(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.95, 0.999, 1 - 1e-9]
    got = _one(spark, ps, norm_ppf, "double")
    for p, g in zip(ps, got):
        assert math.isclose(g, statistics.NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)


def test_t_p_values():
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803477074, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(0.0, 5), 1.0)
    assert t_two_sided_p(50.0, 1000) < 1e-200


def test_relative_dates(spark):
    from vidpulse.functions.times import relative_date

    cases = [("1 month ago", "2025-03-31 10:00:00", "2025-02-28"), ("1 year ago (edited)", "2024-02-29 00:00:00", "2023-02-28"),
             (" 12 MONTHS ago\t", "2025-02-28 00:00:00", "2024-02-28"), ("1 hour ago", "2025-01-01 00:59:59", "2024-12-31"),
             ("0 seconds ago", "2025-01-01 00:00:00", "2025-01-01"), ("2 weeks ago (Edited)", "2025-01-10 05:00:00", "2024-12-27"),
             ("ago", "2025-01-01 00:00:00", None), ("3 fortnights ago", "2025-01-01 00:00:00", None), (None, "2025-01-01 00:00:00", None)]
    df = spark.createDataFrame(cases, "time string, seen string, day string")
    found = df.select("day", relative_date("time", F.col("seen").cast("timestamp")).cast("string").alias("found")).collect()
    assert all(r.day == r.found for r in found), found


def test_short_counts(spark):
    from vidpulse.functions.numeric import parse_short_count

    cases = {"17": 17, "1.2K": 1200, "3m": 3_000_000, "": 0, "many": 0, " 0 ": 0, "1.234k": 1234, "-5": 0}
    df = spark.createDataFrame(list(cases.items()), "votes string, n long")
    assert df.where(parse_short_count("votes") != F.col("n")).count() == 0
