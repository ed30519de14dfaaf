"""Text jobs as Spark plans: rule-based lexicon sentiment and character
n-gram language identification.

Both tokenise inside a row with array functions, explode tokens map-side and
look words up through a broadcast hash join against a lexicon or profile table
whose size is checked first. The only shuffle is the final per-text
aggregate, which Spark combines partially before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lexicon or profile table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Constants of the rule-based sentiment model (Hutto and Gilbert, 2014):
# emphasis added for an all-caps word in mixed-case text, the negation factor,
# the decay of a booster two and three words back, the weight of clauses
# before and after "but", the emphasis per exclamation mark (at most four), the
# question-mark emphasis, and the normalisation constant of the compound score.
CAPS_INCREMENT = 0.733
NEGATION_FACTOR = -0.74
BOOSTER_DECAY = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_HIGH = 0.18, 0.96
COMPOUND_ALPHA = 15.0

_STRIP = r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$"


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for a broadcast join up to ``BROADCAST_ROW_LIMIT`` rows; beyond
    that the planner picks the join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def small_lexicon_rows(lexicon: DataFrame) -> int:
    """Row count of a lexicon that is about to be collected or broadcast;
    an error above ``BROADCAST_ROW_LIMIT``."""
    n = lexicon.count()
    if n > BROADCAST_ROW_LIMIT:
        raise ValueError(f"lexicon has {n} rows, more than the broadcast limit {BROADCAST_ROW_LIMIT}")
    return n


def _is_caps(raw: Column) -> Column:
    return (raw == F.upper(raw)) & raw.rlike(r"\p{Lu}")


def _sign(c: Column) -> Column:
    return F.signum(c)


def score_sentiment(df: DataFrame, keys: Sequence[str], text: str, lexicon: DataFrame,
                    blank_neutral: bool = False) -> DataFrame:
    """pos, neu, neg and compound of each row's text by the lexicon rules.

    ``lexicon`` has (token, valence, kind) with kind 'word', 'booster' or
    'negation'. Rules: word valences; all-caps emphasis in mixed-case text;
    boosters up to three words back (decaying); negation within three words
    back; clauses weighted around the first 'but'; exclamation and question
    emphasis; compound = s / sqrt(s^2 + 15). Blank text scores 0 everywhere, or
    neu 1 with ``blank_neutral``.
    """
    keys = list(keys)
    small_lexicon_rows(lexicon.filter(F.col("kind") != "word"))  # a closed class of words, collected below
    boosters = {r["token"]: r["valence"] for r in
                lexicon.filter(F.col("kind") == "booster").select("token", "valence").collect()}
    negations = [r["token"] for r in lexicon.filter(F.col("kind") == "negation").select("token").collect()]
    words = _broadcast_if_small(lexicon.filter(F.col("kind") == "word")
                                .select(F.col("token").alias("_w"), F.col("valence").alias("_v")))
    raw = F.coalesce(F.col(text), F.lit(""))
    toks = F.filter(F.transform(F.split(F.col("_text"), r"\s+"),
                                lambda t: F.struct(t.alias("raw"), F.lower(F.regexp_replace(t, _STRIP, "")).alias("w"))),
                    lambda x: x["w"] != "")
    base = df.select(*keys, raw.alias("_text")).withColumn("_toks", toks)
    base = (base.withColumn("_mixed", F.exists("_toks", lambda x: _is_caps(x["raw"]))
                            & F.exists("_toks", lambda x: ~_is_caps(x["raw"])))
            .withColumn("_but", F.array_position(F.transform("_toks", lambda x: x["w"]), "but"))
            .withColumn("_ntok", F.size("_toks")))
    excl = F.least(F.size(F.split(F.col("_text"), "!", -1)) - 1, F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP
    qm = F.size(F.split(F.col("_text"), r"\?", -1)) - 1
    qmark = F.when(qm > 1, F.when(qm <= 3, qm * QUESTION_STEP).otherwise(QUESTION_HIGH)).otherwise(0.0)
    base = base.withColumn("_punct", excl + qmark)
    ctx = F.transform("_toks", lambda x, i: F.struct(
        (i + 1).alias("pos"), x["raw"].alias("raw"), x["w"].alias("w"),
        *[F.when(i >= k, F.try_element_at(F.col("_toks"), i - k + 1)).alias(f"p{k}") for k in (1, 2, 3)]))
    exploded = base.select(*keys, "_mixed", "_but", "_punct", F.explode_outer(ctx).alias("_t"))
    scored = exploded.join(words, F.col("_t.w") == F.col("_w"), "left")
    v = F.col("_v")
    mixed = F.col("_mixed")
    s = v + F.when(_is_caps(F.col("_t.raw")) & mixed, _sign(v) * CAPS_INCREMENT).otherwise(0.0)
    booster_map = F.create_map(*[x for kv in boosters.items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))]) \
        if boosters else None
    for k, decay in zip((1, 2, 3), BOOSTER_DECAY):
        prev = F.col(f"_t.p{k}")
        if booster_map is not None:
            b = F.try_element_at(booster_map, prev["w"])
            b = b + F.when(_is_caps(prev["raw"]) & mixed, _sign(b) * CAPS_INCREMENT).otherwise(0.0)
            s = s + F.coalesce(_sign(v) * b * decay, F.lit(0.0))
    negated = F.lit(False)
    if negations:
        for k in (1, 2, 3):
            negated = negated | F.coalesce(F.col(f"_t.p{k}")["w"].isin(*negations), F.lit(False))
    s = F.when(negated, s * NEGATION_FACTOR).otherwise(s)
    but = F.col("_but")
    s = F.when(but > 0, F.when(F.col("_t.pos") < but, s * BUT_BEFORE)
               .when(F.col("_t.pos") > but, s * BUT_AFTER).otherwise(s)).otherwise(s)
    s = F.when(F.col("_t").isNotNull(), F.coalesce(s, F.lit(0.0)))
    per = scored.select(*keys, "_punct", s.alias("_s"))
    agg = per.groupBy(*keys).agg(
        F.sum("_s").alias("_sum"), F.sum(F.when(F.col("_s") > 0, F.col("_s") + 1)).alias("_ps"),
        F.sum(F.when(F.col("_s") < 0, F.col("_s") - 1)).alias("_ns"), F.count_if(F.col("_s") == 0).alias("_nu"),
        F.max("_punct").alias("_punct"), F.count("_s").alias("_n"))
    total_s = F.coalesce(F.col("_sum"), F.lit(0.0))
    total_s = total_s + _sign(total_s) * F.col("_punct")
    compound = F.least(F.greatest(total_s / F.sqrt(total_s * total_s + COMPOUND_ALPHA), F.lit(-1.0)), F.lit(1.0))
    ps, ns = F.coalesce(F.col("_ps"), F.lit(0.0)), F.coalesce(F.col("_ns"), F.lit(0.0))
    ps2 = F.when(ps > F.abs(ns), ps + F.col("_punct")).otherwise(ps)
    ns2 = F.when(ps < F.abs(ns), ns - F.col("_punct")).otherwise(ns)
    total = ps2 + F.abs(ns2) + F.col("_nu")
    blank = F.col("_n") == 0
    neu_blank = F.lit(1.0 if blank_neutral else 0.0)
    return agg.select(
        *keys,
        F.when(blank, 0.0).otherwise(F.round(F.abs(ps2) / total, 3)).alias("pos"),
        F.when(blank, neu_blank).otherwise(F.round(F.col("_nu") / total, 3)).alias("neu"),
        F.when(blank, 0.0).otherwise(F.round(F.abs(ns2) / total, 3)).alias("neg"),
        F.when(blank, 0.0).otherwise(F.round(compound, 4)).alias("compound"))


def _letters_only(c: Column) -> Column:
    """Lower case, non-letters to single spaces, padded with one space each side."""
    t = F.regexp_replace(F.lower(c), r"[^\p{L}]+", " ")
    return F.concat(F.lit(" "), F.regexp_replace(t, r"^ +| +$", ""), F.lit(" "))


def _grams(chars: Column, n: int) -> Column:
    """Character n-grams from a column holding the text split into characters
    (``split(text, '')``, computed once per row). Grams are joined from
    neighbouring array slots: cutting them with ``substring`` would rescan the
    UTF-8 text from its start for every gram."""
    count = F.greatest(F.size(chars) - n + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), count),
                       lambda i: F.concat(*[F.coalesce(F.try_element_at(chars, i + k), F.lit("")) for k in range(n)]))


def fit_language_profiles(samples: DataFrame, text: str = "text", label: str = "lang", n: int = 3) -> DataFrame:
    """Per (gram, lang): log-probability gain over an unseen gram, with
    add-one smoothing; plus the unseen-gram log-probability per language."""
    chars = samples.select(F.col(label).alias("lang"), F.split(_letters_only(F.col(text)), "").alias("_c"))
    grams = chars.select("lang", F.explode(_grams(F.col("_c"), n)).alias("gram")).filter(
        F.length(F.trim("gram")) > 0)
    counts = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("lang").agg(F.sum("c").alias("total"))
    vocab = counts.select("gram").distinct().agg(F.count(F.lit(1))).scalar()
    unseen = F.log(F.lit(1.0) / (F.col("total") + vocab))
    prof = counts.join(totals, "lang").select(
        "gram", "lang", (F.log((F.col("c") + 1.0) / (F.col("total") + vocab)) - unseen).alias("gain"),
        unseen.alias("unseen"))
    return prof


def detect_language(df: DataFrame, key: str, text: str, profiles: DataFrame, n: int = 3) -> DataFrame:
    """Language of each row's text by naive Bayes over character n-grams;
    null for null, empty or white-space-only text."""
    langs = {r["lang"]: r["unseen"] for r in profiles.groupBy("lang").agg(F.first("unseen").alias("unseen")).collect()}
    table = _broadcast_if_small(profiles.select("gram", "lang", "gain"))
    t = _letters_only(F.col(text))
    blank = F.col(text).isNull() | (F.regexp_replace(F.col(text), r"\s+", "") == "")
    rows = df.select(key, blank.alias("_blank"), t.alias("_t"))
    rows = rows.withColumn("_ng", F.when(F.length(F.trim("_t")) > 0, F.greatest(F.length("_t") - n + 1, F.lit(0)))
                           .otherwise(0))
    chars = rows.filter(~F.col("_blank")).select(key, F.split(F.col("_t"), "").alias("_c"))
    exploded = chars.select(key, F.explode(_grams(F.col("_c"), n)).alias("gram"))
    gains = exploded.join(table, "gram").groupBy(key).pivot("lang", sorted(langs)).agg(F.sum("gain"))
    scored = rows.join(gains, key, "left")
    best = F.greatest(*[F.struct((F.coalesce(F.col(f"`{lang}`"), F.lit(0.0)) + F.col("_ng") * unseen).alias("s"),
                                 F.lit(lang).alias("lang")) for lang, unseen in sorted(langs.items())])
    return scored.select(key, F.when(~F.col("_blank"), best["lang"]).alias("desc_lang"))
