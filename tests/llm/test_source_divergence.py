"""Source comparisons against a direct reading of the definition."""

import re
from collections import Counter, defaultdict

import numpy as np

from vidpulse.llm import source_divergence
from vidpulse.llm.source_divergence import UNIT, audit_sources


def plain(rows, least, top):
    parts = defaultdict(list)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        parts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
    out = set()
    for lang in {g[0] for g in parts}:
        own = {s: docs for (l, s), docs in parts.items() if l == lang}
        docs = Counter(t for ds in own.values() for d in ds for t in set(d))
        kept = {t for t, n in docs.items() if n >= least}
        counts = {s: Counter(t for d in ds for t in d if t in kept) for s, ds in own.items()}
        share = lambda c, t: 1 + UNIT * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole = sum(counts.values(), Counter())
        for s, c in counts.items():
            pairs = {o: sum(f(share(c, t), share(d, t)) for t in kept) for o, d in counts.items() if o != s}
            terms = {t: f(share(c, t), share(whole, t)) for t in kept if c[t] and share(c, t) > share(whole, t)}
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def check(spark, rows, **options):
    df = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", df_extra(rows))
    found = [tuple(r) for r in audit_sources(df.repartition(3), 3, 4, **options).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, 3, 4)


def df_extra(rows):
    from pyspark.sql import functions as F

    return F.lit("an extra column with a clashing name")


def test_made_up_sources(spark, monkeypatch):
    """Made-up words in several cases and scripts, dealt unevenly; ties are common."""
    rng = np.random.default_rng(3)
    words = ["The", "the", "É", "é", "don't", "x1y", "Ünder", "ß", "zu", "日本", "a\x00b", "ff", "K", "K"]
    langs, sources = ["en", "de", None, ""], ["s1", "S1", None, "é", "hot", "hot", "hot"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 9))), langs[rng.integers(4)], sources[rng.integers(7)]) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("only once", "fr", "b"), ("alone", "xx", "y"), ("the " * 5000, "en", "s1")]
    check(spark, rows)
    check(spark, rows, shard_rows=5)
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", 40)
    monkeypatch.setattr(source_divergence, "CELLS", 12)
    check(spark, rows)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
