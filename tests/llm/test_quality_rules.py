"""Text statistics against a plain version, and held-out accuracy of the rules."""

import re

import numpy as np

from vidpulse.llm.quality_rules import judge_quality, learn_rules, text_statistics
from vidpulse.llm.queries import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 500 else None
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), None if covered is None else len(covered))


def test_statistics(spark):
    rng = np.random.default_rng(3)
    texts = ["a b c d e a b c d e f", "x x x x x x x", "# a|b\n# a|b\n \n", None, ""]
    texts += [" ".join(rng.choice(list("abc"), 40)) + "\n é " for _ in range(30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("text", text_statistics("text").alias("s"))
    for text, s in rows.collect():
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == plain(text or "")


def test_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs, labels).collect()}
    assert kept[0] == kept[10] == (True, False) and kept[130] == (False, True) and kept[160] == (True, False)
    assert "size" in judge_quality(docs, labels).columns
    assert judge_quality(empty, labels).count() == 0


def test_rules_find_a_planted_law():
    rng = np.random.default_rng(0)
    values = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (values["a"] > 0.8) & (values["b"] <= 0.5) | (values["b"] > 0.95)
    rules = learn_rules(values, bad)
    found = np.zeros(3000, bool)
    for rule in rules:
        found |= np.logical_and.reduce([(values[f] > t) == above for f, above, t in rule])
    assert (found == bad).mean() > 0.97
    assert learn_rules(values, np.zeros(3000, bool)) == []


def test_kept_follows_the_labels(spark, small_root):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small_root}/labels.parquet").collect()}
    kept = {r.doc_id: r.kept for r in judge_documents(spark, small_root).collect()}
    good = [kept[k] for k, q in labels.items() if q == 1 and k in kept]
    assert sum(good) > 0.9 * len(good)
