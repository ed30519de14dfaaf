"""Quality verdicts from a decision list learned on labelled documents."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Words in a window that counts as repeated when it is found again.
WINDOW = 5
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, " \
             "n_distinct_words bigint, n_capitals bigint, n_exclamations bigint, n_lines bigint"
#: What the learned rules may look at, as parts of the text's own size.
FEATURES = {
    "n_words": "n_words", "chars_per_word": "word_chars / n_words", "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines": "n_dup_lines / n_lines", "repeated_words": "n_repeat_words / n_words",
    "distinct_words": "n_distinct_words / n_words", "capitals": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
}
#: A condition of a rule: feature, whether it must be above the threshold, threshold.
Condition = tuple[str, bool, float]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of WINDOW words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            for start in (earlier, at):
                covered[start] += 1
                covered[start + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def _statistics(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - sum(map(len, words))
    return (len(words), len(text or "") - spaces, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(set(words)),
            len(data) - len(data.translate(None, CAPITALS)), data.count(b"!"), len(lines))


def text_statistics(text: str) -> Column:
    """A struct of counts over a whole text column; words are runs of anything but
    ASCII white space, and a null or empty text counts 0 of everything."""

    @F.arrow_udf(STATISTICS)
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([_statistics(t) for t in texts.to_pylist()], np.int64).reshape(-1, 9)
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()],
                                          [field.split()[0] for field in STATISTICS.split(", ")])

    return counts(text)


def _covers(rule: list[Condition], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(and_, [(values[f][rows] > t) == above for f, above, t in rule], np.ones(len(rows), bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, longest: int = 4) -> list[Condition]:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: list[Condition] = []
    while len(rule) < longest and not bad[rows].all():
        share, best = np.log2(max(bad[rows].mean(), 1e-9)), (0.0, None, None)
        for name, column in values.items():
            own = column[rows]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, 41))):
                for above in (True, False):
                    kept = rows[(own > threshold) == above]
                    hits = np.count_nonzero(bad[kept])
                    gain = hits * (np.log2(hits / len(kept)) - share) if hits else 0
                    if gain > best[0]:
                        best = (gain, (name, above, float(threshold)), kept)
        if best[1] is None:
            break
        rule, rows = [*rule, best[1]], best[2]
    return rule


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95,
                most: int = 30) -> list[list[Condition]]:
    """Rules for bad rows by sequential covering: each is grown on two thirds of the
    rows that no earlier rule covers and pruned on the rest, where it must be right
    at least at rate ``precision``. No bad or no good rows: no rules."""
    order = np.random.default_rng(0).permutation(len(bad))
    growing, pruning, rules = order[len(bad) // 3:], order[:len(bad) // 3], []
    while len(rules) < most and bad[growing].any() and bad[pruning].any():
        rule = _grow(values, bad, growing)

        def worth(length: int) -> float:
            found = bad[pruning[_covers(rule[:length], values, pruning)]]
            return (2 * found.mean() - 1) if len(found) else -1.0

        if not rule:
            break
        length = max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 3), -n))
        if worth(length) < 2 * precision - 1:
            break
        rules.append(rule[:length])
        growing, pruning = (rows[~_covers(rules[-1], values, rows)] for rows in (growing, pruning))
    return rules


def verdict(rules: list[list[Condition]], counts: str) -> Column:
    """The decision list as one conditional expression: false at the first rule
    that a row meets, true if it meets none."""
    fields = {name: F.expr(_over(expression, counts)) for name, expression in FEATURES.items()}
    chosen = F.when(F.lit(False), True)
    for rule in rules:
        chosen = chosen.when(reduce(and_, [(fields[f] > t) if above else (fields[f] <= t) for f, above, t in rule]), False)
    return chosen.otherwise(True)


def _over(expression: str, counts: str) -> str:
    parts = [f"`{counts}`.{part}" for part in expression.split(" / ")]
    return f"coalesce(try_divide({parts[0]}, {parts[1]}), 0D)" if len(parts) > 1 else f"cast({parts[0]} as double)"


def learn_from_labels(docs: DataFrame, labels: DataFrame, sample: int = 20_000, key: str = "doc_id",
                      text: str = "text", label: str = "quality") -> list[list[Condition]]:
    """Rules learned from about ``sample`` labelled documents at most, chosen by a hash of their key."""
    labels = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = rows.select("key", "label", text_statistics("text").alias("counts"))
    found = rows.select("key", "label", *[F.expr(_over(e, "counts")).alias(n) for n, e in FEATURES.items()]).orderBy("key").collect()
    values = {name: np.array([r[name] for r in found], float) for name in FEATURES}
    return learn_rules(values, np.array([r["label"] == 0 for r in found], bool))


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, key: str = "doc_id", text: str = "text",
                  counts: str = "quality_counts") -> DataFrame:
    """``docs`` with three more columns: ``counts`` (see ``text_statistics``),
    ``base_failed`` (fewer than 10 words, or over a fifth of them in repeated
    windows) and ``kept`` (false if the base check fails, else the verdict of the
    learned rules).

    Null and empty texts fail the base check; without labels only that check
    decides; repeated rows are judged alike.
    """
    rules = learn_from_labels(docs, labels, sample, key, text)
    failed = F.expr(f"`{counts}`.n_words < 10 or 100 * `{counts}`.n_repeat_words > 20 * `{counts}`.n_words")
    judged = docs.withColumn(counts, text_statistics(text)).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules, counts))
