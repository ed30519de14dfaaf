"""Finding and masking personal data with built-in expressions only."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the patterns, possessive loops keep Java's matcher from recursing on long
# runs, and a look-behind (or the end of the last match, \G) lets a search start
# only where a run of such characters starts. Neither changes what is found.
#: Kinds of checked spans, in the order in which equal starts are listed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE_VALUE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: High-recall generators of further candidates.
GENERATORS = {
    "number": r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){7,}+",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
}
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE_VALUE}(?:\.{BYTE_VALUE}){{3}}$"),
    "card": lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def record(**fields: Column) -> Column:
    """A struct whose names also hold inside lambda expressions."""
    return F.named_struct(*[part for name, value in fields.items() for part in (F.lit(name), value)])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right with their places in code points: the texts
    between the matches tell where each one starts."""
    found = record(values=F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   gaps=F.transform(F.split(text, pattern, -1), F.length))

    def add(done: Column, i: Column, parts: Column) -> Column:
        start = done["end"] + F.get(parts["gaps"], i)
        value = F.get(parts["values"], i)
        end = start + F.length(value)
        span = record(kind=F.lit(kind), start=start, end=end, value=value)
        return record(end=end, spans=F.concat(done["spans"], F.array(span)))

    none = F.array().cast(SPANS)
    places = _with(found, lambda parts: F.when(F.size(parts["values"]) == 0, none).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.size(parts["values"]) - 1), record(end=F.lit(0), spans=none),
        lambda done, i: add(done, i, parts), lambda done: done["spans"])))
    return places


def checked_spans(text: Column) -> Column:
    """Emails, ip addresses, card and phone numbers that pass the check of their
    kind, by start and then by kind."""
    kinds = F.array(*map(F.lit, PATTERNS))
    needs = {"email": text.contains("@"), "phone": text.contains("+")}

    def passing(kind: str) -> Column:
        return F.filter(find_spans(text, PATTERNS[kind], kind), lambda s: CHECKS[kind](s["value"]))

    parts = [F.when(needs.get(kind, F.lit(True)), passing(kind)).otherwise(F.array().cast(SPANS)) for kind in PATTERNS]
    keyed = F.transform(F.concat(*parts), lambda s: record(
        at=s["start"], order=F.array_position(kinds, s["kind"]), span=s))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, characters, ""))


def _features(text: Column, span: Column) -> list[Column]:
    """Format of a candidate and what stands beside it."""
    value, digits = span["value"], _digits(span["value"])
    before = F.substring(text, F.greatest(span["start"] - 5, F.lit(1)), F.least(span["start"], F.lit(6)))
    after = F.substring(text, span["end"] + 1, F.lit(2))
    yes = lambda condition: condition.cast("int")
    return [F.length(value), F.length(digits), _count(value, "[ .-]"), _count(value, "[()]"), _count(value, "[A-Za-z]"),
            yes(value.rlike(r"[0-9]{3}[)]?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$")), yes(value.rlike("@|at[)\\]]")),
            yes(F.call_function("luhn_check", digits) & (F.length(digits) >= 14)), yes(before.rlike("[+][0-9]? ?$")),
            yes(before.rlike("[A-Za-z_=\"]$")), yes(after.rlike("^[A-Za-z_\"]|^[.][0-9]"))]


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _candidates(text: Column) -> Column:
    return F.concat(*[F.when(text.rlike("[0-9]{2}" if k == "number" else "@|[\\[(]at[\\])]"), find_spans(text, p, k))
                      .otherwise(F.array().cast(SPANS)) for k, p in GENERATORS.items()])


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 30, rate: float = 0.3) -> list[tuple]:
    """Gradient boosting for log loss with trees of two levels. A tree is (feature,
    threshold, left, right); its sides are such pairs of leaves or a value."""
    def leaf(rows: np.ndarray) -> float:
        return float(rate * gradient[rows].sum() / (weight[rows].sum() + 1))

    def grow(rows: np.ndarray, depth: int) -> tuple | float:
        best = (1e-6, None)
        whole = gradient[rows].sum() ** 2 / (weight[rows].sum() + 1)
        for f in range(x.shape[1]) if depth else ():
            for t in np.unique(np.quantile(x[rows, f], np.linspace(0, 1, 17), method="lower"))[:-1] if len(rows) else ():
                low = x[rows, f] <= t
                gain = sum(gradient[r].sum() ** 2 / (weight[r].sum() + 1) for r in (rows[low], rows[~low])) - whole
                best = max(best, (gain, (f, float(t))), key=lambda b: b[0])
        if best[1] is None:
            return leaf(rows)
        f, t = best[1]
        low = x[rows, f] <= t
        return f, t, grow(rows[low], depth - 1), grow(rows[~low], depth - 1)

    score, trees = np.zeros(len(y)), []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = y - chance, chance * (1 - chance)
        trees.append(grow(np.arange(len(y)), 2))
        score += evaluate(trees[-1:], x)
    return trees


def evaluate(trees: list, x: np.ndarray) -> np.ndarray:
    def value(tree: tuple | float) -> np.ndarray:
        return np.where(x[:, tree[0]] <= tree[1], value(tree[2]), value(tree[3])) if isinstance(tree, tuple) else np.full(len(x), tree)

    return sum((value(t) for t in trees), np.zeros(len(x)))


def _expression(tree: tuple | float, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    return F.when(features[tree[0]] <= tree[1], _expression(tree[2], features)).otherwise(_expression(tree[3], features))


def learn_candidates(docs: DataFrame, key: str, text: str, sample: int = 20_000, precision: float = 0.95) -> tuple[list, float]:
    """Boosted trees over candidates of about ``sample`` documents at most, chosen by a hash of
    the key, and the score above which they are right at least at rate ``precision``
    on a held-out third. A candidate counts as right if it lies on a checked span: so the
    trees learn how checked data look and stand in a text, and find such data
    that no single pattern covers. Too few candidates: no trees."""
    share = min(1.0, sample / max(1, docs.count()))
    rows = docs.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000)).select(F.col(text).alias("text"))
    rows = rows.select("text", checked_spans(F.col("text")).alias("checked"), F.explode(_candidates(F.col("text"))).alias("span"))
    right = F.exists("checked", lambda c: _overlap(c, F.col("span"))).cast("int")
    found = rows.select(F.array(*_features(F.col("text"), F.col("span"))).alias("x"), right.alias("y")).orderBy(
        F.xxhash64("x", "y")).limit(sample).collect()
    if len(found) < 30:
        return [], 0.0
    x, y = np.array([r.x for r in found], float), np.array([r.y for r in found], float)
    held = np.random.default_rng(0).permutation(len(y)) % 3 == 0
    trees = boost(x[~held], y[~held])
    scores = evaluate(trees, x[held])
    order = np.argsort(-scores, kind="stable")
    good = np.cumsum(y[held][order]) >= precision * np.arange(1, len(order) + 1)
    good &= np.diff(scores[order], append=-np.inf) < 0  # equal scores are taken or left together
    return (trees, float(scores[order[np.flatnonzero(good)[-1]]])) if good.any() else ([], 0.0)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", result: str = "personal") -> DataFrame:
    """``docs`` with a struct ``result``: ``checked`` and ``added``, arrays of spans
    (``kind``, ``start``, ``end`` in code points, end exclusive, and ``value``).

    Checked spans match the pattern of their kind from left to right and pass its
    check. Generators then propose looser candidates; those away from checked spans
    whose boosted score reaches the calibrated threshold are added. Null and empty
    texts have no spans; repeated rows are treated alike.
    """
    trees, threshold = learn_candidates(docs, key, text)
    whole = F.coalesce(F.col(text), F.lit(""))

    def chosen(span: Column, checked: Column) -> Column:
        free = ~F.exists(checked, lambda c: _overlap(c, span))
        score = _with(F.array(*_features(whole, span)), lambda x: sum((_expression(t, x) for t in trees), F.lit(0.0)))
        return F.when(free, score >= threshold).otherwise(False)

    def named(span: Column) -> Column:
        kind = F.when(span["kind"] == "address", "email").when(F.length(_digits(span["value"])) > 13, "card").otherwise("phone")
        return record(kind=kind, start=span["start"], end=span["end"], value=span["value"])

    none = F.array().cast(SPANS)
    added = (lambda checked: F.transform(F.filter(_candidates(whole), lambda s: chosen(s, checked)), named)) if trees else (lambda _: none)
    return docs.withColumn(result, _with(checked_spans(whole), lambda checked: record(
        checked=checked, added=added(checked))))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: record(start=s["start"], end=s["end"], kind=s["kind"])))

    def add(done: Column, s: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["end"] + 1, s["start"] - done["end"]), F.lit("["), s["kind"], F.lit("]"))
        return record(end=F.greatest(done["end"], s["end"]), out=F.when(s["start"] >= done["end"], piece).otherwise(done["out"]))

    masked = F.aggregate(ordered, record(end=F.lit(0), out=F.lit("")), add,
                         lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
