"""How the words of each source differ from those of other sources in its language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.storage import written

#: What separates terms, once A-Z are lower-cased: ASCII characters other than letters.
BETWEEN_TERMS = r"[\x00-\x60\x7B-\x7F]+"
#: Shares of a vocabulary are whole billionths, so that sums don't depend on their order.
UNIT = 1_000_000_000
#: Bytes of text that a task counts at once.
BLOCK_BYTES = 4_000_000
#: Cells (terms by sources) of the table that a task holds at once.
CELLS = 2_000_000


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BLOCK_BYTES`` of text; a longer text is a slice by itself."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(upto, (upto[at - 1] if at else 0) + BLOCK_BYTES)) + 1
        yield batch.slice(at, end - at)
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of documents, language, source and term: ``count`` occurrences in
    ``docs`` documents. The empty term stands for the documents themselves."""
    for batch in batches:
        for block in _blocks(batch):
            terms = pc.split_pattern_regex(pc.ascii_lower(block.column("text")), BETWEEN_TERMS)
            coded = terms.flatten().dictionary_encode()
            empty = pc.index(coded.dictionary, "").as_py()
            per_doc = pa.table({"doc": pc.list_parent_indices(terms), "code": coded.indices})
            per_doc = per_doc.filter(pc.not_equal(per_doc["code"], empty)) if empty >= 0 else per_doc
            per_doc = per_doc.group_by(["doc", "code"]).aggregate([([], "count_all")])
            group = {c: block.column(c).take(per_doc["doc"].combine_chunks()) for c in ("lang", "source")}
            found = pa.table(group | {"code": per_doc["code"], "count": per_doc["count_all"]})
            found = found.group_by(["lang", "source", "code"]).aggregate([("count", "sum"), ([], "count_all")])
            yield from pa.table({
                "lang": found["lang"], "source": found["source"], "term": coded.dictionary.take(found["code"].combine_chunks()),
                "count": found["count_sum"], "docs": found["count_all"]}).combine_chunks().to_batches()
            groups = block.select(["lang", "source"])
            groups = pa.table(groups).group_by(["lang", "source"]).aggregate([([], "count_all")])
            none = pa.array([0] * len(groups), pa.int64())
            yield from pa.table({"lang": groups["lang"], "source": groups["source"], "term": pa.array([""] * len(groups)),
                                 "count": none, "docs": groups["count_all"]}).combine_chunks().to_batches()


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` (documents with the term).

    A term is a run of letters, where every character beyond ASCII counts as a letter
    and only A-Z are lower-cased. Nulls count as empty strings. The empty term has one
    row per language and source, with all its documents.
    """
    parts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    partial = parts.mapInArrow(_count_terms, "lang string, source string, term string, count bigint, docs bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Billionths of the vocabulary, with two occurrences of each term added."""
    wide = (count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + 2 * terms).cast("decimal(20,0)")) + 1


def distance(p, q):
    """The triangular discrimination of two shares, rounded down."""
    return (p - q) * (p - q) // (p + q)


def _pair_sums(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """For each pair of sources, the summed distance over the terms of one shard."""
    groups = groups.sort_by("source")
    sources, absent = groups["source"].combine_chunks(), groups["absent"].to_numpy()
    coded = terms["term"].combine_chunks().dictionary_encode()
    row, place = coded.indices.to_numpy(), pc.index_in(terms["source"], sources).to_numpy()
    share, n = terms["share"].to_numpy(), len(sources)
    order = np.argsort(row, kind="stable")
    total, step = np.zeros((n, n), np.int64), max(1, CELLS // n)
    for first in range(0, len(coded.dictionary), step):
        part = order[np.searchsorted(row[order], first):np.searchsorted(row[order], first + step)]
        table = np.repeat(absent[:, None], min(step, len(coded.dictionary) - first), axis=1)
        table[place[part], row[part] - first] = share[part]
        for i in range(n - 1):
            total[i, i + 1:] += distance(table[i], table[i + 1:]).sum(axis=1)
    total += total.T
    a, b = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": sources.take(pa.array(a)),
                     "item": sources.take(pa.array(b)), "value": total[a, b]})


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang",
                  source: str = "source", shard_rows: int = 500_000) -> DataFrame:
    """Compare the vocabulary of each source with that of its language.

    A language keeps the terms that at least ``least_docs`` of its documents have.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: each other source of the language, by summed distance of the shares
      of all kept terms, the most different first;
    * part ``term``: the ``top`` terms that are more frequent in the source than in its
      language, by distance.

    Equal values are in the order of the items' UTF-8 bytes. Every language and source
    that occurs has its pairs, also without any term. Repeated rows count each time.

    Tasks count whole blocks of documents with Arrow, so a frequent term is one row per
    block in the shuffle. Pairs are summed per shard of about ``shard_rows`` counted terms,
    whatever the number of sources.
    """
    counts = written(term_counts(docs, text, lang, source), "term-counts")
    terms = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all"))
    terms = written(terms.where(F.col("docs") >= least_docs).select("lang", "term", "all"), "kept-terms")
    kept = counts.join(terms, ["lang", "term"])
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("rows"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0).withColumn(
        "shards", F.ceil(F.sum("rows").over(Window.partitionBy("lang")) / shard_rows + F.lit(1e-9)).cast("int"))
    groups = written(groups, "term-groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("usual"),
        F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"))
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    everywhere = groups.select("lang", "source", absent.alias("absent"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
    pairs = shares.select("lang", "shard", "source", "term", "share").groupBy("lang", "shard").cogroup(
        everywhere.groupBy("lang", "shard")).applyInArrow(_pair_sums, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    value = F.expr("(share - usual) * (share - usual) div (share + usual)")
    typical = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), value.alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.withColumn("rank", place).select(*columns("pair")).union(
        typical.withColumn("rank", place).where(F.col("rank") <= top).select(*columns("term")))
