"""Token counts per document from a shared table of frequent word lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.words import MarkedWordTable, text_blocks

#: Distinct words a task counts before it drops the rarer half of them.
COUNTED_WORDS = 300_000


class LengthTable(MarkedWordTable):
    """Number of tokens of each marked word."""

    def values_of(self, words: list[str]) -> list[int]:
        return [len(ids) for ids in self.ids(words)]


def frequent_words(docs: DataFrame, size: int, text: str = "text") -> list[str]:
    """About the ``size`` most frequent marked words of all documents. Each task
    counts its own words in bounded memory and sends its ``size`` most frequent,
    so what moves doesn't grow with the text that a task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts.update(MarkedWordTable.split(value or ""))
                if len(counts) > COUNTED_WORDS:
                    counts = Counter(dict(counts.most_common(COUNTED_WORDS // 2)))
        top = counts.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(run, "word string, n bigint")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return [row.word for row in top.collect()]


def count_tokens(docs: DataFrame, model: bytes, table_size: int = 10_000, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` (long) per document, as the SentencePiece model
    counts the whole text.

    Two tiers answer each marked word: a broadcast table with the lengths of the
    ``table_size`` most frequent words of the corpus, then the worker's own cache,
    which encodes a word at its first miss. Words never shuffle. The tables only
    save work: the counts don't depend on them. A null or empty text has 0
    tokens; repeated rows each give a row.
    """
    table = LengthTable(model)
    table.add([frequent_words(docs, table_size, text)])
    shared = LengthTable.shared(docs.sparkSession, model, dict(table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared()
        for keys, texts in text_blocks(batches):
            words = [table.split(t) for t in texts]
            table.add(words)
            counts = [sum([table[w] for w in own]) for own in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64())],
                [key, "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")
