"""SentencePiece encoding and decoding through a table of distinct words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vidpulse.llm.words import MarkedWordTable, text_blocks


class PieceTable(MarkedWordTable):
    """Packed ids and decoded text of each marked word."""

    def values_of(self, words: list[str]) -> list[tuple[bytes, str]]:
        ids = self.ids(words)
        parts = self.tokenizer.decode(ids, num_threads=1)
        return [(np.array(i, np.int32).tobytes(), " " + part) for i, part in zip(ids, parts)]


def encode_and_decode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (array of int) and ``decoded`` (string) per document.

    Pieces never cross a space, so each worker segments and decodes each distinct
    marked word once and joins the results back by position: the ids equal those
    of the whole text. No row moves between tasks. A null or empty text has no
    ids and decodes to an empty text; repeated rows each give a row.
    """
    shared = PieceTable.shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared()
        for keys, texts in text_blocks(batches):
            words = [table.split(t) for t in texts]
            table.add(words)
            found = [[table[w] for w in own] for own in words]
            packed = [b"".join([ids for ids, _ in own]) for own in found]
            decoded = ["".join([part for _, part in own])[1:] for own in found]
            offsets = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(keys), ids, pa.array(decoded, pa.string())],
                                             [key, "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded string")
