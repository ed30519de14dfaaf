"""Token ids of distinct words, kept by a worker while it reads documents.

Text repeats its words, so a tokenizer that never joins characters across a
space needs to see each distinct word only once.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

#: A run of spaces with the word behind it: the unit that SentencePiece never
#: merges across, once every text starts with one space.
MARKED_WORD = re.compile(" +[^ ]*")
SPACE_MARKER = "▁"
#: Characters of text that a task handles at once.
BLOCK_CHARACTERS = 1_000_000
#: Rows of an Arrow batch that are held as Python objects at once.
SLICE = 500


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder`` (default: the folder
    that the environment variable TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def text_blocks(batches: Iterator, characters: int = BLOCK_CHARACTERS) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts (null: empty) of Arrow batches with these two columns, in
    blocks of about so many ``characters``; a longer text is a block by itself."""
    keys, texts, held = [], [], 0
    for part in (batch.slice(i, SLICE) for batch in batches for i in range(0, batch.num_rows, SLICE)):
        for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            keys.append(key)
            texts.append(text or "")
            held += len(texts[-1])
            if held >= characters:
                yield keys, texts
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts


def return_free_memory() -> None:
    """Give memory that is no longer used back to the system.

    A Python worker lives on from step to step, and its allocators keep what earlier
    steps have freed, which counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


class WordTable(dict):
    """What a tokenizer gives for each word, computed for many words at once.

    A subclass gives ``load``, which opens the tokenizer, and ``values_of``, which
    computes. The table keeps ``limit`` words between blocks, the first seen and so
    mostly the frequent ones.
    """

    def __init__(self, model: bytes, known: dict | None = None, limit: int = 500_000):
        super().__init__(known or {})
        self.model, self.limit, self.tokenizer = model, limit, None

    @classmethod
    def shared(cls, spark: SparkSession, model: bytes, known: dict | None = None,
               limit: int = 500_000) -> Callable[[], WordTable]:
        """A function that gives a task the table of its worker. The broadcast
        copy lives as long as the worker, so later tasks find earlier words."""
        held = spark.sparkContext.broadcast({"model": model, "known": known})

        def table() -> WordTable:
            own = held.value
            if "table" not in own:
                own["table"] = cls(own["model"], own["known"], limit)
            return own["table"]

        return table

    def add(self, texts: list[list[str]]) -> None:
        """Make sure that every word of ``texts`` can be looked up."""
        while len(self) > self.limit:
            self.popitem()
        missing = [w for w in set().union(*texts) if w not in self]
        if missing:
            if self.tokenizer is None:
                self.tokenizer = self.load()
            self.update(zip(missing, self.values_of(missing)))


class MarkedWordTable(WordTable):
    """A table over the marked words of a SentencePiece model."""

    def load(self):
        """The processor; an error if some piece holds a space marker behind
        another character, as words then aren't independent."""
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError("this model has pieces that cross a space")
        return processor

    @staticmethod
    def split(text: str) -> list[str]:
        """The marked words of a text; joined they give a space and the text.
        A literal marker character counts as a space, as in the tokenizer."""
        return MARKED_WORD.findall(" " + text.replace(SPACE_MARKER, " ")) if text else []

    def ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each marked word. The tokenizer adds a space of its own,
        so the first one is left off; a lone space is a piece by itself."""
        alone = [self.tokenizer.piece_to_id(SPACE_MARKER)]
        return [ids or alone for ids in self.tokenizer.encode([w[1:] for w in words], num_threads=1)]
