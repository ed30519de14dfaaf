"""Turns a table of raw documents into packed training sequences.

The stages run in the order of ``STAGES``. Each takes ``(spark, docs, tables)``, where
``tables`` is the folder with the labelled documents, works on all documents that
the one before it kept, and returns them with the same columns; the last one
returns pieces of sequences. Null texts, empty tables and repeated rows are
treated as the operator of the stage documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.fingerprint_links import near_duplicates
from vidpulse.llm.packing import pack_sequences
from vidpulse.llm.personal_data import find_personal_data, mask_spans
from vidpulse.llm.quality_rules import judge_quality
from vidpulse.llm.queries import END_ID, TOKEN_LIMIT, WORD_MODEL
from vidpulse.llm.repeated_spans import readable, remove_repeats
from vidpulse.llm.storage import written
from vidpulse.llm.words import tokenizer_file


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all columns but the text as one struct, so that names
    of results never meet names of further columns."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*rest).alias("given"))


def _restored(docs: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The ``columns`` set aside, with another text and its length if one is given."""
    if text is not None:
        docs = docs.withColumn("text", text)
    own = {c: F.col("text") if c == "text" else F.col(f"given.`{c}`") for c in columns}
    if text is not None and "n_chars" in columns:
        own["n_chars"] = F.length("text").cast("bigint")
    return docs.select(*(value.alias(c) for c, value in own.items()))


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the base check and the learned rules."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return _restored(judge_quality(_set_aside(docs), labels).where("kept"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicates, one row: the first with the smallest id, or
    one without an id if no row of the group has one."""
    rows = written(_set_aside(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    found = near_duplicates(rows.select(place.alias("place"), "text"), shingle=3, distance=2, key="place")
    chosen = found.where("place.row = component_id.row").select("place.row")
    return _restored(rows.join(chosen.hint("merge"), "row", "left_semi"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that came earlier."""
    return _restored(remove_repeats(_set_aside(docs), 100), docs.columns, readable("repeats.kept"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    spans = F.concat("personal.checked", "personal.added")
    return _restored(find_personal_data(_set_aside(docs)), docs.columns, mask_spans(F.col("text"), spans))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return pack_sequences(docs, tokenizer_file(WORD_MODEL), END_ID, TOKEN_LIMIT, text_characters=1_000_000)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated spans", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``<tables>/documents.parquet``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
