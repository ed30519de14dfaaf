"""Each operator applied to the tables of one folder.

Functions take ``(spark, tables)``, read ``<tables>/<name>.parquet`` whole and
return one row per document, piece or neighbour with a compact digest of what
the operator gives. Tokenizer files come from the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.fingerprint_links import near_duplicates
from vidpulse.llm.packing import pack_sequences
from vidpulse.llm.personal_data import PATTERNS, find_personal_data, record
from vidpulse.llm.piece_encoding import encode_and_decode
from vidpulse.llm.quality_rules import judge_quality
from vidpulse.llm.repeated_passages import remove_known_passages
from vidpulse.llm.repeated_spans import remove_repeats
from vidpulse.llm.sharding import deal_into_shards
from vidpulse.llm.source_divergence import audit_sources
from vidpulse.llm.token_counts import count_tokens
from vidpulse.llm.toxicity import score_toxicity
from vidpulse.llm.vector_search import nearest_vectors
from vidpulse.llm.words import tokenizer_file

PIECE_MODEL, WORD_MODEL = "piece_bpe_32k.model", "word_bpe_49k.json"
#: Longest document, in tokens, that fits a training sequence.
TOKEN_LIMIT = 4096
#: The id that ends each document in packed sequences.
END_ID = 2


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Token count, checksum of the ids and checksum of the decoded text of
    every document."""
    found = encode_and_decode(_table(spark, tables, "documents"), tokenizer_file(PIECE_MODEL))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a
    training sequence."""
    docs = _table(spark, tables, "documents")
    counts = count_tokens(docs, tokenizer_file(PIECE_MODEL))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = pack_sequences(_table(spark, tables, "documents"), tokenizer_file(WORD_MODEL), END_ID, TOKEN_LIMIT,
                            known_words=900_000)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and place of every document in 16 shards of near-equal size."""
    dealt = deal_into_shards(_table(spark, tables, "documents"), 16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    judged = judge_quality(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "labels"))
    return judged.select("doc_id", "quality_counts.*", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    found = near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors by cosine of every fiftieth embedding."""
    vectors = _table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def remove_repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without strings of 100 bytes that came earlier."""
    found = remove_repeats(_table(spark, tables, "documents").select("doc_id", "text"), 100)
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans",
                        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def find_personal_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(_table(spark, tables, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    everything = F.array_sort(F.transform(F.concat("personal.checked", "personal.added"), lambda s: record(
        start=s["start"], order=F.array_position(F.array(*map(F.lit, PATTERNS)), s["kind"]), end=s["end"], kind=s["kind"])))
    kinds = F.transform("personal.checked", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("personal.checked")), 256).alias("base_sha256"),
                        listed(everything).alias("spans"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document. A fifth of the documents, by the checksum of
    their id, is held out: their labels are never learned."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def compare_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Which sources of a language differ most in their words, and by which words."""
    return audit_sources(_table(spark, tables, "documents"))


def remove_known_words(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without passages of 13 words that an earlier one has."""
    found = remove_known_passages(_table(spark, tables, "documents"), 13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
