"""Declared schemas of the input tables and a loader by table name.

Every input is read with its declared schema, so a shard that lost or
reordered a column fails loudly or reads nulls instead of silently shifting
values, and Parquet scans prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "videos": _schema(
        ("video_id", _S), ("video_url", _S), ("channel_id", _S), ("channel_title", _S),
        ("title", _S), ("description", _S), ("published_at", _S), ("view_count", _L),
        ("likes", _L), ("dislikes", _L), ("comment_count", _L), ("collected_at", _TS)),
    "comments": _schema(
        ("video_id", _S), ("comment_index", _I), ("cid", _S), ("author", _S), ("time", _S),
        ("votes", _S), ("text", _S), ("pos", _D), ("neu", _D), ("neg", _D), ("compound", _D),
        ("fetched_at", _TS), ("shard", _S)),
    "video_meta": _schema(
        ("video_id", _S), ("duration", _S), ("genre", _S), ("row_index", _L),
        ("source_file", _S), ("fetched_at", _TS)),
    "sentiment_lexicon": _schema(("token", _S), ("valence", _D), ("kind", _S)),
    "lang_samples": _schema(("sample_id", _L), ("lang", _S), ("text", _S)),
    "predictions": _schema(
        ("video_id", _S), ("model", _S), ("split", _S), ("actual_log", _D),
        ("predicted_log", _D), ("scored_at", _TS)),
    "class_predictions": _schema(
        ("video_id", _S), ("split", _S), ("actual_class", _I), ("predicted_class", _I),
        ("probs", T.ArrayType(_D))),
    "score_requests": _schema(("request_id", _L), ("url", _S), ("requested_at", _TS)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, n) for n in names]
