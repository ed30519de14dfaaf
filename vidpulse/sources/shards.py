"""CSV shards in, tables out: reading shards by column name, resumable
appends and an idempotent latest-wins upsert."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """A header CSV with quoted multi-line text; all columns as text unless a
    schema is given. A UTF-8 byte-order mark on the first header is removed."""
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    df = df.toDF(*[c.lstrip("﻿") for c in df.columns])
    return df.select(*columns) if columns else df


def conform_columns(df: DataFrame, aliases: dict[str, Sequence[str]]) -> DataFrame:
    """Rename columns to canonical names by a case-insensitive alias list."""
    lower = {c.lower().strip(): c for c in df.columns}
    renames = {}
    for canonical, names in aliases.items():
        for name in (canonical, *names):
            if name.lower() in lower:
                renames[lower[name.lower()]] = canonical
                break
    return df.withColumnsRenamed(renames)


def read_shards(spark: SparkSession, paths: Iterable[str], schema: T.StructType,
                aliases: dict[str, Sequence[str]] | None = None,
                source_col: str = "source_file") -> DataFrame:
    """Concatenate CSV shards by column name, not position.

    Shards are grouped by their header line; each group is one scan with its
    own column names, conformed to ``schema`` (aliases resolved, absent
    columns null, values cast), then the groups are unioned by name. Every
    row is tagged with its file name.
    """
    from vidpulse.sources import fs
    by_header: dict[str, list[str]] = {}
    for p in paths:
        # only the first line of each shard is read on the driver
        header = (fs.read_text(spark, p) or "").lstrip("\ufeff")
        by_header.setdefault(header, []).append(p)
    frames = []
    for files in by_header.values():
        df = read_table_csv(spark, files)
        if aliases:
            df = conform_columns(df, aliases)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        frames.append(df.select(*cols, F.element_at(
            F.split(F.col("_metadata.file_path"), "/"), -1).alias(source_col)))
    if not frames:
        raise ValueError("no shards to read")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_header_rows(df: DataFrame, key: str) -> DataFrame:
    """Remove header lines embedded in data (the key column holds its own name)."""
    return df.filter(~F.col(key).eqNullSafe(F.lit(key)))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                columns: Sequence[str] | None = None) -> None:
    """Write in a chosen column order as Parquet, CSV (with header) or JSON.
    By default an existing output is an error rather than replaced; pass
    ``mode='append'`` to add to it."""
    out = df.select(*columns) if columns else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)


def sink_exists(spark: SparkSession, path: str) -> bool:
    from vidpulse.sources import fs
    return any(n.endswith(".parquet") for n in fs.list_names(spark, path))


def append_missing(spark: SparkSession, rows: DataFrame, sink: str, key: str) -> int:
    """Append to the Parquet table at ``sink`` only the rows whose ``key`` it
    lacks; existing rows are never rewritten.

    The sink's keys are read first and the new rows are a ``left_anti`` join
    against them, so a re-run appends nothing. Rows are staged in a folder
    beside the sink before the append, so a stopped run leaves at most whole
    files that the next run's anti-join then skips. Returns rows appended.
    """
    if sink_exists(spark, sink):
        done = spark.read.parquet(sink).select(key).distinct()
        pending = rows.join(done, key, "left_anti")
    else:
        pending = rows
    from vidpulse.sources import fs
    staging = f"{sink.rstrip('/')}_staging-{uuid.uuid4().hex[:12]}"
    pending.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    count = staged.count()
    if count or not sink_exists(spark, sink):
        staged.write.mode("append").parquet(sink)
    fs.delete_own(spark, staging)  # made above in this run
    return count


def upsert_latest(spark: SparkSession, batch: DataFrame, table: str, key: str, version: str) -> DataFrame:
    """Merge ``batch`` into the Parquet table at ``table``: per key the row
    with the greatest ``version`` wins; an equal version changes nothing.

    Applying rows in any order, in several batches, or again gives the same
    table. Each merge writes a new version folder and then a new marker file
    naming it; readers take the latest marker, so a stopped run never leaves a
    half-written table and no earlier file is replaced.
    """
    from vidpulse.sources import fs
    current = fs.latest_marker(spark, table, "_current.")
    merged = batch
    if current:
        merged = spark.read.parquet(f"{table}/{current}").unionByName(batch)
    cols = [c for c in merged.columns if c != key]
    latest = merged.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r")) \
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
    n = len([d for d in fs.list_names(spark, table) if d.startswith("_current.")])
    name = f"v{n:09d}-{uuid.uuid4().hex[:8]}"
    latest.write.mode("errorifexists").parquet(f"{table}/{name}")
    fs.write_new_text(spark, f"{table}/_current.{n:09d}", name)
    return spark.read.parquet(f"{table}/{name}")


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a table maintained by ``upsert_latest``."""
    from vidpulse.sources import fs
    return spark.read.parquet(f"{table}/{fs.latest_marker(spark, table, '_current.')}")
