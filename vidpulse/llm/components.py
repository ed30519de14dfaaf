"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.storage import written


def _stars(links: DataFrame) -> DataFrame:
    """One step: tie each node's larger neighbours to its smallest neighbour, then
    its smaller neighbours and itself to the smallest of them. Both tables of a join
    grow with the links, so none is broadcast."""
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    links = both.join(least.hint("merge"), "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    tied = links.join(least.hint("merge"), "a").where("b > m").select("b", "m")
    return tied.union(least.select("a", "m")).toDF("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, directly or not)
    for every node of ``links`` (``a``, ``b``, a > b) that isn't a root itself.

    Alternates between large and small stars until nothing changes; a component
    of any shape ends after about as many steps as the logarithm of its size. Each
    step is written to the shared folder; no links are collected.
    """
    state = None
    while True:
        links = written(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.toDF("node", "root")
        links, state = _stars(links), now
