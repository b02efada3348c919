"""Connected components of a link table, as the smallest member of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point the larger (else the smaller) neighbours of each node at its least one."""
    if larger:
        links = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = links.join(least, "u")
    moved = moved.where(F.col("v") > F.col("u")) if larger else moved
    pointed = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        pointed = pointed.unionByName(least.select("u", F.col("m").alias("v")))
    return pointed.where("u <> v").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) but the roots themselves.

    Alternates the large-star and small-star steps until the links no longer
    change; every node then points at the smallest node it can reach.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    state = None
    while True:
        links = stored(links, "components")
        digest = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        now = links.agg(F.count(F.lit(1)), digest).first()
        if now == state or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        links = _star(_star(links, larger=True), larger=False)
