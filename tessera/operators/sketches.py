"""Bounded-memory summaries: distinct counts, quantiles, heavy hitters and
near-duplicate detection."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# log2 of the HLL sketch's bucket count; 2^16 buckets give a relative
# standard error of about 0.4%.  Small groups stay in the sketch's compact
# list form, so a group costs memory in proportion to its own size.
HLL_LG_K = 16


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as DOUBLE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_quantiles(col: str, probabilities: list[float], accuracy: int = 2000) -> Column:
    """Approximate quantiles with rank error about ``1/accuracy`` of the group."""
    return F.percentile_approx(col, probabilities, accuracy)


def heavy_hitters(
    words: DataFrame, support: float = 0.001, lower: float = 0.0005, capacity: int = 100_000
) -> DataFrame:
    """Tokens occurring in at least ``support`` of all tokens, with estimated counts.

    Each task folds its tokens into a frequency sketch of about ``capacity``
    counters, whatever the vocabulary, and the sketches are merged.  An
    estimate is off by at most ``3.5 / capacity`` of all tokens.  Words whose
    estimate reaches the midpoint of ``lower`` and ``support`` are reported,
    which keeps every word at ``support`` and none below ``lower`` while that
    error is below half their gap.  Returns ``word, count_estimate``.
    """
    cut = (support + lower) / 2.0
    # No more words than this can reach the cut, but for the sketch's error.
    most = min(capacity, ceil(2 / cut))
    top = F.expr(f"approx_top_k(word, {most}, {capacity})")
    found = words.agg(F.count("word").alias("total"), top.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(cut) * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("count_estimate")
    )


# --------------------------------------------------------------------------
# Near-duplicate lines: MinHash signatures and banded locality-sensitive hashing
# --------------------------------------------------------------------------


def shingles(tok: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive tokens, joined by spaces (which no token holds)."""
    n = F.size(tok)
    starts = F.sequence(F.lit(1), n - size + 1)
    runs = F.transform(starts, lambda i: F.array_join(F.slice(tok, i, size), " "))
    return F.when(n >= size, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def minhash(sh: Column, hashes: int) -> Column:
    """MinHash signature: for each seed, the least 64-bit hash over the shingles."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda seed: F.array_min(F.transform(sh, lambda s: F.xxhash64(s, seed))),
    )


def near_duplicates(
    lines: DataFrame,
    col: str = "value",
    threshold: float = 0.8,
    bands: int = 12,
    rows_per_band: int = 5,
    min_tokens: int = 5,
    tokens_col: Column | None = None,
) -> DataFrame:
    """Pairs of distinct values whose 3-shingle sets have Jaccard >= ``threshold``.

    Values with the same shingle set share a group id first, so exact and
    spacing-only variants enter the candidate search once per set; their
    members are paired by equi-joins on that id, never gathered in one record.
    Each distinct shingle set gets a MinHash signature of
    ``bands * rows_per_band`` values; two sets become candidates when they
    agree on all rows of some band (probability ``1 - (1 - J^r)^b``, about
    0.99 at J = 0.8 with the defaults), and every candidate is verified with
    its exact Jaccard, so no reported pair is wrong.  Returns ``a, b, jaccard``
    with ``a < b``.
    """
    from tessera.functions.text import tokens as split_tokens

    tok = tokens_col if tokens_col is not None else split_tokens(F.col(col))
    values = lines.select(col).distinct().select(col, tok.alias("__tok"))
    values = values.where(F.size("__tok") >= min_tokens)
    values = values.select(col, F.array_sort(shingles(F.col("__tok"))).alias("sh"))
    # Lines with the same shingle set share a group id (two independent
    # 64-bit hashes of the set).  Members stay one row each, so no group is
    # ever gathered into a single record.
    values = values.withColumn("gid", F.struct(F.xxhash64("sh").alias("h1"), F.hash("sh").alias("h2")))
    values = cut_lineage(values)
    members = values.select("gid", col)
    groups = values.select("gid", "sh").dropDuplicates(["gid"])

    sig = groups.select("gid", minhash(F.col("sh"), bands * rows_per_band).alias("sig"))
    banded = sig.select(
        "gid",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band)),
            )
        ).alias("band", "bucket"),
    )
    left = banded.select("band", "bucket", F.col("gid").alias("g1"))
    right = banded.select("band", "bucket", F.col("gid").alias("g2"))
    candidates = left.join(right, ["band", "bucket"]).where(F.col("g1") < F.col("g2")).select("g1", "g2").distinct()
    g1 = groups.select(F.col("gid").alias("g1"), F.col("sh").alias("sh1"))
    g2 = groups.select(F.col("gid").alias("g2"), F.col("sh").alias("sh2"))
    scored = candidates.join(g1, "g1").join(g2, "g2").select(
        "g1",
        "g2",
        (F.size(F.array_intersect("sh1", "sh2")) / F.size(F.array_union("sh1", "sh2"))).alias("jaccard"),
    )
    similar = scored.where(F.col("jaccard") >= threshold)
    across = (
        similar.join(members.select(F.col("gid").alias("g1"), F.col(col).alias("x")), "g1")
        .join(members.select(F.col("gid").alias("g2"), F.col(col).alias("y")), "g2")
        .select("x", "y", "jaccard")
    )
    # Members of one group share their shingle set: Jaccard 1.
    within = (
        members.select("gid", F.col(col).alias("x"))
        .join(members.select("gid", F.col(col).alias("y")), "gid")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("jaccard"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.col("jaccard").cast("double")
    )
