"""Find groups that share many elements without comparing all groups.

A pair that must share ``least`` of a group's elements shares at least one of
any ``size - least + 1`` of them.  So only that many need to be looked up in
other groups, and the rarest are taken: an element that nearly every group
holds is left out wherever the rules allow it, instead of pairing all groups.
Whoever looks up more of them can ask a pair to share as many more, so groups
that meet by chance drop out early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import cut_lineage

# Theta sketches are exact up to 2^20 elements. Beyond that the number that two
# groups share, if it is a hundredth of their union, has a standard error of 1%.
THETA_LG_K = 20
# Elements drawn from a larger group to find its partners.
DRAWN = 4096
# Elements that equally many groups hold are told apart by so many hash values.
TIE_BREAKS = 64


def overlap_candidates(members: DataFrame, group: str, element: str, extra: float = 0.0) -> DataFrame:
    """Ordered pairs ``a, b`` of different groups that may share as many elements as ``a`` asks.

    ``members`` holds each group's distinct elements, beside the group's
    ``size`` and ``least``, the number of them (one or more) that a pair must
    share.  No pair that shares so many is missing; others may be among the
    result.  ``extra``, from 0 to below 1, is the part of ``least`` to look up
    beyond what is needed: the more, the fewer other pairs.
    """
    more = F.floor(F.col("least") * extra)
    held = members.groupBy(element).agg(F.count(F.lit(1)).alias("__held"))
    rarity = F.struct("__held", F.pmod(F.xxhash64(element), F.lit(TIE_BREAKS)).alias("__tie"))
    ranked = members.join(held, element).withColumn("__rarity", rarity)
    # A group's elements are counted by rarity first, so no task sorts a large group.
    steps = ranked.groupBy(group, "__rarity").agg(
        F.count(F.lit(1)).alias("__n"), F.first(F.col("size") - F.col("least") + more).alias("__enough")
    )
    rarer = Window.partitionBy(group).orderBy("__rarity").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("__before", F.coalesce(F.sum("__n").over(rarer), F.lit(0)))
    looked_up = steps.where(F.col("__before") <= F.col("__enough")).select(group, "__rarity")
    rare = ranked.join(looked_up, [group, "__rarity"], "left_semi").select(
        F.col(group).alias("a"), element, F.col("least").alias("__asked"), more.alias("__more")
    )
    others = members.select(F.col(group).alias("b"), element, F.col("size").alias("__other"))
    met = rare.join(others, element).where((F.col("a") != F.col("b")) & (F.col("__other") >= F.col("__asked")))
    if not extra:
        return met.select("a", "b").distinct()
    shared = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("__shared"), F.first("__more").alias("__more"))
    return shared.where(F.col("__shared") > F.col("__more")).select("a", "b")


def _draw(members: DataFrame, group: str, element: str, share: float) -> DataFrame:
    """The input of :func:`overlap_candidates`: small groups whole, of larger ones about ``DRAWN`` elements.

    One hash decides for all groups, so what a group draws is also drawn by
    every smaller group that holds it.  Two large groups that share enough
    have ``share * DRAWN`` drawn elements in common on average; half of that
    is asked for.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("__all"))
    chance = F.pmod(F.xxhash64(element, F.lit("draw")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = members.join(sizes, group).where(chance < F.lit(float(DRAWN)) / F.col("__all"))
    counts = drawn.groupBy(group).agg(F.count(F.lit(1)).alias("size"), F.first("__all").alias("__all"))
    exact = F.ceil(F.col("__all") * share)
    least = F.when(F.col("__all") <= DRAWN, exact).otherwise(F.lit(int(share * DRAWN / 2)))
    asked = counts.select(group, "size", F.greatest(least, F.lit(1)).cast("bigint").alias("least"))
    return drawn.select(group, element).join(asked, group)


def similar_groups(members: DataFrame, group: str, element: str, share: float) -> DataFrame:
    """Pairs of groups that share ``share`` of their union, with estimated numbers.

    ``members`` holds distinct elements of each group.  Returns ``a, b,
    shared, total``, ``a`` before ``b``.  Pairs above ``share`` are reported
    and those below half of it are not; between these, some are.
    """
    pairs = overlap_candidates(_draw(members, group, element, share), group, element)
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketches = cut_lineage(members.groupBy(group).agg(F.theta_sketch_agg(element, THETA_LG_K).alias("sketch")))
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col(group).alias(end), F.col("sketch").alias(f"__{end}")), end)
    estimates = pairs.select(
        "a",
        "b",
        F.theta_sketch_estimate(F.theta_intersection("__a", "__b")).cast("double").alias("shared"),
        F.theta_sketch_estimate(F.theta_union("__a", "__b", THETA_LG_K)).cast("double").alias("total"),
    )
    return estimates.where(F.col("shared") >= F.col("total") * (0.75 * share))
