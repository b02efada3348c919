"""What surrounds a page in the link graph: ranks near a start page, triangles and dense cores.

Hub pages have very many neighbours.  None of these operators pairs them all
or gathers them in one record: link lists are cut in parts, and triangles are
sought from the end with fewer neighbours, of which even a hub has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.graph import DAMPING
from tessera.operators.joins import join_split, skew_join, split_by_hot_keys
from tessera.session import cut_lineage

# Links of a page in one record at most, about.
LIST_LINKS = 1000
# Steps of rank pushed on before the state is written.
STEPS_APART = 8


def personalised_rank(
    spark: SparkSession, edges: DataFrame, start: int, damping: float = DAMPING, error: float = 5e-9, max_steps: int = 2000
) -> DataFrame:
    """PageRank whose jumps, and the rank of pages without links, all return to ``start``: ``id, rank``.

    Rank spreads from the start page.  A page keeps what reached it and pushes
    the damped share on along its distinct links; amounts too small to matter
    wait until more arrive, so only pages near the start are ever touched.
    The amounts that return to the start would spread in the same proportions,
    so dividing by the total accounts for them.  No rank is off by more than
    ``error`` plus that share of itself; pages that nothing reached have no row.
    """
    links = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    outs = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    parted = skew_join(links, outs, "src").withColumn("part", F.pmod(F.xxhash64("dst"), F.ceil(F.col("out") / LIST_LINKS)))
    lists = parted.groupBy("src", "part").agg(F.first("out").alias("out"), F.collect_list("dst").alias("dsts"))
    # One record of each page also carries the page's own rank on.
    leads = F.row_number().over(Window.partitionBy("src").orderBy("part")) == 1
    lists = lists.select("src", "out", "dsts", leads.alias("leads")).repartition("src").persist()
    state = spark.range(1).select(F.lit(start).cast("bigint").alias("id"), F.lit(0.0).alias("rank"), F.lit(1.0).alias("waiting"))
    least = 0.0
    for _ in range(0, max_steps, STEPS_APART):
        for _ in range(STEPS_APART):
            moves = F.col("waiting") > least
            own = F.struct("id", (F.col("rank") + F.when(moves, F.col("waiting")).otherwise(0.0)).alias("rank"), F.when(moves, 0.0).otherwise(F.col("waiting")).alias("waiting"))
            share = damping * F.col("waiting") / F.col("out")
            sent = F.transform("dsts", lambda page: F.struct(page.alias("id"), F.lit(0.0).alias("rank"), share.alias("waiting")))
            kept = F.when(F.coalesce("leads", F.lit(True)), F.array(own)).otherwise(F.array().cast(f"array<{_STATE}>"))
            rows = F.concat(kept, F.when(moves & F.col("dsts").isNotNull(), sent).otherwise(F.array().cast(f"array<{_STATE}>")))
            spread = state.join(lists, state["id"] == lists["src"], "left").select(F.inline(rows))
            state = spread.groupBy("id").agg(F.sum("rank").alias("rank"), F.sum("waiting").alias("waiting"))
        state = cut_lineage(state)
        total = state.agg(F.sum("rank").alias("rank"), F.sum("waiting").alias("waiting"), F.count(F.lit(1)).alias("pages")).first()
        # All that waits can still add this much rank, at most.
        if total["waiting"] / (1 - damping) <= error * total["rank"]:
            break
        least = error * (1 - damping) * total["rank"] / total["pages"] / 2
    else:
        raise RuntimeError(f"rank {total['waiting']} still waits after {max_steps} steps")
    lists.unpersist()
    return state.where("rank > 0").select("id", (F.col("rank") / total["rank"]).alias("rank"))


_STATE = "struct<id:bigint,rank:double,waiting:double>"


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Each pair of different pages that a link joins in either direction, once: ``a, b`` with a < b."""
    ends = edges.where(F.col("src") != F.col("dst"))
    return ends.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def clustering(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per page: ``id, neighbours, triangles, clustering``.

    Every pair of neighbours points to its page with more of them.  A page
    then points to few others (at most the root of twice all pairs), also if
    it is a hub, and the pages that both ends of a pair point to close its triangles.
    """
    pairs = cut_lineage(neighbour_pairs(edges))
    counts = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")))
    ranked = counts.select("id", F.struct("neighbours", "id").alias("size"))
    sized = cut_lineage(skew_join(pairs, ranked.withColumnsRenamed({"id": "a", "size": "a_size"}), "a"))
    sized = skew_join(sized, ranked.withColumnsRenamed({"id": "b", "size": "b_size"}), "b")
    small, large = F.least("a_size", "b_size")["id"], F.greatest("a_size", "b_size")["id"]
    points = cut_lineage(sized.select(small.alias("id"), large.alias("to")).groupBy("id").agg(F.collect_list("to").alias("tos")))
    near = cut_lineage(points.select("id", F.col("tos").alias("id_tos"), F.explode("tos").alias("to")))
    both = skew_join(near, points.withColumnsRenamed({"id": "to"}), "to")
    closed = both.select("id", "to", F.array_intersect("id_tos", "tos").alias("third")).where(F.size("third") > 0)
    seen = lambda page, times: F.struct(page.alias("id"), times.cast("bigint").alias("triangles"))
    ends = F.array(seen(F.col("id"), F.size("third")), seen(F.col("to"), F.size("third")))
    triangles = closed.select(F.inline(F.concat(ends, F.transform("third", lambda page: seen(page, F.lit(1)))))).groupBy("id").agg(F.sum("triangles").alias("triangles"))
    joined = vertices.select("id").join(counts, "id", "left").join(triangles, "id", "left")
    filled = joined.select("id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "triangles")])
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return filled.withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible))


def core_numbers(edges: DataFrame, vertices: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``id, core``: the largest k for which the page survives when pages with fewer than k neighbours go, again and again.

    All k are peeled at once: every page starts with its number of neighbours
    and sinks to the largest k that k neighbours still hold, until no page
    sinks any more.  A round counts the neighbours by their number first, so a
    hub is counted by many tasks.
    """
    pairs = neighbour_pairs(edges)
    ways = [F.struct(F.col(one).alias("id"), F.col(other).alias("near")) for one, other in ("ab", "ba")]
    both = cut_lineage(pairs.select(F.inline(F.array(*ways))))
    by_near = split_by_hot_keys(both, "near").persist()
    state = cut_lineage(both.groupBy("id").agg(F.count(F.lit(1)).alias("core")))
    above = Window.partitionBy("id").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(max_rounds):
        held = join_split(by_near, state.withColumnRenamed("id", "near")).groupBy("id", "core").agg(F.count(F.lit(1)).alias("n"))
        lowered = held.select("id", F.least("core", F.sum("n").over(above)).alias("core")).groupBy("id").agg(F.max("core").alias("lowered"))
        step = cut_lineage(state.join(lowered.hint("merge"), "id").select("id", F.least("core", "lowered").alias("core"), (F.col("lowered") < F.col("core")).alias("sinks")))
        state = step.drop("sinks")
        if step.where("sinks").isEmpty():
            break
    else:
        raise RuntimeError(f"cores still sink after {max_rounds} rounds")
    by_near.unpersist()
    return vertices.select("id").join(state, "id", "left").select("id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))
