"""Mix documents from several sources to target shares by balanced sampling.

Each source gets a target number of words.  A document is taken a whole
number of times, and once more with the fractional probability that is left.
The cube method settles those probabilities: it moves them along the null
space of two constraints, the words and the documents taken, until each is 0
or 1.  Blocks of a source fly in parallel and keep at most two documents
open; these fly again together until two remain, which are rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import map_slices, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 20_000
SEED = 7
_NEAR = 1e-9


def text_sizes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``id, source, size``: the number of words, parted by ASCII white space, of each text."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = [len(t.encode("utf-8").split()) if t else 0 for t in batch.column(2).to_pylist()]
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], ["id", "source", "size"])

    id_kind, source_kind = (docs.schema[c].dataType.simpleString() for c in (id_column, source))
    rows = docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    return map_slices(rows, count, f"id {id_kind}, source {source_kind}, size bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target``: each source's share of all words.

    Sources in order (null last) weigh ``weights``, repeating.  Targets share
    the total by weight; none exceeds ``most_copies`` times its source's size,
    and what is above goes to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so ordering them all in one task is cheap.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = (F.col("source_size") * most_copies).cast("double")
    # Sources reach their limits in the order of limit to weight.  With all
    # before one at their limits, it is full when its share is above its own.
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    shared = weighed.withColumn("limit", limit).withColumn("level", level)
    shared = shared.withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("weight"))
    return shared.select("source", "source_size", target.alias("target"))


def fly(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move the chances to 0 or 1, all but two at most, keeping both totals.

    ``sum(chance)`` and ``sum(chance * size)`` stay as they are, and each
    chance keeps its expected value.
    """
    # Chances that rounding errors leave beside 0 or 1 are settled already.
    chance = np.where((chance <= _NEAR) | (chance >= 1 - _NEAR), np.round(chance), chance)
    draws = random.random(len(chance) + 3)
    held: list[tuple[int, float, float]] = []  # row, chance, size
    turn = 0
    for row in np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR)).tolist():
        held.append((row, float(chance[row]), float(size[row])))
        while len(held) == 3:
            (_, _, a), (_, _, b), (_, _, c) = held
            step = (c - b, a - c, b - a) if not a == b == c else (1.0, -1.0, 0.0)
            up = min((1 - p if d > 0 else p) / abs(d) for (_, p, _), d in zip(held, step, strict=True) if d)
            down = min((p if d > 0 else 1 - p) / abs(d) for (_, p, _), d in zip(held, step, strict=True) if d)
            move = up if draws[turn % len(draws)] * (up + down) < down else -down
            turn += 1
            moved = [(r, p + move * d, s) for (r, p, s), d in zip(held, step, strict=True)]
            held = [x for x in moved if _NEAR < x[1] < 1 - _NEAR]
            for r, p, _ in moved:
                chance[r] = p if _NEAR < p < 1 - _NEAR else round(p)
    return chance


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Round the last open chances so that the words taken come nearest their total.

    One settled document may change sides to make up for what rounding leaves.
    """
    chance = chance.copy()
    open_rows = np.flatnonzero((chance > _NEAR) & (chance < 1 - _NEAR))
    if len(open_rows):
        wanted = float((chance[open_rows] * size[open_rows]).sum())
        choices = [np.array([k >> i & 1 for i in range(len(open_rows))]) for k in range(2 ** len(open_rows))]
        chance[open_rows] = min(choices, key=lambda x: abs(float((x * size[open_rows]).sum()) - wanted))
        over = float((chance[open_rows] * size[open_rows]).sum()) - wanted
        left = np.abs(over + np.where(chance > 0.5, -size, size))
        if left.min() < abs(over):
            chance[left.argmin()] = 1 - chance[left.argmin()]
    return chance


def _fly_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "id"], ascending=[False, True], kind="stable")
    size = (rows["size"] * rows["rows"]).to_numpy(dtype=float)
    random = np.random.default_rng([SEED, len(rows), int(size.sum())])
    return rows.assign(chance=fly(rows["chance"].to_numpy(), size, random))


def _land_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = _fly_block(rows)
    return rows.assign(chance=land(rows["chance"].to_numpy(), (rows["size"] * rows["rows"]).to_numpy(dtype=float)))


def mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``<id_column>, <source>, size,
    source_size, target, copies, taken``, with ``taken = copies * size``.
    Rows that agree in id, source and size are taken equally often.  Documents
    without words are never taken.  Other columns are not read, and a repeated
    run gives the same result.
    """
    sizes = stored(text_sizes(docs, id_column, text, source), "mix-sizes")
    units = sizes.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = stored(source_targets(sizes, weights, most_copies), "mix-targets").withColumn("ratio", ratio)
    joined = units.join(targets.select(F.col("source").alias("named"), "ratio"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    whole = F.least(F.floor("ratio"), F.lit(most_copies))
    state = joined.select("id", "source", "size", "rows", whole.cast("int").alias("copies"), (F.col("ratio") - whole).alias("chance"))
    state = state.withColumn("chance", F.when(F.col("size") > 0, F.col("chance")).otherwise(F.lit(0.0)))
    settled: list[DataFrame] = []
    while True:
        blocks = state.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
        most = blocks.agg(F.max("blocks")).first()[0] or 0
        last = most <= 1
        dealt = state.join(blocks.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id", "size"), F.col("blocks"))).drop("blocks")

        flown = dealt.groupBy("source", "block").applyInPandas(_land_block if last else _fly_block, dealt.schema)
        flown = stored(flown.drop("block"), "mix-flight")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(flown if last else flown.where(~is_open))
        if last:
            break
        state = flown.where(is_open)
    decided = settled[0]
    for part in settled[1:]:
        decided = decided.unionByName(part)
    decided = decided.select("id", "source", "size", (F.col("copies") + F.col("chance").cast("int")).alias("copies"))
    result = sizes.alias("s").join(
        decided.alias("d"),
        F.col("s.id").eqNullSafe(F.col("d.id")) & F.col("s.source").eqNullSafe(F.col("d.source")) & (F.col("s.size") == F.col("d.size")),
    ).select("s.*", "copies")
    result = result.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
    return result.select(
        F.col("id").alias(id_column), F.col("source").alias(source), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words of each text, parted by ASCII white space; null has none."""
    return texts.map(lambda t: len(t.encode("utf-8").split()) if t else 0).astype("int64")


def take(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """``docs`` with each row as often as :func:`mix` takes it, none of those it leaves."""
    mixed = mix(docs, id_column, text, source, **options).where(F.col("copies") > 0)
    taken = mixed.select(F.col(id_column).alias("__id"), F.col(source).alias("__source"), F.col("size").alias("__size"), F.col("copies").alias("__copies"))
    same = F.col(id_column).eqNullSafe(F.col("__id")) & F.col(source).eqNullSafe(F.col("__source")) & (F.col("__words") == F.col("__size"))
    found = docs.withColumn("__words", word_count(text)).join(taken.distinct(), same)
    return found.select(*docs.columns, F.explode(F.sequence(F.lit(1), "__copies")).alias("__turn")).drop("__turn")
