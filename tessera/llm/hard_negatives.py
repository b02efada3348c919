"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors become integers, so all scores are exact.  Tiles of anchors meet tiles
of candidates and are multiplied by Strassen's scheme, seven products of
quarter tiles instead of eight.  Each tile keeps a short heap of positives for
every anchor, then one of negatives for every positive's score window; the
heaps of all tiles merge into the final ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

POSITIVES, NEGATIVES = 5, 3
# A negative's score in per cent of the positive's.
WINDOW = (50, 95)
SCALE = 256
# Most components in a tile of anchors or of candidates, and the rows of it multiplied at once.
TILE_CELLS = 1 << 19
ANCHOR_ROWS, FIRST_ROWS, MOST_ROWS = 1024, 64, 2048
# Side of a matrix up to which plain multiplication is faster.
PLAIN_SIDE = 32
# Longer vectors could have scores beyond 64 bits.
MOST_LENGTH = 2**31.5


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven products of their quarters."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= PLAIN_SIDE:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        even = multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))
        return even[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    both = multiply(a11 + a22, b11 + b22)
    low_left, top_right = multiply(a21 + a22, b11), multiply(a11, b12 - b22)
    low_right, top_left = multiply(a22, b21 - b11), multiply(a11 + a12, b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = both + low_right - top_left + multiply(a12 - a22, b21 + b22)
    out[:m, n:] = top_right + top_left
    out[m:, :n] = low_left + low_right
    out[m:, n:] = both - low_left + top_right + multiply(a21 - a11, b11 + b12)
    return out


class Heaps:
    """For each of ``count`` searches its ``size`` largest scores, ties to the earlier candidate."""

    def __init__(self, count: int, size: int):
        self.size = size
        self.search = self.score = self.candidate = np.zeros(0, np.int64)
        # A later candidate must beat this score; nothing does where it is the largest integer.
        self.bar = np.full(count, np.iinfo(np.int64).min)

    def add(self, search: np.ndarray, score: np.ndarray, candidate: np.ndarray) -> None:
        """Merge candidates that come after all earlier ones."""
        search, score, candidate = (
            np.concatenate(x) for x in ((self.search, search), (self.score, score), (self.candidate, candidate))
        )
        order = np.lexsort((candidate, -score, search))
        search, score, candidate = search[order], score[order], candidate[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        kept, full = place < self.size, place == self.size - 1
        self.search, self.score, self.candidate = search[kept], score[kept], candidate[kept]
        self.bar[search[full]] = score[full]


def percent(score: np.ndarray, share: int) -> np.ndarray:
    """``share`` per cent of integer scores, rounded down, without overflow."""
    return score // 100 * share + score % 100 * share // 100


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int64).reshape(len(packed), -1)


def _products(anchors: pd.DataFrame, stock: pd.DataFrame):
    """Scores of all anchors with growing runs of the stock: ``first row, scores``.

    The first runs are short: they set the bars that most later scores miss.
    """
    a, b = _matrix(anchors["vector"]), _matrix(stock["vector"])
    start, rows = 0, FIRST_ROWS
    while start < len(b):
        yield start, multiply(a, b[start : start + rows].T)
        start, rows = start + rows, min(2 * rows, MOST_ROWS)


def positives_in_tile(anchors: pd.DataFrame, stock: pd.DataFrame, size: int) -> pd.DataFrame:
    """Each anchor's ``size`` best other rows of ``stock``, all of one label."""
    heaps = Heaps(len(anchors), size)
    own, rows = anchors["row"].to_numpy()[:, None], stock["row"].to_numpy()
    for start, score in _products(anchors, stock):
        i, j = np.nonzero((score > heaps.bar[:, None]) & (own != rows[start : start + score.shape[1]]))
        heaps.add(i, score[i, j], start + j)
    found = {"row": anchors["row"].to_numpy()[heaps.search], "id": stock["id"].to_numpy()[heaps.candidate], "score": heaps.score}
    return pd.DataFrame(found)


def negatives_in_tile(anchors: pd.DataFrame, stock: pd.DataFrame, size: int, window: tuple[int, int]) -> pd.DataFrame:
    """For each positive of each anchor the ``size`` best rows of other labels within its window."""
    places = anchors["positives"].map(len).max()
    scores = np.full((len(anchors), places), -1, np.int64)  # a negative score has an empty window
    for i, found in enumerate(anchors["positives"]):
        scores[i, : len(found)] = [p["score"] for p in found]
    heaps = Heaps(scores.size, size)
    heaps.bar = np.where(scores < 0, np.iinfo(np.int64).max, -percent(-scores, window[0]) - 1).ravel()
    highest = percent(scores, window[1])
    (own, labels) = (pd.factorize(pd.concat([anchors["label"], stock["label"]]))[0][s] for s in (slice(len(anchors)), slice(len(anchors), None)))
    for start, score in _products(anchors, stock):
        differs = own[:, None] != labels[start : start + score.shape[1]]
        bars = heaps.bar.reshape(scores.shape)
        hits = [np.nonzero(differs & (score > bars[:, [p]]) & (score <= highest[:, [p]])) for p in range(places)]
        i, j = (np.concatenate(x) for x in zip(*hits, strict=True))
        place = np.repeat(np.arange(places), [len(h[0]) for h in hits])
        heaps.add(i * places + place, score[i, j], start + j)
    found = {
        "row": anchors["row"].to_numpy()[heaps.search // places], "place": heaps.search % places + 1,
        "id": stock["id"].to_numpy()[heaps.candidate], "score": heaps.score,
    }
    return pd.DataFrame(found)


def whole_vectors(table: DataFrame, id_column: str, label: str, vector: str, scale: int) -> DataFrame:
    """``row, id, label, vector, width``: components as ``floor(scale * x)``, packed as 64-bit integers.

    Leaves out rows with a null id or label, and vectors that are null or
    hold null or non-finite components or are longer than ``MOST_LENGTH``.
    """

    def pack(batches):
        for batch in batches:
            packed = []
            for v in batch.column(2).to_pylist():
                x = np.floor(scale * np.array(v, np.float64)) if v is not None and None not in v else np.array([np.nan])
                fits = np.isfinite(x).all() and np.abs(x).max(initial=0) < MOST_LENGTH and (x**2).sum() < MOST_LENGTH**2
                packed.append(x.astype(np.int64).tobytes() if fits else None)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["id", "label", "vector"])

    types = {c: table.schema[c].dataType.simpleString() for c in (id_column, label)}
    rows = table.select(F.col(id_column).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    packed = rows.mapInArrow(pack, f"id {types[id_column]}, label {types[label]}, vector binary").where(F.col("vector").isNotNull())
    return packed.select(F.monotonically_increasing_id().alias("row"), "*", (F.octet_length("vector") / 8).cast("int").alias("width"))


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """``function(anchors, stock)`` for every tile of anchors and tile of rows that agree in ``keys``.

    Tiles follow from the number of rows under each key, so a label with a
    third of all rows is dealt to as many tasks as its size asks for.
    """
    cells = F.count(F.lit(1)) * F.greatest(F.max("width"), F.lit(1))
    tiles = lambda df, name: df.groupBy(keys).agg(F.ceil(cells / TILE_CELLS).cast("int").alias(name))
    parts = tiles(anchors, "blocks").join(tiles(rows, "shards"), keys)
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = anchors.join(parts, keys).withColumn("block", dealt("blocks")).withColumn("shard", every("shards"))
    stock = rows.join(parts, keys).withColumn("shard", dealt("shards")).withColumn("block", every("blocks"))
    names = [*keys, "block", "shard"]

    def tile(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        if one.empty or two.empty:
            return pd.DataFrame({field.split()[0]: [] for field in schema.split(", ")})
        two = two.sort_values("id", ignore_index=True)
        return pd.concat([function(one[s : s + ANCHOR_ROWS], two) for s in range(0, len(one), ANCHOR_ROWS)])

    # Both sides stem from the same rows; new names for one let Spark tell them apart.
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
    return asked.groupBy(names).cogroup(stock.groupBy(names)).applyInPandas(tile, schema)


def _best(found: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """The ``size`` largest scores under each key over all tiles, numbered from 1."""
    order = Window.partitionBy(keys).orderBy(F.col("score").desc(), "id")
    return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= size)


def hard_negatives(
    table: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: int = SCALE,
) -> DataFrame:
    """Negatives for the best positives of every row whose id ``is_anchor`` accepts.

    A score is the inner product of two vectors of ``floor(scale * x)``.  An
    anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels follow whose
    score is within ``window`` per cent of the positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.  Ties go
    to the smaller id; fewer candidates give fewer rows.  Repeated rows count
    as rows of their own.  See :func:`whole_vectors` for rows that take no
    part; vectors of different widths never meet.
    """
    rows = stored(whole_vectors(table, id_column, label, vector, scale), "negatives-rows")
    kind = rows.schema["id"].dataType.simpleString()
    anchors = rows.where(is_anchor(F.col("id")))
    near = _meet(
        anchors, rows, ["label", "width"], lambda a, b: positives_in_tile(a, b, positives), f"row bigint, id {kind}, score bigint"
    )
    near = stored(_best(near, ["row"], positives, "place"), "negatives-positives")
    listed = near.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("positives"))
    below = _meet(
        anchors.join(listed, "row"), rows, ["width"], lambda a, b: negatives_in_tile(a, b, negatives, window),
        f"row bigint, place int, id {kind}, score bigint",
    )
    below = _best(below, ["row", "place"], negatives, "rank")
    pairs = near.select("row", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = below.join(pairs, ["row", "place"]).join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
    return named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
