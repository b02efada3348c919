"""Nearest vectors by inner product through one vantage-point tree per shard.

One more coordinate gives all vectors the same length, which turns the largest
inner product into the smallest Euclidean distance.  A tree parts its shard by
the distance to a vantage point.  A query enters the far side of a split only
if the triangle inequality leaves room there for a nearer vector; ``slack``
scales that room: 1 is an exact search, less skips more.  Each shard holds
vectors of like length, so that a few long ones don't blur the distances
between all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import stored

NEAREST = 20
SLACK = 0.5
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192
LEAF_ROWS = 512
_ROUNDING = 1e-9
MOST = float(np.finfo(np.float64).max)


class _Tree:
    """A vantage-point tree over ``vectors``; ``length`` is the common length they are lifted to."""

    def __init__(self, vectors: np.ndarray, length: float):
        self.vectors = vectors
        self.lift = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))
        self.length = length
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        # The row farthest from the first one sees the others at varied distances.
        seen = self._between(rows, rows[0])
        vantage = rows[seen.argmax()]
        distance = self._between(rows, vantage)
        border = float(np.median(distance))
        inner = distance <= border
        if inner.all():
            return rows
        return vantage, border, self._build(rows[inner]), self._build(rows[~inner])

    def _between(self, rows: np.ndarray, one: int) -> np.ndarray:
        product = self.vectors[rows] @ self.vectors[one] + self.lift[rows] * self.lift[one]
        return np.sqrt(np.maximum(0, 2 * (self.length**2 - product)))

    def search(self, queries: np.ndarray, nearest: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and row that hold each query's ``nearest`` largest products, ties included."""
        squared = (queries**2).sum(axis=1) + self.length**2
        best = np.full((len(queries), nearest), -np.inf)  # the products found, unordered
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def room(q: np.ndarray) -> np.ndarray:
            return slack * np.sqrt(np.maximum(0, squared[q] - 2 * best[q].min(axis=1)))

        def visit(node, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), LEAF_ROWS):
                    rows = node[start : start + LEAF_ROWS]
                    product = queries[q] @ self.vectors[rows].T
                    together = np.concatenate([best[q], product], axis=1)
                    best[q] = np.partition(together, -nearest, axis=1)[:, -nearest:]
                    i, j = np.nonzero(product >= best[q].min(axis=1)[:, None] - _ROUNDING)
                    found.append((q[i], rows[j]))
                return
            vantage, border, inner, outer = node
            distance = np.sqrt(np.maximum(0, squared[q] - 2 * (queries[q] @ self.vectors[vantage])))
            inside = distance <= border
            visit(inner, q[inside])
            visit(outer, q[~inside])
            near = np.abs(distance - border) <= room(q)
            visit(outer, q[inside & near])
            visit(inner, q[~inside & near])

        visit(self.root, np.arange(len(queries)))
        i, j = (np.concatenate(x) for x in zip(*found, strict=True))
        kept = (queries[i] * self.vectors[j]).sum(axis=1) >= best[i].min(axis=1) - _ROUNDING
        return i[kept], j[kept]


def nearest_in_shard(queries: pd.DataFrame, rows: pd.DataFrame, nearest: int, slack: float) -> pd.DataFrame:
    """Each query's nearest rows of one shard; both frames have ``row``, ``id``, packed ``vector`` and ``length``."""
    q, x = (np.frombuffer(b"".join(f["vector"]), np.float64).reshape(len(f), -1) for f in (queries, rows))
    # Lengths change no query's order within the shard.  One more row than asked for, as a query may find itself.
    long = rows["length"].max()
    i, j = _Tree(x / long, 1.0).search(q / queries["length"].to_numpy()[:, None], nearest + 1, slack)
    with np.errstate(over="ignore", invalid="ignore"):
        score = np.concatenate([(q[i[s : s + 65536]] * x[j[s : s + 65536]]).sum(axis=1) for s in range(0, len(i), 65536)])
    asked, found = queries["row"].to_numpy()[i], rows["row"].to_numpy()[j]
    out = pd.DataFrame({"row": asked, "query_id": queries["id"].to_numpy()[i], "id": rows["id"].to_numpy()[j], "score": score})
    out = out[asked != found].sort_values(["row", "score", "id"], ascending=[True, False, True])
    return out.groupby("row").head(nearest)


def clean_vectors(table: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``row, id, vector, length, width`` of the usable rows, vectors packed as doubles.

    Leaves out null ids and vectors that are null, zero or hold null or
    non-finite components.
    """

    def pack(batches):
        for batch in batches:
            packed, lengths = [], []
            for v in batch.column(1).to_pylist():
                x = np.array(v, np.float64) if v and None not in v else np.zeros(1)
                most = np.abs(x).max()
                usable = np.isfinite(most) and most > 0
                packed.append(x.tobytes() if usable else None)
                # Scaled first, as squares of very large or small components leave the range of doubles.
                lengths.append(min(float(most * np.sqrt(((x / most) ** 2).sum())), MOST) if usable else None)
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary()), pa.array(lengths, pa.float64())], ["id", "vector", "length"])

    kind = table.schema[id_column].dataType.simpleString()
    rows = table.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull())
    packed = rows.mapInArrow(pack, f"id {kind}, vector binary, length double").where(F.col("vector").isNotNull())
    return packed.select(F.monotonically_increasing_id().alias("row"), "*", (F.octet_length("vector") / 8).cast("int").alias("width"))


def nearest_vectors(
    table: DataFrame,
    is_query,
    id_column: str = "vec_id",
    vector: str = "embedding",
    nearest: int = NEAREST,
    slack: float = SLACK,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``nearest`` rows by inner product of every row that ``is_query`` (of ``id``) selects.

    Returns ``query_id, rank, <id_column>, score``, rank 1 the largest
    product, ties to the smaller id; a query is never its own neighbour and
    fewer candidates give fewer rows.  Rows with a null id, or with a vector
    that is null, zero or not finite throughout, take no part.  Repeated rows
    count as rows of their own; vectors of different widths never meet.
    """
    rows = stored(clean_vectors(table, id_column, vector).withColumn("band", F.floor(2 * F.log2("length")).cast("int")), "vectors")
    blocks = max(1, -(-rows.where(is_query(F.col("id"))).count() // block_queries))
    part = lambda n: F.pmod(F.xxhash64("row"), n).cast("int")
    # Each band of lengths has shards of its own, numbered through; there are few bands.
    bands = rows.groupBy("width", "band").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    before = Window.partitionBy("width").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = stored(bands.withColumn("first", F.coalesce(F.sum("shards").over(before), F.lit(0)).cast("int")), "vector-bands")
    kept = ["row", "id", "vector", "length", "width"]
    stock = rows.join(bands, ["width", "band"]).withColumn("shard", F.col("first") + part(F.col("shards")))
    stock = stock.select(*kept, "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(False).alias("asks"))
    every = bands.groupBy("width").agg(F.sum("shards").cast("int").alias("all"))
    asked = rows.where(is_query(F.col("id"))).join(every, "width").select(
        *kept, F.explode(F.sequence(F.lit(0), F.col("all") - 1)).alias("shard"), part(F.lit(blocks)).alias("block"), F.lit(True).alias("asks")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        queries, stock = group[group["asks"]], group[~group["asks"]]
        if queries.empty or stock.empty:
            return pd.DataFrame({"row": group["row"][:0], "query_id": group["id"][:0], "id": group["id"][:0], "score": np.zeros(0)})
        return nearest_in_shard(queries, stock, nearest, slack)

    kind = rows.schema["id"].dataType.simpleString()
    found = asked.unionByName(stock).groupBy("shard", "block", "width").applyInPandas(search, f"row bigint, query_id {kind}, id {kind}, score double")
    order = Window.partitionBy("row").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
