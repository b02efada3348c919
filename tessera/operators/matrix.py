"""Sparse square matrices stored in blocks of rows and columns.

Rows and columns share one set of ids, numbered in ascending order and cut into
blocks of ``side`` ids.  A stored block lists its cells in order, each by its
place inside the block, and a vector is cut in the same way.  A product thus
joins blocks, not cells, and finds each cell's vector entry by its place.  No
record holds a whole row: a block has ``side`` cells of it at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import dense_index
from tessera.operators.joins import skew_join
from tessera.session import cut_lineage

SIDE = 512


@dataclass
class BlockMatrix:
    """``ids`` (id, block, place) and ``blocks`` (row_block, col_block, cells of row, col, weight)."""

    ids: DataFrame
    blocks: DataFrame

    @classmethod
    def of_cells(cls, cells: DataFrame, ids: DataFrame, side: int = SIDE) -> BlockMatrix:
        """Block the cells ``i, j, weight``, whose rows and columns are all in ``ids`` (column ``id``).

        Blocks of small matrices are smaller, so that rows are cut there too.
        """
        numbered = cut_lineage(dense_index(ids))
        side = max(1, min(side, numbered.count() // 2))
        place = F.col("idx") - 1
        at = numbered.select("id", F.floor(place / side).cast("int").alias("block"), (place % side).cast("int").alias("place"))
        rows = skew_join(cells, at.withColumnsRenamed({"id": "i", "block": "row_block", "place": "row"}), "i")
        placed = skew_join(cut_lineage(rows), at.withColumnsRenamed({"id": "j", "block": "col_block", "place": "col"}), "j")
        listed = F.array_sort(F.collect_list(F.struct("row", "col", "weight")))
        return cls(at, placed.groupBy("row_block", "col_block").agg(listed.alias("cells")))

    def write(self, path: str) -> None:
        """Write the matrix below ``path``, which must not hold one yet."""
        self.ids.write.parquet(f"{path}/ids")
        self.blocks.write.parquet(f"{path}/blocks")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> BlockMatrix:
        return cls(spark.read.parquet(f"{path}/ids"), spark.read.parquet(f"{path}/blocks"))

    def cells(self) -> DataFrame:
        """The cells as ``i, j, weight``, by id."""
        inside = self.blocks.select("row_block", "col_block", F.inline("cells"))
        rows = self.ids.withColumnsRenamed({"id": "i", "block": "row_block", "place": "row"})
        columns = self.ids.withColumnsRenamed({"id": "j", "block": "col_block", "place": "col"})
        return inside.join(rows, ["row_block", "row"]).join(columns, ["col_block", "col"]).select("i", "j", "weight")

    def transpose(self) -> BlockMatrix:
        """Rows as columns; every block turns on its own, without a shuffle."""
        turned = F.transform("cells", lambda c: F.struct(c["col"].alias("row"), c["row"].alias("col"), c["weight"].alias("weight")))
        swapped = F.col("col_block").alias("row_block"), F.col("row_block").alias("col_block")
        return BlockMatrix(self.ids, self.blocks.select(*swapped, F.array_sort(turned).alias("cells")))

    def times(self, vector: DataFrame) -> DataFrame:
        """The product with ``vector`` (id, value) as ``id, value``; rows without cells give 0.

        Every column with a cell needs a vector entry, else the job fails;
        entries of other ids are ignored.
        """
        entries = self.ids.join(vector.select("id", "value"), "id", "left")
        cut = entries.groupBy(F.col("block").alias("col_block")).agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("entries"))
        missing = F.raise_error(F.concat(F.lit("no vector entry for a column of block "), F.col("col_block").cast("string")))

        def product(cell):
            value = F.get("entries", cell["col"])["value"]
            return F.struct(cell["row"].alias("place"), (cell["weight"] * F.when(value.isNull(), missing.cast("double")).otherwise(value)).alias("part"))

        parts = self.blocks.join(cut, "col_block").select(F.col("row_block").alias("block"), F.inline(F.transform("cells", product)))
        sums = parts.groupBy("block", "place").agg(F.sum("part").alias("value"))
        return self.ids.join(sums, ["block", "place"], "left").select("id", F.coalesce("value", F.lit(0.0)).alias("value"))
