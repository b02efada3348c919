"""Equi-joins that stay balanced when a few keys carry a large share of rows.

A shuffle join sends every row of a key to one task.  When one page or phone
number holds a third of all edges that task does a third of the work.  The
join here first finds the hot keys of the large side: the most frequent ones
that hold enough rows to matter, at most ``max_hot``.  The matching rows of
the small side (one per key) so have a proven size bound and are broadcast;
the hot part of the large side is then joined in place, with no shuffle, and
only the cold part goes through an ordinary shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of hot keys whose small-side rows are broadcast.
DEFAULT_MAX_HOT = 10_000
# A key below this many rows is never worth splitting off: a task handles it
# comfortably whatever share of the data it is.
DEFAULT_MIN_HOT_ROWS = 100_000


@dataclass
class SplitSide:
    """The large side of a join, split once into hot-key and cold-key rows."""

    key: str
    hot_keys: DataFrame  # one column named ``key``, at most ``max_hot`` rows
    hot: DataFrame
    cold: DataFrame
    has_hot: bool = True
    kept: bool = False  # in memory, for a join in every step of an iterative job

    def persist(self) -> "SplitSide":
        """Keep both parts in memory; the cold part hash-partitioned and sorted by key.

        Loop-invariant sides of iterative joins are shuffled and sorted once
        here, so each later sort-merge join only moves and sorts the other
        (one row per key) side.
        """
        self.hot = self.hot.persist()
        # With a stated number Spark keeps the partitions as they are, so no later join deals them out again.
        partitions = int(self.cold.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.cold = self.cold.repartition(partitions, self.key).sortWithinPartitions(self.key).persist()
        self.kept = True
        return self

    def unpersist(self) -> None:
        self.hot.unpersist()
        self.cold.unpersist()

    def rows(self) -> DataFrame:
        return self.hot.unionByName(self.cold) if self.has_hot else self.cold

    def attach(self, small: DataFrame) -> "SplitSide":
        """Both parts joined with ``small``, which has one row per key.

        A kept side is met by a merge join: a broadcast would send all of
        ``small`` through the driver in every step.
        """
        hot_small = small.join(F.broadcast(self.hot_keys), self.key, "left_semi")
        hot = self.hot.join(F.broadcast(hot_small), self.key)
        cold = self.cold.join(small.hint("merge") if self.kept else small, self.key)
        return SplitSide(self.key, self.hot_keys, hot, cold, self.has_hot)


def hot_keys(
    df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT, min_rows: int = DEFAULT_MIN_HOT_ROWS
) -> DataFrame:
    """The ``max_hot`` keys with the most rows, of those with at least ``min_rows``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_rows)
    return counts.orderBy(F.desc("__n")).limit(max_hot).select(key)


def split_by_hot_keys(
    df: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT, min_rows: int = DEFAULT_MIN_HOT_ROWS
) -> SplitSide:
    """Split ``df`` on ``key`` into rows of hot keys and the rest.

    One small job finds the hot keys, of which at most ``max_hot`` reach the
    driver; without any, joins are left to Spark's own plan.
    """
    found = hot_keys(df, key, max_hot, min_rows).collect()
    keys = df.sparkSession.createDataFrame(found, df.select(key).schema)
    if not found:
        return SplitSide(key, keys, df.limit(0), df, has_hot=False)
    hot = df.join(F.broadcast(keys), key, "left_semi")
    cold = df.join(F.broadcast(keys), key, "left_anti")
    return SplitSide(key, keys, hot, cold)


def join_split(side: SplitSide, small: DataFrame) -> DataFrame:
    """``side ⋈ small`` on the side's key; ``small`` has one row per key.

    Rows of hot keys meet a broadcast of the (at most ``max_hot``) matching
    rows of ``small``; the rest use a shuffle join chosen by Spark.
    """
    return side.attach(small).rows()


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    max_hot: int = DEFAULT_MAX_HOT,
    min_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame:
    """``big ⋈ small`` on ``key`` (inner), with hot keys joined by broadcast.

    ``big`` is read once to find its hot keys and again to join, so pass it
    checkpointed when it is costly to compute.
    """
    return join_split(split_by_hot_keys(big, key, max_hot, min_rows), small)
