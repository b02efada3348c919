"""Keyed and global aggregations.

All of them are single ``groupBy``/``agg`` plans, so Spark aggregates partially
inside each map task before the shuffle; a key that holds a large share of the
rows therefore costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.text import field_count


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """Integer sum of ``value`` per ``key``, as BIGINT."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(total))


def count_by_key(df: DataFrame, key: str | list[str], name: str = "count") -> DataFrame:
    """Number of rows per key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def max_by_key(df: DataFrame, key: str | list[str], value: str, maximum: str = "maximum") -> DataFrame:
    """Largest ``value`` per key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.max(value).alias(maximum))


def min_by_key(df: DataFrame, key: str | list[str], value: str, minimum: str = "minimum") -> DataFrame:
    """Smallest ``value`` per key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.min(value).alias(minimum))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact distinct rows (partial distinct in each task, then a final one)."""
    return df.distinct()


def concat_by_key(
    df: DataFrame, key: str, value: str, terminator: str = "|", postings: str = "postings"
) -> DataFrame:
    """All values of a key, sorted by their bytes, each followed by ``terminator``.

    Duplicates are kept and the last value is terminated too.  One key's
    postings form one row, so a key's values must fit in a single record;
    ``reverse_pairs`` is the unbounded, row-per-posting form.
    """
    values = F.array_sort(F.collect_list(F.col(value)))
    joined = F.concat(F.array_join(values, terminator), F.lit(terminator))
    return df.groupBy(key).agg(joined.alias(postings))


def count_skipped(df: DataFrame, parts: Column, min_fields: int, name: str = "skipped") -> DataFrame:
    """One-row count of the rows whose ``parts`` hold fewer than ``min_fields`` fields.

    A NULL line counts as having no fields, so kept plus skipped is the input.
    """
    return df.agg(F.count_if(field_count(parts) < min_fields).cast("bigint").alias(name))


def out_degree(edges: DataFrame, src: str = "src", name: str = "degree") -> DataFrame:
    """Edge records leaving each source, repeated edges and self-loops counted."""
    return edges.groupBy(src).agg(F.count(F.lit(1)).alias(name))


def normalize_sum(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """Divide ``value`` by its global sum; NULL shares when the sum is zero.

    The total is a one-row aggregate joined by broadcast, so every task reads
    one row instead of funnelling all rows through a single task.
    """
    name = name or value
    total = df.agg(F.sum(value).alias("__total"))
    joined = df.crossJoin(F.broadcast(total))
    share = F.when(F.col("__total") != 0, F.col(value) / F.col("__total"))
    return joined.withColumn(name, share).drop("__total")


def sort_by_key(df: DataFrame, key: str | list[str], total: bool = True) -> DataFrame:
    """Order rows by the key's bytes (strings compare by their UTF-8 bytes).

    ``total=False`` only sorts within each partition, as separate reducers do.
    """
    keys = [key] if isinstance(key, str) else key
    cols = [F.col(k).cast("string") for k in keys]
    return df.orderBy(*cols) if total else df.sortWithinPartitions(*cols)


def top_n(df: DataFrame, order: list[Column], n: int, position: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a take-ordered: each task keeps its own top
    ``n`` and only those reach the final merge, so no task sees all rows.
    """
    best = df.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
