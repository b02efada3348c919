"""Exact duplicate texts through an extendible-hash index on shared files.

Every distinct text is one index entry under a 64-bit key.  The directory
addresses buckets by the leading bits of the key; a bucket over its capacity
is split by one more bit, so the directory doubles only where it must.  Each
bucket is written by the task that owns its key range.  Entries whose keys
collide form a chain and are told apart by their texts' digests, after their
bytes were compared when the entries were made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower
from tessera.session import scratch_path

BUCKET_ENTRIES = 1_000_000
FIRST_DEPTH = 6
KEY_BITS = 64


def _bucket(depth: int) -> Column:
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned("key", KEY_BITS - depth)


def build_index(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES, first_depth: int = FIRST_DEPTH) -> DataFrame:
    """Write ``entries`` (with a ``key``) as an extendible-hash index and read it.

    Buckets of one depth are written together; those with more than
    ``bucket_entries`` entries are split again at the next depth, unless one
    key fills them.  Returns the entries with the ``depth`` and ``bucket``
    that hold them.
    """
    spark = entries.sparkSession
    path, depth, leaves = scratch_path(spark, "hash-index"), first_depth, []
    rows = entries
    while True:
        level = f"{path}/depth={depth}"
        placed = rows.withColumn("depth", F.lit(depth)).withColumn("bucket", _bucket(depth))
        placed.repartition("bucket").write.parquet(level)
        written = spark.read.schema(placed.schema).parquet(level)
        sizes = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("a"), F.max("key").alias("b"))
        overfull = sizes.where((F.col("n") > bucket_entries) & (F.col("a") != F.col("b"))).select("bucket")
        if depth == KEY_BITS - 1 or overfull.isEmpty():
            leaves.append(written)
            break
        leaves.append(written.join(overfull, "bucket", "left_anti"))
        rows = written.join(overfull, "bucket", "left_semi").select(entries.columns)
        depth += 1
    index = leaves[0]
    for leaf in leaves[1:]:
        index = index.unionByName(leaf)
    return index


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal when they match after lower-casing A to Z only; null
    counts as empty.  The row with the largest id stays, a null id only when
    the group has no other; rows that repeat the kept id all count as kept.
    Returns one row per input row: ``<id_column>, keep_id, group_size, kept,
    text_sha256``.  Other columns are not read.
    """
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(id_column).alias("id"), normal.alias("normal"))
    # Copies meet by their bytes and are counted before anything is shuffled.
    distinct = rows.groupBy("normal").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    digest = F.sha2("normal", 256).alias("text_sha256")
    entries = distinct.select(F.xxhash64("normal").alias("key"), digest, "keep_id", "group_size")
    index = build_index(entries, bucket_entries).select("key", "text_sha256", "keep_id", "group_size")
    found = rows.select("id", F.xxhash64("normal").alias("key"), digest).join(index, ["key", "text_sha256"])
    return found.select(
        F.col("id").alias(id_column), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
