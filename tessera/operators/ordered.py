"""Per-key ordered computations that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key into one task.
When a single device, file or page holds a large share of the rows that task
becomes the job.  These helpers split each key into buckets of its ordering
column (time or byte offset), run the window inside ``(key, bucket)`` and then
stitch the buckets together through one summary row per bucket.  Only the
summaries, whose number per key is bounded by the span of the ordering column
divided by the bucket width, are windowed over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.records import wall_micros
from tessera.session import cut_lineage

_B = "__bucket"


def time_bucket(ts: str, seconds: int = 3600) -> Column:
    """Bucket number of a timestamp column, ``seconds`` wide (independent of time zone)."""
    since = (F.col(ts) - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).cast("bigint")
    return F.floor(since / F.lit(seconds)).cast("bigint")


def offset_bucket(offset: str, width: int = 1 << 20) -> Column:
    """Bucket number of a byte offset, ``width`` bytes wide."""
    return F.floor(F.col(offset) / F.lit(width)).cast("bigint")


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<c>`` for ``order + carry``: the preceding row of the same key.

    Rows are ordered by ``order`` (which must not hold NULLs and should be
    unique within a key for a deterministic answer).  The first row of a key
    gets NULLs.
    """
    cols = order + [c for c in carry if c not in order]
    b = df.withColumn(_B, bucket)
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    inside = b.withColumn("__prev", F.lag(row).over(Window.partitionBy(*keys, _B).orderBy(*order)))
    last = b.groupBy(*keys, _B).agg(F.max(row).alias("__last"))
    stitched = last.select(
        *keys, _B, F.lag("__last").over(Window.partitionBy(*keys).orderBy(_B)).alias("__before")
    )
    joined = inside.join(stitched, keys + [_B], "left")
    prev = F.coalesce(F.col("__prev"), F.col("__before"))
    out = joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in cols])
    return out


def line_numbers(
    df: DataFrame, keys: list[str], order: list[str], bucket: Column, name: str = "line_number", takes: Column | None = None
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each key in ``order``.

    With ``takes`` each row takes so many numbers and gets the first of them.
    """
    b = df.withColumn(_B, bucket)
    rows = Window.partitionBy(*keys, _B).orderBy(*order)
    if takes is None:
        first, n = F.row_number().over(rows), F.count(F.lit(1))
    else:
        first, n = F.sum(takes).over(rows.rowsBetween(Window.unboundedPreceding, 0)) - takes + 1, F.sum(takes)
    inside = b.withColumn("__rn", first)
    per_bucket = b.groupBy(*keys, _B).agg(n.alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__prior"))
    joined = inside.join(prior, keys + [_B], "left")
    return joined.select(*df.columns, (F.col("__rn") + F.col("__prior")).cast("bigint").alias(name))


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """All rows in ``order``, with ``name``: 1, 2, 3, ... over the whole table.

    The rows are range-partitioned and sorted once; each partition then starts
    after the rows of those before it, so no task sees the whole table.
    """
    # The generated id holds the partition in its upper bits and the row's place in the lower 33.
    placed = cut_lineage(df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    # One row for each partition.
    joined = placed.withColumn("__part", part).join(F.broadcast(starts), "__part")
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.select(*df.columns, (F.col("__start") + place + 1).alias(name))


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Split each key's rows into sessions separated by gaps above ``gap_seconds``.

    Returns ``key, session_start, session_end, lines``.  Sessions are first
    built inside each ``(key, time bucket)`` with Spark's session windows, a
    shuffle on both columns that spreads a busy key over many tasks.  The
    partial sessions of a key are then stitched in time order: a partial
    session starts a new session unless it begins at most ``gap_seconds``
    after the previous one ended.  A key has at most one partial session per
    bucket plus one per real session, and sessions are at least
    ``gap_seconds`` apart, so that second step sees a number of rows bounded
    by the key's time span, never by its row count.  A row exactly
    ``gap_seconds`` after the last one belongs to the same session.
    """
    gap_micros = gap_seconds * 1_000_000
    local = df.groupBy(
        key, time_bucket(ts, bucket_seconds).alias(_B), F.session_window(F.col(ts), f"{gap_micros} microseconds")
    ).agg(F.min(ts).alias("__start"), F.max(ts).alias("__end"), F.count(F.lit(1)).alias("__lines"))
    in_order = Window.partitionBy(key).orderBy("__start")
    prev_end = F.lag("__end").over(in_order)
    opens = F.when(
        prev_end.isNull() | (wall_micros(F.col("__start")) - wall_micros(prev_end) > F.lit(gap_micros)), 1
    ).otherwise(0)
    numbered = local.withColumn("__open", opens).withColumn(
        "__sid", F.sum("__open").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    g = numbered.groupBy(key, "__sid").agg(
        F.min("__start").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.sum("__lines").cast("bigint").alias("lines"),
    )
    return g.select(key, "session_start", "session_end", "lines")
