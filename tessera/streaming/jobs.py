"""Structured Streaming jobs over line tables that keep growing.

Each job reads a folder of parquet files as a stream and keeps its progress
and state in a checkpoint folder, so stopping and starting it again with the
same folders neither loses nor repeats rows.  Results go either to Spark's
file sink (exactly once through its metadata log) or, for running aggregates,
to a plain parquet folder to which every micro-batch appends the values it
changed.  Of each key the newest value counts, so a batch that is replayed after
a restart, and appends its values again, changes nothing.

``run_*`` functions start the query and return it; ``drain`` runs a query
until its source has nothing more, which is how a bounded table is streamed
through completely.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.records import from_wall_micros, log_fields, normalized_mac, wall_micros
from tessera.functions.text import field, field_count, parent_dir, tokens
from tessera.operators.records import parse_weather, weather_rejects
from tessera.sources.storage import read_stored


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A parquet folder, or a single parquet file, as a streaming DataFrame.

    Without ``schema`` the schema of the files present now is used.  New files
    added to a folder later are picked up by the running query.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    # The file source watches folders, or what a pattern matches; a pattern for
    # exactly this path lets it read a single file too.
    source = path if set("*?[{") & set(path) else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def publish(updates: DataFrame, batch_id: int, output: str) -> None:
    """Append the changed values of one micro-batch to ``output``."""
    updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)


def published(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The newest value of every key in ``output``; the last column of ``schema`` is the value."""
    log = read_stored(spark, output, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    *keys, value = schema.names
    return log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


# --------------------------------------------------------------------------
# Running word counts
# --------------------------------------------------------------------------

WORD_COUNT_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)


def run_word_count(lines: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Running token counts; each micro-batch publishes the counts it changed.

    The counts live in the streaming state store under ``checkpoint``.
    """
    counts = lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").count()
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(partial(publish, output=output))
        .start()
    )


def word_counts_published(spark: SparkSession, output: str) -> DataFrame:
    """Current counts from the published updates: ``word, count``."""
    return published(spark, output, WORD_COUNT_SCHEMA)


# --------------------------------------------------------------------------
# Yearly maximum temperature
# --------------------------------------------------------------------------

MAX_TEMPERATURE_SCHEMA = T.StructType(
    [T.StructField("year", T.StringType()), T.StructField("max_temperature", T.IntegerType())]
)


def run_max_temperature(
    lines: DataFrame, checkpoint: str, output: str, rejects: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Yearly maxima kept in state, plus a quarantine of malformed lines.

    Malformed lines never stop the stream; they are appended to ``rejects``
    by a second query (Spark's file sink, exactly once).
    """
    readings = parse_weather(lines, on_error="skip").where("valid")
    maxima = readings.groupBy("year").agg(F.max("reading").alias("max_temperature"))
    agg_q = (
        maxima.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/maxima")
        .foreachBatch(partial(publish, output=output))
        .start()
    )
    rej_q = (
        weather_rejects(lines).writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects")
        .option("path", rejects)
        .outputMode("append")
        .start()
    )
    return agg_q, rej_q


def max_temperatures_published(spark: SparkSession, output: str) -> DataFrame:
    return published(spark, output, MAX_TEMPERATURE_SCHEMA)


# --------------------------------------------------------------------------
# Log field extraction
# --------------------------------------------------------------------------

SKIPPED_SCHEMA = T.StructType([T.StructField("skipped", T.LongType())])


def run_log_extraction(lines: DataFrame, checkpoint: str, output: str, counter: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Month, time and MAC of each well-formed line, appended exactly once.

    A second query keeps the running count of skipped lines in its state and
    publishes it per micro-batch to ``counter``.
    """
    parts = log_fields(F.col("value"))
    kept = lines.where(field_count(parts) >= 7).select(
        field(parts, 1).alias("month"), field(parts, 2).alias("time"), field(parts, 7).alias("mac")
    )
    rows_q = (
        kept.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rows")
        .option("path", output)
        .outputMode("append")
        .start()
    )
    skipped = lines.where(field_count(parts) < 7).groupBy().agg(F.count(F.lit(1)).alias("skipped"))
    count_q = (
        skipped.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/skipped")
        .foreachBatch(partial(publish, output=counter))
        .start()
    )
    return rows_q, count_q


def skipped_published(spark: SparkSession, counter: str) -> DataFrame:
    """The latest running skipped count (0 before any batch)."""
    latest = published(spark, counter, SKIPPED_SCHEMA)
    return latest.select(F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"))


# --------------------------------------------------------------------------
# Windowed access-point line counts
# --------------------------------------------------------------------------


WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("ap", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
    ]
)


def _as_instant(ntz):
    """A device wall-clock time as an instant, read as UTC (independent of session zone)."""
    return F.timestamp_micros(wall_micros(ntz))


def _from_instant(ts):
    """Inverse of ``_as_instant``."""
    return from_wall_micros(F.unix_micros(ts))


def _rows_in_time(lines: DataFrame, window: str, allowed_lateness_seconds: int) -> DataFrame:
    """Line id, device time and access point of the rows that arrived in time for their window."""
    rows = lines.where(F.col("reported_at").isNotNull()).select(
        "line_id",
        _as_instant(F.col("reported_at")).alias("event_time"),
        _as_instant(F.col("received_at")).alias("arrival_time"),
        parent_dir(F.col("source_file")).alias("ap"),
    )
    rows = rows.withColumn("w", F.window("event_time", window))
    late = F.unix_micros("arrival_time") - F.unix_micros("w.end")
    too_late = late > F.lit(allowed_lateness_seconds * 1_000_000)
    return rows.where(~too_late).drop("arrival_time", "w")


def _closing_row(spark: SparkSession) -> DataFrame:
    """A row without line or access point, in a window that never closes."""
    return spark.sql(
        "SELECT CAST(NULL AS BIGINT) AS line_id, TIMESTAMP_SECONDS(221845392000) AS event_time, CAST(NULL AS STRING) AS ap"
    )


def end_windows(spark: SparkSession, ending: str) -> None:
    """Tell the stream that watches folder ``ending`` that no more lines follow.

    A row from the far future moves the watermark past every window, so all
    that remain are final and are written out.
    """
    _closing_row(spark).write.mode("append").parquet(ending)


def run_windowed_counts(
    lines: DataFrame,
    checkpoint: str,
    output: str,
    window: str = "10 minutes",
    allowed_lateness_seconds: int = 7200,
    final_only: bool = False,
    disorder_seconds: int = 7200,
    ending: str | None = None,
) -> StreamingQuery:
    """Distinct lines per access point and window of device time.

    A row counts unless it reached the collector more than
    ``allowed_lateness_seconds`` after its window closed.  The event-time
    watermark lets Spark drop the state of closed windows and of seen line
    ids.  It waits for the window, the allowed lateness and
    ``disorder_seconds``: how far lines may reach the stream out of their
    arrival order and device clocks may run ahead, taken together.  By default each micro-batch publishes the windows whose
    count changed to ``output``; with ``final_only`` each
    window is appended once to a parquet folder when the watermark passes it.
    The last windows of a table that has an end need :func:`end_windows`, in
    the folder that ``ending`` names.
    """
    length = lines.sparkSession.sql(f"SELECT unix_seconds(TIMESTAMP_SECONDS(0) + INTERVAL '{window}') AS s").first()["s"]
    watermark = f"{length + allowed_lateness_seconds + disorder_seconds} seconds"
    rows = _rows_in_time(lines, window, allowed_lateness_seconds)
    if ending is not None:
        none = _closing_row(lines.sparkSession).limit(0)
        none.write.mode("append").parquet(ending)
        rows = rows.unionByName(read_stream(lines.sparkSession, ending, none.schema))
    rows = rows.withWatermark("event_time", watermark)
    unique = rows.dropDuplicates(["line_id", "event_time"])
    # The window is made after the watermark is set, so that it carries it too.
    counts = unique.groupBy("ap", F.window("event_time", window).alias("w")).agg(F.count(F.lit(1)).alias("lines"))
    out = counts.select("ap", _from_instant(F.col("w.start")).alias("window_start"), "lines")
    if final_only:
        return (
            out.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .option("path", output)
            .outputMode("append")
            .start()
        )
    return out.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(partial(publish, output=output)).start()


def check_none_dropped(query: StreamingQuery) -> None:
    """Raise if the watermark dropped rows: their disorder was above the stated bound."""
    for progress in query.recentProgress:
        dropped = sum(op["numRowsDroppedByWatermark"] for op in progress["stateOperators"])
        if dropped:
            raise RuntimeError(f"batch {progress['batchId']}: the watermark dropped {dropped} rows that were on time")


def windowed_counts_published(spark: SparkSession, output: str) -> DataFrame:
    """Latest published count of every (access point, window)."""
    return published(spark, output, WINDOW_COUNT_SCHEMA)


def windowed_counts_batch(lines: DataFrame, window: str = "10 minutes", allowed_lateness_seconds: int = 7200) -> DataFrame:
    """The same counts computed over a whole table at once."""
    rows = _rows_in_time(lines, window, allowed_lateness_seconds).withColumn("w", F.window("event_time", window))
    kept = rows.select("ap", _from_instant(F.col("w.start")).alias("window_start"), "line_id").distinct()
    return kept.groupBy("ap", "window_start").agg(F.count(F.lit(1)).alias("lines"))


# --------------------------------------------------------------------------
# Device connections
# --------------------------------------------------------------------------

CONNECTION_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("mac", T.StringType()),
        T.StructField("ap", T.StringType()),
        T.StructField("connected_at", T.TimestampNTZType()),
        T.StructField("disconnected_at", T.TimestampNTZType()),
    ]
)
_EVENT_COLUMNS = (
    "CAST(NULL AS BIGINT) AS line_id, '' AS mac, '' AS ap, false AS begins, TIMESTAMP_SECONDS(221845392000) AS event_time"
)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _first_after(times: pd.Series, ends: pd.Series) -> pd.Series:
    """For each of a row's ``times`` the position of the first later one in its sorted ``ends``, or their number."""
    return pd.Series([np.searchsorted(e, t, side="right") for t, e in zip(times, ends, strict=True)], dtype=object)


def end_connections(spark: SparkSession, ending: str) -> None:
    """Tell the stream that watches folder ``ending`` that no more lines follow, so that all rows are final."""
    spark.sql(f"SELECT {_EVENT_COLUMNS}").write.mode("append").parquet(ending)


def run_device_connections(
    lines: DataFrame,
    checkpoint: str,
    output: str,
    ending: str,
    longest_seconds: int = 24 * 3600,
    allowed_lateness_seconds: int = 48 * 3600,
    disorder_seconds: int = 7200,
) -> StreamingQuery:
    """Each authentication of a device with its next deauthentication, appended once it is final.

    A deauthentication counts up to ``longest_seconds`` after the
    authentication, at any access point; without one ``disconnected_at`` is
    NULL.  Lines that took more than ``allowed_lateness_seconds`` to arrive are
    ignored.  Time is cut into spans of ``longest_seconds``: the
    authentications of a device in one span wait in the state under
    ``checkpoint`` with its deauthentications in that span and the next, until
    the watermark passes both; for ``disorder_seconds`` see
    :func:`run_windowed_counts`.  Repeated lines change nothing.  The last rows
    of a table that has an end need :func:`end_connections`.
    """
    spark = lines.sparkSession
    none = spark.sql(f"SELECT {_EVENT_COLUMNS}").limit(0)
    none.write.mode("append").parquet(ending)
    parts = log_fields("value")
    delay = wall_micros(F.col("received_at")) - wall_micros(F.col("reported_at"))
    known = lines.where((delay <= F.lit(allowed_lateness_seconds * 1_000_000)) & normalized_mac(parts).isNotNull())
    found = known.where(field(parts, 8).isin("authenticated", "deauthenticated") & (field_count(parts) >= 7)).select(
        "line_id",
        normalized_mac(parts).alias("mac"),
        field(parts, 3).alias("ap"),
        (field(parts, 8) == "authenticated").alias("begins"),
        _as_instant(F.col("reported_at")).alias("event_time"),
    )
    # The closing row joins after the filter: it has to move the watermark.
    events = found.unionByName(read_stream(spark, ending, none.schema))
    events = events.withWatermark("event_time", f"{allowed_lateness_seconds + disorder_seconds} seconds")

    # Each window is a span and the next one, so every event lies in two windows.
    spans = events.withColumn("spans", F.window("event_time", f"{2 * longest_seconds} seconds", f"{longest_seconds} seconds"))
    in_first = F.col("event_time") < F.col("spans.start") + F.expr(f"INTERVAL {longest_seconds} SECONDS")
    at = F.unix_micros("event_time")
    devices = spans.where(~F.col("begins") | in_first).groupBy("mac", "spans").agg(
        F.collect_set(F.when(F.col("begins"), F.struct("line_id", "ap", at.alias("begun")))).alias("begun"),
        F.sort_array(F.collect_set(F.when(~F.col("begins"), at))).alias("ended"),
    )
    nearest = devices.where(F.size("begun") > 0).withColumn("nearest", _first_after("begun.begun", "ended"))
    ended = F.transform("nearest", lambda position: F.get("ended", position.cast("int")))
    met = nearest.select("mac", F.explode(F.arrays_zip("begun", ended.alias("ended"))).alias("met"))
    in_time = F.col("met.ended") - F.col("met.begun.begun") <= F.lit(longest_seconds * 1_000_000)
    rows = met.select(
        "met.begun.line_id",
        "mac",
        "met.begun.ap",
        from_wall_micros(F.col("met.begun.begun")).alias("connected_at"),
        from_wall_micros(F.when(in_time, F.col("met.ended"))).alias("disconnected_at"),
    )
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .start()
    )


__all__ = [
    "end_connections",
    "run_device_connections",
    "check_none_dropped",
    "drain",
    "end_windows",
    "max_temperatures_published",
    "read_stream",
    "run_log_extraction",
    "run_max_temperature",
    "run_windowed_counts",
    "run_word_count",
    "skipped_published",
    "windowed_counts_batch",
    "windowed_counts_published",
    "word_counts_published",
]
