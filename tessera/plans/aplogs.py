"""Jobs over access-point syslog lines (``ap_log_lines``).

A line is split at every single space (tabs are ordinary characters) after
trailing spaces are dropped; it is well formed with at least seven fields:
``month time ap subsystem iface STA mac event...``.  The collector re-sends
batches, so rows with the same ``line_id`` are copies; queries about devices
and events count each line id once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.records import from_wall_micros, log_fields, normalized_mac, wall_micros
from tessera.functions.text import field, parent_dir
from tessera.operators import ordered, sketches
from tessera.operators.aggregates import count_skipped
from tessera.operators.graph import content_digest
from tessera.operators.incremental import IncrementalTable, latest_sighting
from tessera.operators.overlaps import similar_groups
from tessera.operators.records import LOG_MIN_FIELDS, malformed, parse_log_lines, skip_malformed
from tessera.session import cut_lineage, scratch_path, stable_dir
from tessera.sources.sinks import write_counts, write_values
from tessera.sources.storage import append_unseen
from tessera.sources.text import load_table, read_lines

TABLE = "ap_log_lines"
SESSION_GAP_SECONDS = 30 * 60
LATE_SECONDS = 3600


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def unique_lines(df: DataFrame) -> DataFrame:
    """One row per ``line_id`` (re-sent copies are equal in every column)."""
    return df.dropDuplicates(["line_id"])


# SQL pieces shared by the expected-result queries.
_PARTS = "string_split(rtrim(value, ' '), ' ')"
_KEPT = f"""
SELECT *, p[1] AS month, p[2] AS time, p[3] AS ap, p[7] AS raw_mac, p[8] AS event,
       CASE WHEN regexp_full_match(lower(p[7]), '[0-9a-f]{{2}}(:[0-9a-f]{{2}}){{5}}') THEN lower(p[7]) END AS mac
FROM (SELECT *, {_PARTS} AS p FROM ap_log_lines) WHERE coalesce(len(p), 0) >= 7
"""
LOG_LINES_SQL = _KEPT
_UNIQUE = "(SELECT DISTINCT ON (line_id) * FROM ap_log_lines)"


# -- field extraction --------------------------------------------------------

LOG_FIELDS_SQL = f"SELECT month, time, raw_mac AS mac FROM ({_KEPT})"


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """Month, time and MAC (fields 1, 2 and 7) of each well-formed line.

    No shuffle: one pass that splits, filters and projects.
    """
    return parse_log_lines(lines).select("month", "time", F.col("raw_mac").alias("mac"))


def run_log_field_extraction_job(lines: DataFrame, output: str) -> dict:
    """Write ``month time mac`` lines (no key, no tab) and count skipped lines.

    The skipped count is its own aggregate over the input, kept apart from
    the write so that a retried task can never count a line twice.
    """
    write_values(extract_log_fields(lines), output, ["month", "time", "mac"], " ")
    skipped = count_skipped(lines, log_fields(F.col("value")), LOG_MIN_FIELDS).first()["skipped"]
    write_counts(lines.sparkSession, f"{output}-counts", skipped=skipped)
    return {"skipped": skipped}


def read_log_fields_output(spark: SparkSession, output: str) -> DataFrame:
    parts = F.split("value", " ", -1)
    return read_lines(spark, output).select(
        F.get(parts, 0).alias("month"), F.get(parts, 1).alias("time"), F.get(parts, 2).alias("mac")
    )


def log_field_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """Extracted fields written as text and read back."""
    out = scratch_path(spark, "log-fields")
    run_log_field_extraction_job(log_lines(spark, root), out)
    return read_log_fields_output(spark, out)


LOG_SKIPPED_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE coalesce(len({_PARTS}), 0) < 7) AS BIGINT) AS skipped FROM ap_log_lines
"""


def log_skipped_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines with fewer than seven single-space fields (NULL and empty included)."""
    return count_skipped(log_lines(spark, root), log_fields(F.col("value")), LOG_MIN_FIELDS)


LOG_REJECTS_SQL = f"""
SELECT line_id, source_file, line_offset, value FROM ap_log_lines WHERE coalesce(len({_PARTS}), 0) < 7
"""


def log_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The lines the field extraction skips."""
    return malformed(log_lines(spark, root), LOG_MIN_FIELDS, " ").select(
        "line_id", "source_file", "line_offset", "value"
    )


LOG_DEDUP_SQL = f"SELECT line_id, source_file, line_offset, reported_at, received_at, value FROM {_UNIQUE}"


def log_dedup_by_line_id(spark: SparkSession, root: str) -> DataFrame:
    """Each collector sequence number once, all columns unchanged."""
    return unique_lines(log_lines(spark, root))


# -- devices -----------------------------------------------------------------

MAC_ACTIVITY_SQL = f"""
SELECT mac, CAST(count(DISTINCT line_id) AS BIGINT) AS lines FROM ({_KEPT}) WHERE mac IS NOT NULL GROUP BY mac
"""


def device_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines whose seventh field is a MAC address."""
    return parse_log_lines(log_lines(spark, root)).where(F.col("mac").isNotNull())


def mac_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct line ids per lower-cased MAC.

    ``(mac, line_id)`` pairs are made distinct first, shuffled on both
    columns, so the one device present in a tenth of the lines is spread over
    many tasks; the final count per MAC is partially aggregated.
    """
    pairs = device_lines(spark, root).select("mac", "line_id").distinct()
    return pairs.groupBy("mac").agg(F.count(F.lit(1)).alias("lines"))


MAC_FIRST_LAST_SQL = f"""
SELECT mac, CAST(count(DISTINCT line_id) AS BIGINT) AS lines, CAST(count(DISTINCT ap) AS BIGINT) AS aps,
       min(reported_at) AS first_seen, max(reported_at) AS last_seen
FROM ({_KEPT}) WHERE mac IS NOT NULL GROUP BY mac
"""


def mac_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per MAC: distinct lines and access points, first and last device time."""
    rows = device_lines(spark, root).select("mac", "line_id", "ap", "reported_at")
    per_line = rows.dropDuplicates(["line_id"])
    aps = rows.select("mac", "ap").distinct().groupBy("mac").agg(F.count(F.lit(1)).alias("aps"))
    stats = per_line.groupBy("mac").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("reported_at").alias("first_seen"),
        F.max("reported_at").alias("last_seen"),
    )
    return stats.join(aps, "mac").select("mac", "lines", "aps", "first_seen", "last_seen")


DISTINCT_MACS_SQL = f"""
SELECT ap, month, CAST(count(DISTINCT mac) AS BIGINT) AS macs FROM ({_KEPT}) WHERE mac IS NOT NULL GROUP BY ap, month
"""


def distinct_macs_per_ap_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per access point and month."""
    triples = device_lines(spark, root).select("ap", "month", "mac").distinct()
    return triples.groupBy("ap", "month").agg(F.count(F.lit(1)).alias("macs"))


def approx_distinct_macs_per_ap(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per access point (HLL sketch per access point)."""
    return device_lines(spark, root).groupBy("ap").agg(sketches.approx_distinct("mac").alias("macs"))


SHARING_APS_SQL = f"""
WITH d AS (SELECT DISTINCT ap, mac FROM ({_KEPT}) WHERE mac IS NOT NULL),
n AS (SELECT ap, count(*) AS n FROM d GROUP BY ap),
s AS (SELECT x.ap AS ap_a, y.ap AS ap_b, count(*) AS shared FROM d x JOIN d y USING (mac) WHERE x.ap < y.ap GROUP BY ALL)
SELECT ap_a, ap_b, CAST(shared AS DOUBLE) AS shared, CAST(a.n + b.n - shared AS DOUBLE) AS total
FROM s JOIN n a ON a.ap = ap_a JOIN n b ON b.ap = ap_b WHERE shared >= 0.015 * (a.n + b.n - shared)
"""


def aps_sharing_devices(spark: SparkSession, root: str, share: float = 0.02) -> DataFrame:
    """Pairs of access points that see many of the same devices, with estimates of those seen by both and by either."""
    seen = cut_lineage(device_lines(spark, root).select("ap", "mac").distinct())
    return similar_groups(seen, "ap", "mac", share).toDF("ap_a", "ap_b", "shared", "total")


# -- ingest ------------------------------------------------------------------

AP_HOURLY_SQL = """
SELECT regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS ap, date_trunc('hour', received_at) AS hour,
       CAST(count(*) AS BIGINT) AS received_rows, CAST(count(DISTINCT line_id) AS BIGINT) AS lines,
       CAST(count(DISTINCT line_id) FILTER (WHERE reported_at IS NOT NULL
             AND received_at >= reported_at + INTERVAL 1 HOUR) AS BIGINT) AS late
FROM ap_log_lines GROUP BY 1, 2
"""


def _is_late(seconds: int = LATE_SECONDS):
    delay = wall_micros(F.col("received_at")) - wall_micros(F.col("reported_at"))
    return F.coalesce(delay >= F.lit(seconds * 1_000_000), F.lit(False))


def ap_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct lines and late lines per log file folder and collector hour."""
    hour = F.lit(3_600_000_000)
    df = log_lines(spark, root).select(
        parent_dir(F.col("source_file")).alias("ap"),
        from_wall_micros(F.floor(wall_micros(F.col("received_at")) / hour) * hour).alias("hour"),
        "line_id",
        _is_late().alias("late"),
    )
    per_line = df.groupBy("ap", "hour", "line_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("late").alias("late")
    )
    return per_line.groupBy("ap", "hour").agg(
        F.sum("rows").cast("bigint").alias("received_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("late").cast("bigint").alias("late"),
    )


LATE_LINES_SQL = f"""
SELECT line_id, source_file, reported_at, received_at,
       (epoch_us(received_at) - epoch_us(reported_at)) / 1e6 AS delay_seconds
FROM {_UNIQUE} WHERE reported_at IS NOT NULL AND received_at >= reported_at + INTERVAL 1 HOUR
"""


def late_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines received at least an hour after their device time, with the delay."""
    # Repeated rows are equal throughout, so the few late ones are kept first.
    df = unique_lines(log_lines(spark, root).where(_is_late()))
    delay = (wall_micros(F.col("received_at")) - wall_micros(F.col("reported_at"))) / F.lit(1e6)
    return df.select("line_id", "source_file", "reported_at", "received_at", delay.alias("delay_seconds"))


# -- events and movement -----------------------------------------------------

EVENT_COUNTS_SQL = f"""
SELECT month, event, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT DISTINCT ON (line_id) * FROM ({_KEPT})) GROUP BY month, event
"""


def log_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per month and event word (field 8, NULL when absent), line ids once."""
    kept = parse_log_lines(log_lines(spark, root)).select("line_id", "month", "event").distinct()
    return kept.groupBy("month", "event").agg(F.count(F.lit(1)).alias("lines"))


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    rows = device_lines(spark, root).where(F.col("reported_at").isNotNull())
    return rows.select("line_id", "mac", "ap", "reported_at").dropDuplicates(["line_id"])


MAC_SESSIONS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (line_id) mac, reported_at FROM ({_KEPT}) WHERE mac IS NOT NULL AND reported_at IS NOT NULL),
g AS (SELECT mac, reported_at,
             CASE WHEN lag(reported_at) OVER (PARTITION BY mac ORDER BY reported_at) IS NULL
                    OR reported_at - lag(reported_at) OVER (PARTITION BY mac ORDER BY reported_at) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS brk FROM s),
n AS (SELECT mac, reported_at, sum(brk) OVER (PARTITION BY mac ORDER BY reported_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT mac, min(reported_at) AS session_start, max(reported_at) AS session_end, CAST(count(*) AS BIGINT) AS lines
FROM n GROUP BY mac, sid
"""


def mac_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per device separated by more than thirty minutes of silence."""
    s = _sightings(spark, root)
    out = ordered.sessions(s, "mac", "reported_at", SESSION_GAP_SECONDS)
    return out.select("mac", "session_start", "session_end", "lines")


ROAMING_SQL = f"""
WITH s AS (SELECT DISTINCT ON (line_id) line_id, mac, ap, reported_at FROM ({_KEPT})
           WHERE mac IS NOT NULL AND reported_at IS NOT NULL),
t AS (SELECT lag(ap) OVER (PARTITION BY mac ORDER BY reported_at, line_id) AS from_ap, ap AS to_ap FROM s)
SELECT from_ap, to_ap, CAST(count(*) AS BIGINT) AS transitions FROM t
WHERE from_ap IS NOT NULL AND from_ap <> to_ap GROUP BY from_ap, to_ap
"""


def mac_roaming_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves between access points across consecutive lines of each device."""
    s = _sightings(spark, root)
    prev = ordered.with_previous(
        s, ["mac"], ["reported_at", "line_id"], ["ap"], ordered.time_bucket("reported_at")
    )
    moves = prev.where(F.col("prev_ap").isNotNull() & (F.col("prev_ap") != F.col("ap")))
    return moves.groupBy(F.col("prev_ap").alias("from_ap"), F.col("ap").alias("to_ap")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


# -- device registry (batch summary used by the upsert) ----------------------


def device_summary(batch: DataFrame) -> DataFrame:
    """Per MAC in a batch of log rows: latest sighting, its access point, distinct lines.

    Columns ``mac, last_seen, last_line_id, last_ap, lines``; among lines with
    the same latest time the largest line id wins.
    """
    rows = parse_log_lines(batch).where(F.col("mac").isNotNull() & F.col("reported_at").isNotNull())
    rows = rows.select("line_id", "mac", "ap", "reported_at").dropDuplicates(["line_id"])
    latest = F.max(F.struct("reported_at", "line_id", "ap"))
    g = rows.groupBy("mac").agg(latest.alias("__l"), F.count(F.lit(1)).alias("lines"))
    return g.select(
        "mac",
        F.col("__l.reported_at").alias("last_seen"),
        F.col("__l.line_id").alias("last_line_id"),
        F.col("__l.ap").alias("last_ap"),
        "lines",
    )


DEVICE_LAST_SEEN_SQL = f"""
SELECT mac, max(reported_at) AS last_seen, arg_max(ap, (reported_at, line_id)) AS last_ap,
       CAST(count(DISTINCT line_id) AS BIGINT) AS lines
FROM ({_KEPT}) WHERE mac IS NOT NULL AND reported_at IS NOT NULL GROUP BY mac
"""


def device_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """The device registry computed over the whole table at once."""
    return device_summary(log_lines(spark, root)).select("mac", "last_seen", "last_ap", "lines")


def device_registry_store(spark: SparkSession, path: str) -> IncrementalTable:
    """A stored registry of each MAC's latest sighting, upserted per batch of files."""
    schema = T.StructType(
        [
            T.StructField("mac", T.StringType()),
            T.StructField("last_seen", T.TimestampNTZType()),
            T.StructField("last_line_id", T.LongType()),
            T.StructField("last_ap", T.StringType()),
            T.StructField("lines", T.LongType()),
        ]
    )
    return IncrementalTable(spark, path, schema, device_summary, latest_sighting)


# -- radios -------------------------------------------------------------------

CHANNEL_USAGE_SQL = f"""
SELECT CASE WHEN contains(source_file, '/') THEN regexp_extract(source_file, '([^/]*)/[^/]*$', 1) ELSE '' END AS ap,
       p[5] AS interface, CAST(reported_at AS DATE) AS day, CAST(count(DISTINCT line_id) AS BIGINT) AS lines
FROM ({_KEPT}) GROUP BY 1, 2, 3
"""


def ap_channel_usage(spark: SparkSession, root: str) -> DataFrame:
    """Lines per access point, radio interface and device day, each line id once."""
    kept = skip_malformed(log_lines(spark, root), LOG_MIN_FIELDS).select(
        "line_id",
        parent_dir("source_file").alias("ap"),
        field(log_fields("value"), 5).alias("interface"),
        F.col("reported_at").cast("date").alias("day"),
    )
    once = kept.dropDuplicates(["line_id"])
    return once.groupBy("ap", "interface", "day").agg(F.count(F.lit(1)).alias("lines"))


# -- the typed archive --------------------------------------------------------

LOG_ARCHIVE_SQL = f"""
SELECT line_id, CAST(received_at AS DATE) AS day, reported_at, received_at, ap, p[4] AS subsystem, p[5] AS interface, mac,
       CASE WHEN len(p) >= 8 THEN array_to_string(p[8:], ' ') END AS event
FROM (SELECT DISTINCT ON (line_id) * FROM ({_KEPT}))
"""
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in ("ap", "subsystem", "interface", "mac", "event")],
    ]
)
ARCHIVE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def typed_log_lines(lines: DataFrame) -> DataFrame:
    """The columns of ``ARCHIVE_SCHEMA`` for every well-formed line."""
    parts = log_fields("value")
    event = F.when(F.size(parts) >= 8, F.array_join(F.slice(parts, 8, F.greatest(F.size(parts), F.lit(8))), " "))
    return skip_malformed(lines, LOG_MIN_FIELDS).select(
        "line_id",
        F.col("received_at").cast("date").alias("day"),
        "reported_at",
        "received_at",
        field(parts, 3).alias("ap"),
        field(parts, 4).alias("subsystem"),
        field(parts, 5).alias("interface"),
        normalized_mac(parts).alias("mac"),
        event.alias("event"),
    )


def run_log_archive_job(lines: DataFrame, archive: str) -> DataFrame:
    """Add ``lines`` to the stored archive and return it; a line id enters once.

    Typed lines are laid out by day in ``lines``, unreadable ones go to
    ``rejects`` with file and offset.  A repeated run finds all its lines there
    and adds none; one that failed half-way is completed.
    """
    append_unseen(malformed(lines, LOG_MIN_FIELDS).select(ARCHIVE_REJECT_SCHEMA.names), f"{archive}/rejects", "line_id")
    return append_unseen(typed_log_lines(lines), f"{archive}/lines", "line_id", partition="day")


def log_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """The log lines as a typed archive partitioned by day, written and read back.

    The archive's folder is named after the lines, so a repeated run finds it.
    """
    lines = log_lines(spark, root)
    name = hashlib.sha1(content_digest(lines.select("line_id", "received_at")).encode()).hexdigest()[:16]
    return run_log_archive_job(lines, f"{stable_dir(spark)}/log-archive-{name}")


ORACLES = {
    "aps_sharing_devices": (aps_sharing_devices, SHARING_APS_SQL),
    "ap_channel_usage": (ap_channel_usage, CHANNEL_USAGE_SQL),
    "log_archive_job": (log_archive_job, LOG_ARCHIVE_SQL),
    "log_field_extraction_job": (log_field_extraction_job, LOG_FIELDS_SQL),
    "log_skipped_count": (log_skipped_count, LOG_SKIPPED_SQL),
    "log_line_rejects": (log_line_rejects, LOG_REJECTS_SQL),
    "log_dedup_by_line_id": (log_dedup_by_line_id, LOG_DEDUP_SQL),
    "mac_activity": (mac_activity, MAC_ACTIVITY_SQL),
    "mac_first_last_seen": (mac_first_last_seen, MAC_FIRST_LAST_SQL),
    "distinct_macs_per_ap_month": (distinct_macs_per_ap_month, DISTINCT_MACS_SQL),
    "ap_hourly_volume": (ap_hourly_volume, AP_HOURLY_SQL),
    "late_log_lines": (late_log_lines, LATE_LINES_SQL),
    "log_event_counts": (log_event_counts, EVENT_COUNTS_SQL),
    "mac_sessions": (mac_sessions, MAC_SESSIONS_SQL),
    "mac_roaming_transitions": (mac_roaming_transitions, ROAMING_SQL),
    "device_last_seen": (device_last_seen, DEVICE_LAST_SEEN_SQL),
}
