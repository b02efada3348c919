"""The streaming jobs run over the standard tables until every row has passed.

Each call starts a fresh run folder below the session's checkpoint folder
(stream checkpoints and outputs), streams the table through, stops, and
returns the result as the job published it.  Restarting a run with the same
folders continues it; ``tessera.streaming.jobs`` has the building blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.aplogs import LOG_FIELDS_SQL, LOG_LINES_SQL
from tessera.plans.corpus import WORD_COUNT_SQL
from tessera.plans.weather import MAX_TEMPERATURE_SQL
from tessera.session import scratch_path
from tessera.streaming import jobs


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running token counts over the corpus lines read as a stream."""
    run = scratch_path(spark, "word-count-stream")
    lines = jobs.read_stream(spark, _table(root, "corpus_lines"))
    jobs.drain(jobs.run_word_count(lines, f"{run}/checkpoint", f"{run}/counts"))
    return jobs.word_counts_published(spark, f"{run}/counts")


def max_temperature_stream(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima over the weather lines read as a stream; malformed lines quarantined."""
    run = scratch_path(spark, "max-temperature-stream")
    lines = jobs.read_stream(spark, _table(root, "weather_lines"))
    agg_q, rej_q = jobs.run_max_temperature(lines, f"{run}/checkpoint", f"{run}/maxima", f"{run}/rejects")
    jobs.drain(agg_q)
    jobs.drain(rej_q)
    return jobs.max_temperatures_published(spark, f"{run}/maxima")


def log_extraction_stream(spark: SparkSession, root: str) -> DataFrame:
    """Month, time and MAC extracted continuously from the log lines."""
    run = scratch_path(spark, "log-extraction-stream")
    lines = jobs.read_stream(spark, _table(root, "ap_log_lines"))
    rows_q, count_q = jobs.run_log_extraction(lines, f"{run}/checkpoint", f"{run}/rows", f"{run}/skipped")
    jobs.drain(rows_q)
    jobs.drain(count_q)
    return spark.read.parquet(f"{run}/rows").select("month", "time", "mac")


def log_windowed_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ten-minute distinct-line counts per access point, each written once it is final.

    The end of the table makes the windows that are still open final.
    """
    run = scratch_path(spark, "log-windows-stream")
    lines = jobs.read_stream(spark, _table(root, "ap_log_lines"))
    ending = f"{run}/ending"
    query = jobs.run_windowed_counts(lines, f"{run}/checkpoint", f"{run}/windows", final_only=True, ending=ending)
    query.processAllAvailable()
    jobs.end_windows(spark, ending)
    jobs.drain(query)
    jobs.check_none_dropped(query)
    return spark.read.schema(jobs.WINDOW_COUNT_SCHEMA).parquet(f"{run}/windows")


WINDOWED_COUNTS_SQL = """
SELECT CASE WHEN contains(source_file, '/') THEN regexp_extract(source_file, '([^/]*)/[^/]*$', 1) ELSE '' END AS ap,
       time_bucket(INTERVAL 10 MINUTE, reported_at) AS window_start,
       CAST(count(DISTINCT line_id) AS BIGINT) AS lines
FROM ap_log_lines
WHERE reported_at IS NOT NULL
  AND received_at <= time_bucket(INTERVAL 10 MINUTE, reported_at) + INTERVAL 130 MINUTE
GROUP BY 1, 2
"""


def device_connections_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each device's authentication with its next deauthentication within a day, written once it is final."""
    run = scratch_path(spark, "connections-stream")
    lines = jobs.read_stream(spark, _table(root, "ap_log_lines"))
    query = jobs.run_device_connections(lines, f"{run}/checkpoint", f"{run}/connections", f"{run}/ending")
    query.processAllAvailable()
    jobs.end_connections(spark, f"{run}/ending")
    jobs.drain(query)
    jobs.check_none_dropped(query)
    return spark.read.schema(jobs.CONNECTION_SCHEMA).parquet(f"{run}/connections")


DEVICE_CONNECTIONS_SQL = f"""
WITH k AS (SELECT DISTINCT ON (line_id) line_id, mac, ap, event, reported_at FROM ({LOG_LINES_SQL})
           WHERE mac IS NOT NULL AND received_at <= reported_at + INTERVAL 48 HOUR)
SELECT a.line_id, a.mac, a.ap, a.reported_at AS connected_at, min(d.reported_at) AS disconnected_at
FROM k a LEFT JOIN k d ON d.mac = a.mac AND d.event = 'deauthenticated' AND d.reported_at > a.reported_at
     AND d.reported_at <= a.reported_at + INTERVAL 24 HOUR
WHERE a.event = 'authenticated' GROUP BY ALL
"""

ORACLES = {
    "device_connections_stream": (device_connections_stream, DEVICE_CONNECTIONS_SQL),
    "word_count_stream": (word_count_stream, WORD_COUNT_SQL),
    "max_temperature_stream": (max_temperature_stream, MAX_TEMPERATURE_SQL),
    "log_extraction_stream": (log_extraction_stream, LOG_FIELDS_SQL),
    "log_windowed_counts_stream": (log_windowed_counts_stream, WINDOWED_COUNTS_SQL),
}
