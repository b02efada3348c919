"""Jobs over call detail lines (``call_pairs``: ``caller callee`` per line).

A line is split at every single space only (tabs and full-width commas are
ordinary characters) after trailing spaces are dropped, and kept with at
least two fields: caller = field 1 (possibly empty), callee = field 2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import field, split_fields
from tessera.operators import sketches
from tessera.operators.aggregates import concat_by_key, count_skipped, sort_by_key, top_n
from tessera.operators.graph import connected_components
from tessera.operators.incremental import IncrementalTable
from tessera.operators.overlaps import overlap_candidates
from tessera.operators.records import malformed, parse_call_pairs, reverse_pairs
from tessera.session import cut_lineage, scratch_path
from tessera.sources.sinks import write_counts, write_key_value
from tessera.sources.text import load_table

TABLE = "call_pairs"


def call_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def calls(spark: SparkSession, root: str) -> DataFrame:
    """Kept call lines with ``caller, callee``."""
    return parse_call_pairs(call_lines(spark, root))


_PARTS = "string_split(rtrim(value, ' '), ' ')"
_CALLS = f"""
SELECT source_file, line_offset, p[1] AS caller, p[2] AS callee
FROM (SELECT *, {_PARTS} AS p FROM call_pairs) WHERE coalesce(len(p), 0) >= 2
"""


# -- the inverted index ------------------------------------------------------

INVERTED_INDEX_SQL = f"""
SELECT callee AS key, array_to_string(list_sort(list(caller)), '|') || '|' AS postings
FROM ({_CALLS}) GROUP BY callee
"""


def inverted_index(lines: DataFrame) -> DataFrame:
    """For each callee, every caller seen with it as one bar-terminated string.

    Callers are sorted by their bytes, duplicates kept.
    """
    pairs = reverse_pairs(parse_call_pairs(lines), "caller", "callee")
    return concat_by_key(pairs, "key", "value")


def run_call_inverted_index_job(lines: DataFrame, output: str) -> dict:
    """Write ``key<TAB>postings`` lines ordered by key and count skipped lines.

    Returns the written rows, in which a key may hold tabs, and the count.
    """
    index = cut_lineage(inverted_index(lines))
    write_key_value(sort_by_key(index, "key"), output, "key", "postings")
    skipped = count_skipped(lines, split_fields(F.col("value"), " "), 2).first()["skipped"]
    write_counts(lines.sparkSession, f"{output}-counts", skipped=skipped)
    return {"result": index, "skipped": skipped}


def call_inverted_index_job(spark: SparkSession, root: str) -> DataFrame:
    """The call index, also written as text."""
    return run_call_inverted_index_job(call_lines(spark, root), scratch_path(spark, "call-index"))["result"]


CALL_SKIPPED_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE coalesce(len({_PARTS}), 0) < 2) AS BIGINT) AS skipped FROM call_pairs
"""


def call_pairs_skipped_count(spark: SparkSession, root: str) -> DataFrame:
    """Lines with fewer than two single-space fields."""
    return count_skipped(call_lines(spark, root), split_fields(F.col("value"), " "), 2)


CALL_REJECTS_SQL = f"""
SELECT source_file, line_offset, value FROM call_pairs WHERE coalesce(len({_PARTS}), 0) < 2
"""


def call_pair_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The lines the inverted index skips."""
    return malformed(call_lines(spark, root), 2, " ").select("source_file", "line_offset", "value")


CALL_REVERSED_SQL = f"SELECT source_file, line_offset, callee AS key, caller AS value FROM ({_CALLS})"


def call_pairs_reversed(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept line re-keyed by callee: the row-per-posting index."""
    c = calls(spark, root)
    return c.select("source_file", "line_offset", F.col("callee").alias("key"), F.col("caller").alias("value"))


CALL_INDEX_DISTINCT_SQL = f"""
SELECT callee, list_sort(list(DISTINCT caller)) AS callers FROM ({_CALLS}) GROUP BY callee
"""


def call_index_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each callee's distinct callers as a sorted array.

    Pairs are made distinct first (shuffled on both columns, so a hot service
    number is spread over many tasks before its list is assembled).
    """
    pairs = calls(spark, root).select("callee", "caller").distinct()
    return pairs.groupBy("callee").agg(F.array_sort(F.collect_list("caller")).alias("callers"))


# -- fan-in and fan-out ------------------------------------------------------

CALLEE_COUNTS_SQL = f"""
SELECT callee, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT caller) AS BIGINT) AS callers
FROM ({_CALLS}) GROUP BY callee
"""


def _fan(df: DataFrame, key: str, other: str, count_name: str) -> DataFrame:
    """Records and distinct ``other`` values per ``key``, skew-safe.

    The pair table is aggregated first on ``(key, other)``, which spreads a hot
    key over many tasks; the per-key totals are then a partial aggregation.
    """
    per_pair = df.groupBy(key, other).agg(F.count(F.lit(1)).alias("__n"))
    return per_pair.groupBy(key).agg(
        F.sum("__n").cast("bigint").alias("records"), F.count(F.lit(1)).alias(count_name)
    )


def callee_caller_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per callee: kept lines and distinct callers."""
    return _fan(calls(spark, root), "callee", "caller", "callers").select("callee", "records", "callers")


CALLER_FANOUT_SQL = f"""
SELECT caller, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT callee) AS BIGINT) AS callees
FROM ({_CALLS}) WHERE caller <> '' GROUP BY caller
"""


def caller_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per caller (empty callers left out): kept lines and distinct callees."""
    c = calls(spark, root).where(F.col("caller") != "")
    return _fan(c, "caller", "callee", "callees").select("caller", "records", "callees")


TOP_CALLEES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY callers DESC, records DESC, callee) AS INTEGER) AS rank,
       callee, callers, records
FROM ({CALLEE_COUNTS_SQL}) ORDER BY rank LIMIT 20
"""


def top_callees(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The callees reached by the most distinct callers."""
    counts = _fan(calls(spark, root), "callee", "caller", "callers")
    order = [F.col("callers").desc(), F.col("records").desc(), F.col("callee").asc()]
    return top_n(counts, order, n).select("rank", "callee", "callers", "records")


def approx_distinct_callers_per_callee(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct callers of every callee (HLL sketch per callee)."""
    return calls(spark, root).groupBy("callee").agg(sketches.approx_distinct("caller").alias("callers"))


MUTUAL_PAIRS_SQL = f"""
WITH c AS (SELECT caller, callee, count(*) AS n FROM ({_CALLS}) WHERE caller <> '' AND caller <> callee
           GROUP BY caller, callee)
SELECT x.caller AS a, x.callee AS b, CAST(x.n AS BIGINT) AS a_to_b, CAST(y.n AS BIGINT) AS b_to_a
FROM c x JOIN c y ON x.caller = y.callee AND x.callee = y.caller WHERE x.caller < x.callee
"""


def mutual_call_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of numbers that called each other, with the line count each way.

    Directed pair counts are aggregated first; the two directions are then
    matched by an equi-join on the ordered pair, which is keyed by both
    numbers and so never concentrates on one number.
    """
    c = calls(spark, root).where((F.col("caller") != "") & (F.col("caller") != F.col("callee")))
    directed = c.groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("n"))
    fwd = directed.where(F.col("caller") < F.col("callee")).select(
        F.col("caller").alias("a"), F.col("callee").alias("b"), F.col("n").alias("a_to_b")
    )
    back = directed.where(F.col("caller") > F.col("callee")).select(
        F.col("callee").alias("a"), F.col("caller").alias("b"), F.col("n").alias("b_to_a")
    )
    return fwd.join(back, ["a", "b"])


def call_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of numbers linked by calls in either direction.

    Returns ``number, component``, the component being its byte-wise first
    number.
    """
    c = calls(spark, root)
    nodes = (
        c.select(F.col("caller").alias("id"))
        .unionByName(c.select(F.col("callee").alias("id")))
        .where(F.col("id") != "")
        .distinct()
    )
    edges = c.where((F.col("caller") != "") & (F.col("callee") != "")).select(
        F.col("caller").alias("src"), F.col("callee").alias("dst")
    )
    comp = connected_components(edges, nodes)
    return comp.select(F.col("id").alias("number"), "component")


def call_index_store(spark: SparkSession, path: str) -> IncrementalTable:
    """A stored inverted index with one row ``key, value`` (callee, caller) per posting.

    ``concat_by_key`` builds the posting strings when the index is read.
    """
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

    def postings(batch: DataFrame) -> DataFrame:
        return reverse_pairs(parse_call_pairs(batch), "caller", "callee")

    return IncrementalTable(spark, path, schema, postings, lambda parts: parts)


# -- durations and repaired records -------------------------------------------

CALL_DURATION_SQL = f"""
SELECT callee, CAST(count(*) AS BIGINT) AS timed_calls, CAST(sum(CAST(seconds AS BIGINT)) AS BIGINT) AS total_seconds,
       sum(CAST(seconds AS BIGINT)) / count(*) AS mean_seconds
FROM (SELECT p[2] AS callee, p[3] AS seconds FROM (SELECT {_PARTS} AS p FROM call_pairs))
WHERE callee <> '' AND regexp_full_match(seconds, '[0-9]{{1,9}}') GROUP BY callee
"""
SECONDS_PATTERN = "^[0-9]{1,9}\\z"


def call_duration_by_callee(spark: SparkSession, root: str) -> DataFrame:
    """Timed calls of every callee with their total and mean seconds."""
    parts = split_fields("value", " ")
    timed = call_lines(spark, root).select(field(parts, 2).alias("callee"), field(parts, 3).alias("seconds"))
    timed = timed.where((F.col("callee") != "") & F.col("seconds").rlike(SECONDS_PATTERN))
    totals = timed.groupBy("callee").agg(
        F.count(F.lit(1)).alias("timed_calls"), F.sum(F.col("seconds").cast("bigint")).alias("total_seconds")
    )
    return totals.withColumn("mean_seconds", F.col("total_seconds") / F.col("timed_calls"))


# Characters that part the fields of a call line in any of its styles: space, tab and full-width comma.
CALL_SEPARATORS = " \t\uff0c"
NUMBER_PATTERN = "^(?:\\+86)?[0-9]+\\z"
CALL_RECORDS_SQL = f"""
SELECT source_file, line_offset, regexp_replace(p[1], '^[+]86', '') AS caller, regexp_replace(p[2], '^[+]86', '') AS callee,
       CASE WHEN regexp_full_match(p[3], '[0-9]{{1,9}}') THEN CAST(p[3] AS INTEGER) END AS seconds
FROM (SELECT *, regexp_split_to_array(rtrim(value, '{CALL_SEPARATORS}'), '[{CALL_SEPARATORS}]+') AS p FROM call_pairs)
WHERE regexp_full_match(p[1], '([+]86)?[0-9]+') AND regexp_full_match(p[2], '([+]86)?[0-9]+')
"""


def split_call_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed call records of the readable lines, and the unreadable lines.

    Any run of separators parts two fields, and a number may carry the prefix
    +86, which is removed.  A line is readable when it begins with two numbers.
    """
    parts = F.split(F.rtrim("value", F.lit(CALL_SEPARATORS)), f"[{CALL_SEPARATORS}]+", -1)
    caller, callee, seconds = (F.get(parts, i) for i in range(3))
    readable = F.coalesce(caller.rlike(NUMBER_PATTERN) & callee.rlike(NUMBER_PATTERN), F.lit(False))
    records = lines.where(readable).select(
        "source_file",
        "line_offset",
        F.regexp_replace(caller, "^\\+86", "").alias("caller"),
        F.regexp_replace(callee, "^\\+86", "").alias("callee"),
        F.when(seconds.rlike(SECONDS_PATTERN), seconds.try_cast("int")).alias("seconds"),
    )
    return records, lines.where(~readable).select("source_file", "line_offset", "value")


def run_call_records_job(lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write the call records to ``output`` and the unreadable lines to ``quarantine``, both as parquet."""
    records, rejects = split_call_records(lines)
    rejects.write.mode("errorifexists").parquet(quarantine)
    records.write.mode("errorifexists").parquet(output)
    return lines.sparkSession.read.schema(records.schema).parquet(output)


def call_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Call records of every separator and prefix style, written and read back."""
    out = scratch_path(spark, "call-records")
    return run_call_records_job(call_lines(spark, root), f"{out}/records", f"{out}/quarantine")


CALLED_TOGETHER_SQL = f"""
WITH c AS (SELECT DISTINCT caller, callee FROM ({_CALLS}) WHERE caller <> '' AND callee <> ''),
n AS (SELECT callee, count(*) AS callers FROM c GROUP BY callee),
t AS (SELECT x.callee, y.callee AS also_called, count(*) AS together FROM c x JOIN c y USING (caller)
      WHERE x.callee <> y.callee GROUP BY ALL)
SELECT t.callee, also_called, n.callers, together, together / n.callers AS share,
       together / n.callers / (o.callers / (SELECT count(DISTINCT caller) FROM c)) AS lift
FROM t JOIN n ON n.callee = t.callee JOIN n o ON o.callee = also_called WHERE together >= 10 AND 2 * together >= n.callers
"""


def callees_called_together(spark: SparkSession, root: str, least_callers: int = 10) -> DataFrame:
    """For every callee, the others that at least half of its callers also call.

    At least ``least_callers`` callers must call both.  ``lift`` compares the
    share with that of all callers who call the other number: 1 means no
    connection.
    """
    named = calls(spark, root).where((F.col("caller") != "") & (F.col("callee") != ""))
    pairs = cut_lineage(named.select("caller", "callee").distinct())
    sizes = pairs.groupBy("callee").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_callers)
    half = F.ceil(F.col("size") / 2)
    members = pairs.join(sizes, "callee").withColumn("least", F.greatest(half, F.lit(least_callers)))
    found = overlap_candidates(members, "callee", "caller", extra=0.25)
    first = pairs.select(F.col("callee").alias("a"), "caller")
    second = pairs.select(F.col("callee").alias("b"), "caller")
    shared = found.join(first, "a").join(second, ["b", "caller"], "left_semi")
    counts = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    everyone = pairs.agg(F.count_distinct("caller").alias("everyone"))
    of_a = sizes.select(F.col("callee").alias("a"), F.col("size").alias("callers"))
    of_b = sizes.select(F.col("callee").alias("b"), F.col("size").alias("other"))
    rows = counts.join(of_a, "a").join(of_b, "b").crossJoin(F.broadcast(everyone))
    rows = rows.where((F.col("together") >= least_callers) & (2 * F.col("together") >= F.col("callers")))
    share = F.col("together") / F.col("callers")
    return rows.select(
        F.col("a").alias("callee"),
        F.col("b").alias("also_called"),
        "callers",
        "together",
        share.alias("share"),
        (share / (F.col("other") / F.col("everyone"))).alias("lift"),
    )


ORACLES = {
    "callees_called_together": (callees_called_together, CALLED_TOGETHER_SQL),
    "call_duration_by_callee": (call_duration_by_callee, CALL_DURATION_SQL),
    "call_records_job": (call_records_job, CALL_RECORDS_SQL),
    "call_inverted_index_job": (call_inverted_index_job, INVERTED_INDEX_SQL),
    "call_pairs_skipped_count": (call_pairs_skipped_count, CALL_SKIPPED_SQL),
    "call_pair_rejects": (call_pair_rejects, CALL_REJECTS_SQL),
    "call_pairs_reversed": (call_pairs_reversed, CALL_REVERSED_SQL),
    "call_index_distinct": (call_index_distinct, CALL_INDEX_DISTINCT_SQL),
    "callee_caller_counts": (callee_caller_counts, CALLEE_COUNTS_SQL),
    "caller_fanout": (caller_fanout, CALLER_FANOUT_SQL),
    "top_callees": (top_callees, TOP_CALLEES_SQL),
    "mutual_call_pairs": (mutual_call_pairs, MUTUAL_PAIRS_SQL),
}
