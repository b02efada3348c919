"""Operators over positional records: fixed-width weather lines and delimited
lines (access-point logs, call pairs, edges and ranks)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.records import (
    ACCEPTED_QUALITY,
    MAC_PATTERN,
    MISSING_READING,
    READING_PATTERN,
    WEATHER_LAYOUT,
    edge_endpoints,
    edge_fields,
    edge_reject_reason,
    rank_value,
    weather_observed_at,
    weather_reject_reason,
    weather_station_key,
)
from tessera.functions.text import field, field_count, has_min_fields, positive_bigint, split_fields


def _location(df: DataFrame) -> Column:
    if "source_file" in df.columns and "line_offset" in df.columns:
        return F.concat(
            F.lit(" in "), F.col("source_file"), F.lit(" at offset "), F.col("line_offset").cast("string")
        )
    return F.lit("")


def fail_on(df: DataFrame, bad: Column, what: str) -> DataFrame:
    """Keep ``df`` unchanged but make the job fail on the first row where ``bad``.

    The check is a filter, so the optimizer cannot prune it away.
    """
    message = F.concat(F.lit(f"{what}"), _location(df))
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(message)).otherwise(F.lit(True)))


def parse_fixed_width(
    df: DataFrame,
    layout: dict[str, tuple[int, int, str]],
    on_error: str = "fail",
    col: str = "value",
    patterns: dict[str, str] | None = None,
    what: str = "fixed-width line",
) -> DataFrame:
    """Typed columns cut from fixed positions of each line.

    ``layout`` maps a column name to ``(start, length, type)`` with 1-based
    ``start``; ``type`` is a Spark SQL type name.  A line is well formed when
    it is long enough for every field, each field matching its pattern in
    ``patterns`` (if any) and converting to its type; integers may carry a
    sign.  ``on_error='fail'`` ends the job on the first malformed line,
    naming its file and offset when the rows carry them; ``'skip'`` drops it.
    ``what`` names the line in that error.
    """
    v = F.col(col)
    needed = max(start + length - 1 for start, length, _ in layout.values())
    ok = F.length(v) >= needed
    cols = []
    for name, (start, length, typ) in layout.items():
        text = F.substring(v, start, length)
        if patterns and name in patterns:
            ok = ok & text.rlike(patterns[name])
        value = text if typ == "string" else text.try_cast(typ)
        if typ != "string":
            ok = ok & value.isNotNull() & text.rlike("^\\S")
        cols.append((name, value))
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "fail":
        checked = fail_on(df, ~ok, f"malformed {what}")
    elif on_error == "skip":
        checked = df.where(ok)
    else:
        raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")
    return checked.select(*[c for c in df.columns if c != col], *[c.alias(n) for n, c in cols])


def parse_weather(df: DataFrame, on_error: str = "fail", col: str = "value") -> DataFrame:
    """Typed fields of fixed-width weather lines.

    Adds ``usaf, wban, station_key, year, month, day, observed_at, reading,
    quality, valid``.  ``on_error`` decides what a malformed line (NULL, shorter
    than 93 characters, or a reading that is not a sign and four digits or five
    digits) does: ``'fail'`` ends the job naming the line's file and offset,
    ``'skip'`` drops it.
    """
    # Names of their own keep the cut fields apart from the other columns of ``df``.
    part = {name: f"__{name}" for name in ("usaf", "wban", "year", "month", "date", "reading", "quality")}
    layout = {own: (*WEATHER_LAYOUT[name], "string") for name, own in part.items()}
    lines = df.withColumn("__line", F.col(col))
    cut = parse_fixed_width(lines, layout, on_error, col, {part["reading"]: READING_PATTERN}, "weather line")
    reading = F.col(part["reading"]).cast("int")
    return cut.select(
        *[c for c in df.columns if c != col],
        F.col(part["usaf"]).alias("usaf"),
        F.col(part["wban"]).alias("wban"),
        weather_station_key("__line").alias("station_key"),
        F.col(part["year"]).alias("year"),
        F.col(part["month"]).alias("month"),
        F.col(part["date"]).alias("day"),
        weather_observed_at("__line").alias("observed_at"),
        reading.alias("reading"),
        F.col(part["quality"]).alias("quality"),
        filter_valid_expr(reading, F.col(part["quality"])).alias("valid"),
    )


def filter_valid_expr(
    reading: Column, quality: Column, missing: int = MISSING_READING, accepted=ACCEPTED_QUALITY
) -> Column:
    return F.coalesce((reading != F.lit(missing)) & quality.isin(*accepted), F.lit(False))


def filter_valid_readings(
    df: DataFrame,
    value: str = "reading",
    quality: str = "quality",
    missing: int = MISSING_READING,
    accepted: str | tuple[str, ...] = ACCEPTED_QUALITY,
) -> DataFrame:
    """Rows whose reading is not the sentinel and whose quality code is accepted."""
    codes = tuple(accepted)
    return df.where(filter_valid_expr(F.col(value), F.col(quality), missing, codes))


def weather_rejects(df: DataFrame, col: str = "value") -> DataFrame:
    """Malformed weather lines with ``reason`` 'short' or 'bad_reading'."""
    reason = weather_reject_reason(F.col(col))
    return df.select("source_file", "line_offset", col, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def skip_malformed(df: DataFrame, min_fields: int, sep: str = " ", col: str = "value") -> DataFrame:
    """Rows whose line has at least ``min_fields`` fields; never fails."""
    return df.where(has_min_fields(F.col(col), min_fields, sep))


def malformed(df: DataFrame, min_fields: int, sep: str = " ", col: str = "value") -> DataFrame:
    """The rows ``skip_malformed`` drops."""
    return df.where(~has_min_fields(F.col(col), min_fields, sep))


def project_fields(
    df: DataFrame, fields: dict[str, int], sep: str = " ", col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Named columns from 1-based field positions of each line, beside the columns in ``keep``."""
    parts = F.col("__parts")
    return df.withColumn("__parts", split_fields(F.col(col), sep)).select(
        *keep, *[field(parts, pos).alias(name) for name, pos in fields.items()]
    )


def reverse_pairs(df: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """Re-key each pair by its second element: ``key, value``."""
    return df.select(F.col(target).alias("key"), F.col(source).alias("value"))


# Field positions of an access-point log line.
LOG_FIELDS = {"month": 1, "time": 2, "ap": 3, "mac": 7, "event": 8}
LOG_MIN_FIELDS = 7


def parse_log_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Well-formed log lines (at least seven single-space fields) with typed fields.

    Adds ``month, time, ap, raw_mac, event`` and ``mac``, the lower-cased
    seventh field when it is a MAC address (else NULL).
    """
    fields = {"month": 1, "time": 2, "ap": 3, "raw_mac": 7, "event": 8}
    kept = project_fields(skip_malformed(df, LOG_MIN_FIELDS, col=col), fields, col=col, keep=df.columns)
    mac = F.lower("raw_mac")
    return kept.withColumn("mac", F.when(mac.rlike(MAC_PATTERN), mac))


def parse_call_pairs(df: DataFrame, col: str = "value") -> DataFrame:
    """Call lines with at least two single-space fields: adds ``caller, callee``."""
    return project_fields(skip_malformed(df, 2, col=col), {"caller": 1, "callee": 2}, col=col, keep=df.columns)


def parse_edges(df: DataFrame, col: str = "value") -> DataFrame:
    """Valid edge lines with typed ``src, dst`` (positive 64-bit ids)."""
    with_parts = df.withColumn("__parts", edge_fields(F.col(col)))
    src, dst = edge_endpoints(F.col("__parts"))
    typed = with_parts.select(*df.columns, src.alias("src"), dst.alias("dst"))
    return typed.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def edge_rejects(df: DataFrame, col: str = "value") -> DataFrame:
    """Invalid edge lines with ``reason`` 'too_few_fields' or 'not_a_number'."""
    reason = edge_reject_reason(edge_fields(F.col(col)))
    return df.select("source_file", "line_offset", col, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def parse_start_ranks(df: DataFrame, col: str = "value") -> DataFrame:
    """Readable start-rank lines: adds ``id`` (positive BIGINT) and ``rank`` (DOUBLE)."""
    with_parts = df.withColumn("__parts", edge_fields(F.col(col)))
    p = F.col("__parts")
    typed = with_parts.select(
        *df.columns,
        F.when(field_count(p) >= 2, positive_bigint(field(p, 1))).alias("id"),
        F.when(field_count(p) >= 2, rank_value(p)).alias("rank"),
    )
    return typed.where(F.col("id").isNotNull() & F.col("rank").isNotNull())


def start_rank_rejects(df: DataFrame, col: str = "value") -> DataFrame:
    """Start-rank lines unusable as a starting rank, with ``reason``.

    'unreadable', else 'repeated_id' (every line of an id read more than once),
    else 'bad_rank' for a negative rank.
    """
    with_parts = df.withColumn("__parts", edge_fields(F.col(col)))
    p = F.col("__parts")
    typed = with_parts.select(
        "source_file",
        "line_offset",
        col,
        F.when(field_count(p) >= 2, positive_bigint(field(p, 1))).alias("id"),
        F.when(field_count(p) >= 2, rank_value(p)).alias("rank"),
    )
    readable = F.col("id").isNotNull() & F.col("rank").isNotNull()
    typed = typed.withColumn("__readable", readable)
    repeats = (
        typed.where("__readable").groupBy("id").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    )
    marked = typed.join(repeats, "id", "left")
    reason = (
        F.when(~F.col("__readable"), F.lit("unreadable"))
        .when(F.col("__n").isNotNull(), F.lit("repeated_id"))
        .when(F.col("rank") < 0, F.lit("bad_rank"))
    )
    return marked.select("source_file", "line_offset", col, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def usable_start_ranks(df: DataFrame, col: str = "value") -> DataFrame:
    """Start ranks that can seed a rank run: readable, id read once, rank >= 0."""
    ranks = parse_start_ranks(df, col)
    counts = ranks.groupBy("id").agg(F.count(F.lit(1)).alias("__n"), F.first("rank").alias("rank"))
    return counts.where((F.col("__n") == 1) & (F.col("rank") >= 0)).select("id", "rank")
