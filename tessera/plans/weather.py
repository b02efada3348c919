"""Jobs over fixed-width weather records (``weather_lines``) and the station list.

A line is well formed when it has at least 93 characters and characters
88-92 are a sign and four digits, or five digits.  A reading is valid when it
is not the missing sentinel +9999 and its quality code (character 93) is one
of 0, 1, 4, 5, 9.  ``weather_lines`` may hold files loaded twice; queries that
count or average readings treat rows with the same file and offset as one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.records import (
    MISSING_READING,
    READING_PATTERN,
    weather_day,
    weather_number,
    weather_observed_at,
    weather_part,
    weather_station_key,
    weather_well_formed,
)
from tessera.operators import sketches
from tessera.operators.graph import content_digest
from tessera.operators.incremental import IncrementalTable
from tessera.operators.aggregates import max_by_key, sort_by_key
from tessera.operators.places import near_pairs
from tessera.operators.records import filter_valid_readings, parse_weather, weather_rejects
from tessera.session import cut_lineage, scratch_path, stable_dir
from tessera.sources.sinks import write_counts, write_key_value
from tessera.sources.storage import append_unseen
from tessera.sources.text import load_table

# A reading from which a day is hot, in tenths of a degree, and the days that make a heat wave.
HOT_READING = 300
HEAT_WAVE_DAYS = 3

TABLE = "weather_lines"
STATIONS = "weather_stations"


def weather(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def stations(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, STATIONS)


def readings(spark: SparkSession, root: str, distinct_lines: bool = False) -> DataFrame:
    """Typed fields of the well-formed lines; malformed lines are left out."""
    parsed = parse_weather(weather(spark, root), on_error="skip")
    # After parsing, so that the few fields in use are shuffled and not the lines.
    return parsed.dropDuplicates(["source_file", "line_offset"]) if distinct_lines else parsed


def valid_readings(spark: SparkSession, root: str, distinct_lines: bool = False) -> DataFrame:
    valid = readings(spark, root).where("valid")
    return valid.dropDuplicates(["source_file", "line_offset"]) if distinct_lines else valid


# SQL pieces shared by the expected-result queries.
_WELL_FORMED = (
    "length(value) >= 93 AND regexp_full_match(substr(value, 88, 5), '[+-][0-9]{4}|[0-9]{5}')"
)
_READINGS = f"""
SELECT source_file, line_offset, substr(value, 5, 6) AS usaf, substr(value, 11, 5) AS wban,
       substr(value, 5, 6) || '-' || substr(value, 11, 5) AS station_key,
       substr(value, 16, 4) AS year, substr(value, 20, 2) AS month, substr(value, 16, 8) AS day,
       CAST(substr(value, 88, 5) AS INTEGER) AS reading, substr(value, 93, 1) AS quality,
       CAST(substr(value, 88, 5) AS INTEGER) <> 9999 AND substr(value, 93, 1) IN ('0', '1', '4', '5', '9') AS valid
FROM weather_lines WHERE {_WELL_FORMED}
"""
_DISTINCT_READINGS = _READINGS.replace(
    "FROM weather_lines WHERE",
    "FROM (SELECT DISTINCT ON (source_file, line_offset) * FROM weather_lines) WHERE",
)


# -- yearly maximum ----------------------------------------------------------

MAX_TEMPERATURE_SQL = f"""
SELECT year, max(reading) AS max_temperature FROM ({_READINGS}) WHERE valid GROUP BY year
"""


def yearly_maximum(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """``year, max_temperature`` over the valid readings of ``lines``."""
    readings = filter_valid_readings(parse_weather(lines, on_error=on_error))
    return max_by_key(readings, "year", "reading", "max_temperature")


def run_max_temperature_job(lines: DataFrame, output: str, quarantine: str) -> dict:
    """The yearly-maximum job, file to file, setting malformed lines aside.

    Writes ``year<TAB>max_temperature`` lines ordered by year to ``output`` and
    the malformed lines (file, offset, line, reason) to ``quarantine`` as
    parquet.  Returns the result and the malformed line count.
    """
    rejects = weather_rejects(lines)
    rejects.write.mode("errorifexists").parquet(quarantine)
    malformed = lines.sparkSession.read.parquet(quarantine).count()
    result = cut_lineage(yearly_maximum(lines, "skip"))
    write_key_value(sort_by_key(result, "year"), output, "year", "max_temperature")
    write_counts(lines.sparkSession, f"{output}-counts", malformed=malformed)
    return {"result": result, "malformed": malformed}


def max_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima, also written as text (malformed lines quarantined)."""
    out = scratch_path(spark, "max-temperature")
    return run_max_temperature_job(weather(spark, root), f"{out}/result", f"{out}/quarantine")["result"]


def run_max_temperature_strict(lines: DataFrame, output: str) -> DataFrame:
    """Yearly maxima that fail on the first malformed line, naming its file and offset.

    The result is computed and cached before anything is written, so a
    failing run leaves no output.
    """
    result = yearly_maximum(lines, "fail").persist()
    result.count()
    write_key_value(sort_by_key(result, "year"), output, "year", "max_temperature")
    return result


def max_temperature_strict(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima; the job fails if any line is malformed."""
    return yearly_maximum(weather(spark, root), "fail")


# -- per-line views ----------------------------------------------------------

WEATHER_READINGS_SQL = f"""
SELECT source_file, line_offset, substr(value, 5, 6) AS usaf, substr(value, 11, 5) AS wban,
       try_strptime(substr(value, 16, 12), '%Y%m%d%H%M') AS observed_at,
       substr(value, 16, 4) AS year, CAST(substr(value, 88, 5) AS INTEGER) AS reading,
       substr(value, 93, 1) AS quality,
       CAST(substr(value, 88, 5) AS INTEGER) <> 9999 AND substr(value, 93, 1) IN ('0', '1', '4', '5', '9') AS valid
FROM weather_lines WHERE {_WELL_FORMED} AND regexp_full_match(substr(value, 16, 12), '[0-9]{{12}}')
UNION ALL
SELECT source_file, line_offset, substr(value, 5, 6), substr(value, 11, 5), NULL,
       substr(value, 16, 4), CAST(substr(value, 88, 5) AS INTEGER), substr(value, 93, 1),
       CAST(substr(value, 88, 5) AS INTEGER) <> 9999 AND substr(value, 93, 1) IN ('0', '1', '4', '5', '9')
FROM weather_lines WHERE {_WELL_FORMED} AND NOT regexp_full_match(substr(value, 16, 12), '[0-9]{{12}}')
"""


def weather_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every well-formed line, with a validity flag."""
    return readings(spark, root).select(
        "source_file", "line_offset", "usaf", "wban", "observed_at", "year", "reading", "quality", "valid"
    )


WEATHER_LINE_REJECTS_SQL = f"""
SELECT source_file, line_offset, value,
       CASE WHEN value IS NULL OR length(value) < 93 THEN 'short' ELSE 'bad_reading' END AS reason
FROM weather_lines WHERE NOT coalesce({_WELL_FORMED}, false)
"""


def weather_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines with reason 'short' or 'bad_reading'."""
    return weather_rejects(weather(spark, root))


# -- yearly statistics -------------------------------------------------------

MIN_TEMPERATURE_SQL = f"""
SELECT year, min(reading) AS min_temperature FROM ({_READINGS}) WHERE valid GROUP BY year
"""


def min_temperature_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Lowest valid reading per year."""
    return valid_readings(spark, root).groupBy("year").agg(F.min("reading").alias("min_temperature"))


TEMPERATURE_STATS_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS readings, min(reading) AS min_temperature,
       max(reading) AS max_temperature, avg(reading) AS mean_temperature
FROM ({_DISTINCT_READINGS}) WHERE valid GROUP BY year
"""


def temperature_stats_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max and mean of valid readings per year, twice-loaded lines once."""
    r = valid_readings(spark, root, distinct_lines=True)
    return r.groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("reading").alias("min_temperature"),
        F.max("reading").alias("max_temperature"),
        F.avg("reading").alias("mean_temperature"),
    )


APPROX_QUANTILES_ACCURACY = 2000


def approx_temperature_quantiles_per_year(spark: SparkSession, root: str) -> DataFrame:
    """10th, 50th and 90th percentile of valid readings per year (rank error ~0.05%)."""
    q = sketches.approx_quantiles("reading", [0.1, 0.5, 0.9], APPROX_QUANTILES_ACCURACY)
    r = valid_readings(spark, root).groupBy("year").agg(q.alias("q"))
    return r.select("year", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


READING_QUALITY_SQL = f"""
SELECT year, quality, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE reading = 9999) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid
FROM ({_READINGS}) GROUP BY year, quality
"""


def reading_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per year and quality code: well-formed lines, sentinel readings, valid readings."""
    r = readings(spark, root)
    return r.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reading") == 9999).cast("bigint").alias("missing"),
        F.count_if("valid").cast("bigint").alias("valid"),
    )


# -- per-station statistics --------------------------------------------------

MAX_PER_STATION_YEAR_SQL = f"""
SELECT station_key, year, max(reading) AS max_temperature FROM ({_READINGS}) WHERE valid
GROUP BY station_key, year
"""


def max_temperature_per_station_year(spark: SparkSession, root: str) -> DataFrame:
    """Highest valid reading of each station in each year."""
    r = valid_readings(spark, root)
    return r.groupBy("station_key", "year").agg(F.max("reading").alias("max_temperature"))


YEARLY_HOTTEST_SQL = f"""
WITH s AS ({MAX_PER_STATION_YEAR_SQL}), y AS (SELECT year, max(max_temperature) AS m FROM s GROUP BY year)
SELECT s.year, s.station_key, s.max_temperature FROM s JOIN y ON s.year = y.year AND s.max_temperature = y.m
"""


def yearly_hottest_stations(spark: SparkSession, root: str) -> DataFrame:
    """For each year the station(s) holding the year's highest valid reading.

    Readings are first reduced to one maximum per station and year (partial
    aggregation), so the join works on that small table, not on the readings.
    """
    per_station = max_temperature_per_station_year(spark, root)
    yearly = per_station.groupBy("year").agg(F.max("max_temperature").alias("__m"))
    best = per_station.join(yearly, "year").where(F.col("max_temperature") == F.col("__m"))
    return best.select("year", "station_key", "max_temperature")


MONTHLY_MEAN_SQL = f"""
SELECT station_key, year, month, CAST(count(*) AS BIGINT) AS readings, avg(reading) AS mean_temperature
FROM ({_DISTINCT_READINGS}) WHERE valid GROUP BY station_key, year, month
"""


def monthly_mean_temperature_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid reading per station and calendar month, twice-loaded lines once."""
    r = valid_readings(spark, root, distinct_lines=True)
    return r.groupBy("station_key", "year", "month").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("mean_temperature")
    )


MAX_BY_COUNTRY_YEAR_SQL = f"""
SELECT w.country, r.year, max(r.reading) AS max_temperature
FROM ({_READINGS}) r LEFT JOIN weather_stations w ON w.station_key = r.station_key
WHERE r.valid GROUP BY w.country, r.year
"""


def max_temperature_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Highest valid reading per station country and year (NULL country for unlisted)."""
    per_station = max_temperature_per_station_year(spark, root)
    st = stations(spark, root).select("station_key", "country")
    joined = per_station.join(st, "station_key", "left")
    return joined.groupBy("country", "year").agg(F.max("max_temperature").alias("max_temperature"))


MAX_ALL_LEVELS_SQL = f"""
SELECT year, 'station' AS level, country, station_key, max_temperature
FROM ({MAX_PER_STATION_YEAR_SQL}) LEFT JOIN weather_stations USING (station_key)
UNION ALL SELECT year, 'country', country, NULL, max_temperature FROM ({MAX_BY_COUNTRY_YEAR_SQL})
UNION ALL SELECT year, 'world', NULL, NULL, max_temperature FROM ({MAX_TEMPERATURE_SQL})
"""


def max_temperature_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Yearly maxima of every station, every country and the world, in one pass.

    ``level`` tells the row of stations without a country from the world's.
    """
    listed = stations(spark, root).select("station_key", "country")
    placed = max_temperature_per_station_year(spark, root).join(listed, "station_key", "left")
    year, country, station = F.col("year"), F.col("country"), F.col("station_key")
    level = F.when(F.grouping("station_key") == 0, "station").when(F.grouping("country") == 0, "country").otherwise("world")
    levels = placed.groupingSets([[year, country, station], [year, country], [year]], year, country, station)
    maxima = levels.agg(level.alias("level"), F.max("max_temperature").alias("max_temperature"))
    return maxima.select("year", "level", "country", "station_key", "max_temperature")


NEARBY_MAXIMA_SQL = f"""
WITH m AS ({MAX_PER_STATION_YEAR_SQL}),
s AS (SELECT station_key, radians(lat) AS lat, radians(lon) AS lon FROM weather_stations
      WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
p AS (SELECT a.station_key, b.station_key AS near FROM s a JOIN s b ON a.station_key <> b.station_key AND
      2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) <= 100)
SELECT m.station_key, m.year, any_value(m.max_temperature) AS max_temperature, count(p.near) AS near_stations,
       count(n.station_key) AS near_reporting, max(n.max_temperature) AS near_max_temperature
FROM m JOIN s USING (station_key) LEFT JOIN p USING (station_key) LEFT JOIN m n ON n.station_key = p.near AND n.year = m.year
GROUP BY m.station_key, m.year
"""


def nearby_station_maxima(spark: SparkSession, root: str, km: float = 100.0) -> DataFrame:
    """Each station's yearly maximum beside the highest of all stations within ``km``."""
    listed = stations(spark, root).select("station_key", "lat", "lon")
    pairs = cut_lineage(near_pairs(listed, km, "station_key"))
    around = pairs.groupBy("station_key").agg(F.count(F.lit(1)).alias("near_stations"))
    maxima = cut_lineage(max_temperature_per_station_year(spark, root))
    # The other stations' maxima go to their neighbours; years in which only those report fall out below.
    heard = maxima.withColumnRenamed("station_key", "near").join(pairs, "near").groupBy("station_key", "year").agg(
        F.count(F.lit(1)).alias("near_reporting"), F.max("max_temperature").alias("near_max_temperature")
    )
    located = listed.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select("station_key")
    joined = maxima.join(located, "station_key").join(around, "station_key", "left").join(heard, ["station_key", "year"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("near_stations", "near_reporting")]
    return joined.select("station_key", "year", "max_temperature", *counts, "near_max_temperature")


STATION_COVERAGE_SQL = f"""
WITH v AS (SELECT station_key, min(year) AS first_year, max(year) AS last_year,
                  CAST(count(DISTINCT year) AS BIGINT) AS years
           FROM ({_READINGS}) WHERE valid GROUP BY station_key)
SELECT coalesce(v.station_key, s.station_key) AS station_key, s.station_key IS NOT NULL AS listed,
       v.first_year, v.last_year, coalesce(v.years, 0) AS years
FROM v FULL OUTER JOIN (SELECT station_key FROM weather_stations) s ON v.station_key = s.station_key
"""


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Years with valid readings per station, and whether the station is listed."""
    years = valid_readings(spark, root).select("station_key", "year").distinct()
    cov = years.groupBy("station_key").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("years")
    )
    listed = stations(spark, root).select("station_key", F.lit(True).alias("__listed"))
    j = cov.join(listed, "station_key", "full_outer")
    return j.select(
        "station_key",
        F.coalesce(F.col("__listed"), F.lit(False)).alias("listed"),
        "first_year",
        "last_year",
        F.coalesce(F.col("years"), F.lit(0)).cast("bigint").alias("years"),
    )


DAILY_RANGE_SQL = f"""
SELECT station_key, day, max(reading) AS max_temperature, min(reading) AS min_temperature,
       max(reading) - min(reading) AS spread, CAST(count(*) AS BIGINT) AS readings
FROM ({_READINGS}) WHERE valid GROUP BY station_key, day
"""


def daily_temperature_range(spark: SparkSession, root: str) -> DataFrame:
    """Highest, lowest and spread of valid readings per station and day."""
    r = valid_readings(spark, root)
    g = r.groupBy("station_key", "day").agg(
        F.max("reading").alias("max_temperature"),
        F.min("reading").alias("min_temperature"),
        F.count(F.lit(1)).alias("readings"),
    )
    return g.select(
        "station_key",
        "day",
        "max_temperature",
        "min_temperature",
        (F.col("max_temperature") - F.col("min_temperature")).alias("spread"),
        "readings",
    )


TREND_SQL = f"""
WITH y AS (
  SELECT station_key, CAST(year AS INTEGER) AS yr, avg(reading) AS m
  FROM ({_DISTINCT_READINGS}) WHERE valid AND regexp_full_match(year, '[0-9]{{4}}')
  GROUP BY station_key, year
)
SELECT station_key, CAST(count(*) AS BIGINT) AS years, regr_slope(m, yr) AS slope
FROM y GROUP BY station_key HAVING count(*) >= 10
"""


def station_temperature_trend(spark: SparkSession, root: str, min_years: int = 10) -> DataFrame:
    """Least-squares slope of each station's yearly mean reading, per year."""
    r = valid_readings(spark, root, distinct_lines=True).where(F.col("year").rlike("^[0-9]{4}\\z"))
    yearly = r.groupBy("station_key", "year").agg(F.avg("reading").alias("m"))
    yearly = yearly.withColumn("yr", F.col("year").cast("int"))
    trend = yearly.groupBy("station_key").agg(
        F.count(F.lit(1)).alias("years"), F.regr_slope("m", "yr").alias("slope")
    )
    return trend.where(F.col("years") >= min_years)


# -- anomaly model -----------------------------------------------------------

# Modified z-score of Iglewicz and Hoaglin: 0.6745 * (x - median) / MAD, with
# readings above 3.5 flagged.  Median and MAD are robust to the outliers the
# model is meant to find.
MAD_SCALE = 0.6745
ANOMALY_THRESHOLD = 3.5
MIN_MODEL_READINGS = 10


def seasonal_model(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station and calendar month: reading count, median and median absolute deviation."""
    med = valid.groupBy("station_key", "month").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("reading", 0.5, accuracy).alias("median")
    )
    dev = valid.join(med, ["station_key", "month"]).select(
        "station_key", "month", F.abs(F.col("reading") - F.col("median")).alias("d")
    )
    mad = dev.groupBy("station_key", "month").agg(F.percentile_approx("d", 0.5, accuracy).alias("mad"))
    return med.join(mad, ["station_key", "month"])


def temperature_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings scored against their station's normal range for the month.

    The model is learnt from each station's own distinct valid readings per
    calendar month; a reading is an anomaly when its modified z-score exceeds
    3.5 and the month has at least 10 readings.  Station name and country come
    from the station list (NULL for unlisted stations).
    """
    valid = valid_readings(spark, root, distinct_lines=True)
    model = seasonal_model(valid)
    scored = valid.join(model, ["station_key", "month"])
    z = F.when(F.col("mad") > 0, F.lit(MAD_SCALE) * (F.col("reading") - F.col("median")) / F.col("mad"))
    st = stations(spark, root).select("station_key", "name", "country")
    out = scored.join(st, "station_key", "left").select(
        "source_file",
        "line_offset",
        "station_key",
        "name",
        "country",
        "observed_at",
        "month",
        "reading",
        F.col("n").alias("model_readings"),
        F.col("median").alias("normal_median"),
        F.col("mad").alias("normal_mad"),
        z.alias("z_score"),
        F.coalesce(
            (F.col("n") >= MIN_MODEL_READINGS) & (F.abs(z) > ANOMALY_THRESHOLD), F.lit(False)
        ).alias("anomaly"),
    )
    return out


REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def max_temperature_store(spark: SparkSession, path: str) -> IncrementalTable:
    """Stored yearly maxima over all batches; bad lines quarantined."""
    schema = T.StructType(
        [T.StructField("year", T.StringType()), T.StructField("max_temperature", T.IntegerType())]
    )
    return IncrementalTable(
        spark,
        path,
        schema,
        lambda batch: yearly_maximum(batch, "skip"),
        lambda parts: max_by_key(parts, "year", "max_temperature", "max_temperature"),
        side_outputs={"quarantine": (REJECT_SCHEMA, weather_rejects)},
    )


# -- dry air and heat ---------------------------------------------------------

DEW_POINT_SPREAD_SQL = """
WITH r AS (
  SELECT DISTINCT ON (source_file, line_offset) substr(value, 5, 6) || '-' || substr(value, 11, 5) AS station_key,
         substr(value, 16, 8) AS day,
         CAST(substr(value, 88, 5) AS INTEGER) AS air, CAST(substr(value, 94, 5) AS INTEGER) AS dew
  FROM weather_lines
  WHERE length(value) >= 98 AND substr(value, 93, 1) IN ('0', '1', '4', '5', '9')
    AND regexp_full_match(substr(value, 88, 5), '[+-][0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substr(value, 94, 5), '[+-][0-9]{4}|[0-9]{5}')
)
SELECT station_key, day, CAST(count(*) AS BIGINT) AS readings, min(air - dew) AS min_spread,
       max(air - dew) AS max_spread, avg(air - dew) AS mean_spread
FROM r WHERE air <> 9999 AND dew <> 9999 GROUP BY station_key, day
"""


def station_dew_point_spread(spark: SparkSession, root: str) -> DataFrame:
    """How far the dew point lies below the air temperature, per station and day.

    Counts lines whose air temperature is valid and whose dew point is
    readable and not missing; spreads are in tenths of a degree.
    """
    dew_point = weather_part("value", "dew_point")
    lines = weather(spark, root).where((F.length("value") >= 98) & dew_point.rlike(READING_PATTERN))
    counted = parse_weather(lines.withColumn("dew_point", dew_point.cast("int")), on_error="skip").where(
        F.col("valid") & (F.col("dew_point") != MISSING_READING)
    )
    spread = (F.col("reading") - F.col("dew_point")).alias("spread")
    once = counted.select("source_file", "line_offset", "station_key", "day", spread).dropDuplicates(
        ["source_file", "line_offset"]
    )
    return once.groupBy("station_key", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.avg("spread").alias("mean_spread"),
    )


HEAT_WAVES_SQL = f"""
WITH hot AS (
  SELECT station_key, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS date, max(reading) AS peak
  FROM ({_READINGS}) WHERE valid AND reading >= 300 AND regexp_full_match(day, '[0-9]{{8}}')
  GROUP BY 1, 2 HAVING date IS NOT NULL
), runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY station_key ORDER BY date) AS INTEGER) AS run FROM hot
)
SELECT station_key, min(date) AS first_day, max(date) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(peak) AS peak_temperature
FROM runs GROUP BY station_key, run HAVING count(*) >= 3
"""


def heat_waves(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least three hot days in a row at each station.

    Readings are reduced to one row per station and hot day first, so the
    window that numbers a station's days never holds more than its calendar.
    """
    lines = weather(spark, root).withColumn("date", weather_day("value"))
    hot = parse_weather(lines, on_error="skip").where(
        F.col("valid") & (F.col("reading") >= HOT_READING) & F.col("date").isNotNull()
    )
    days = hot.groupBy("station_key", "date").agg(F.max("reading").alias("peak"))
    place = F.row_number().over(Window.partitionBy("station_key").orderBy("date"))
    # Days in a row keep the same distance to their place in the station's list.
    runs = days.withColumn("run", F.date_sub("date", place)).groupBy("station_key", "run").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("peak").alias("peak_temperature"),
    )
    return runs.where(F.col("days") >= HEAT_WAVE_DAYS).drop("run")


# -- the typed archive --------------------------------------------------------

# Measured fields with the value that stands for a missing one.
ARCHIVE_NUMBERS = {
    "latitude": 99999,
    "longitude": 999999,
    "elevation": 9999,
    "temperature": 9999,
    "dew_point": 9999,
    "pressure": 99999,
}
ARCHIVE_COLUMNS = [
    "source_file", "line_offset", "station_key", "observed_at", "latitude", "longitude", "elevation",
    "temperature", "quality", "dew_point", "pressure",
]


def _archive_number_sql(name: str, start: int, length: int, missing: int) -> str:
    text = f"substr(value, {start}, {length})"
    return (
        f"nullif(CASE WHEN length({text}) = {length} AND regexp_full_match({text}, '[+-]?[0-9]+')"
        f" THEN CAST({text} AS INTEGER) END, {missing}) AS {name}"
    )


WEATHER_ARCHIVE_SQL = f"""
SELECT source_file, line_offset, substr(value, 5, 6) || '-' || substr(value, 11, 5) AS station_key,
       CASE WHEN regexp_full_match(substr(value, 16, 12), '[0-9]{{12}}')
            THEN try_strptime(substr(value, 16, 12), '%Y%m%d%H%M') END AS observed_at,
       {_archive_number_sql("latitude", 29, 6, 99999)}, {_archive_number_sql("longitude", 35, 7, 999999)},
       {_archive_number_sql("elevation", 47, 5, 9999)}, {_archive_number_sql("temperature", 88, 5, 9999)},
       substr(value, 93, 1) AS quality,
       {_archive_number_sql("dew_point", 94, 5, 9999)}, {_archive_number_sql("pressure", 100, 5, 99999)}
FROM (SELECT DISTINCT ON (source_file, line_offset) * FROM weather_lines) WHERE {_WELL_FORMED}
"""


def archived_records(lines: DataFrame) -> DataFrame:
    """``ARCHIVE_COLUMNS`` of every well-formed line, and the ``year`` that it is filed under (0 if unreal)."""
    field = {"temperature": "reading"}
    numbers = {n: weather_number("value", field.get(n, n), missing) for n, missing in ARCHIVE_NUMBERS.items()}
    typed = lines.where(weather_well_formed("value")).select(
        "source_file",
        "line_offset",
        weather_station_key("value").alias("station_key"),
        weather_observed_at("value").alias("observed_at"),
        weather_part("value", "quality").alias("quality"),
        *[number.alias(n) for n, number in numbers.items()],
    )
    return typed.select(*ARCHIVE_COLUMNS, F.coalesce(F.year("observed_at"), F.lit(0)).alias("year"))


def run_weather_archive_job(lines: DataFrame, archive: str) -> DataFrame:
    """Add ``lines`` to the archive, partitioned by year, and return it; each line enters once.

    Unreadable lines go to ``rejects`` beside the records, with file and
    offset.  A repeated run adds nothing; one that failed half-way is completed.
    """
    place = ["source_file", "line_offset"]
    rejects = lines.where(~weather_well_formed("value")).select(*place, "value")
    append_unseen(rejects, f"{archive}/rejects", place)
    return append_unseen(archived_records(lines), f"{archive}/records", place, partition="year")


def weather_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """The weather lines as a typed archive partitioned by year, written and read back.

    The archive's folder is named after the lines, so a repeated run finds it.
    """
    lines = weather(spark, root)
    name = hashlib.sha1(content_digest(lines.select("source_file", "line_offset", "value")).encode()).hexdigest()[:16]
    return run_weather_archive_job(lines, f"{stable_dir(spark)}/weather-archive-{name}").select(ARCHIVE_COLUMNS)


ORACLES = {
    "weather_archive_job": (weather_archive_job, WEATHER_ARCHIVE_SQL),
    "max_temperature_all_levels": (max_temperature_all_levels, MAX_ALL_LEVELS_SQL),
    "nearby_station_maxima": (nearby_station_maxima, NEARBY_MAXIMA_SQL),
    "station_dew_point_spread": (station_dew_point_spread, DEW_POINT_SPREAD_SQL),
    "heat_waves": (heat_waves, HEAT_WAVES_SQL),
    "max_temperature_job": (max_temperature_job, MAX_TEMPERATURE_SQL),
    "weather_readings": (weather_readings, WEATHER_READINGS_SQL),
    "weather_line_rejects": (weather_line_rejects, WEATHER_LINE_REJECTS_SQL),
    "min_temperature_per_year": (min_temperature_per_year, MIN_TEMPERATURE_SQL),
    "temperature_stats_per_year": (temperature_stats_per_year, TEMPERATURE_STATS_SQL),
    "reading_quality_report": (reading_quality_report, READING_QUALITY_SQL),
    "max_temperature_per_station_year": (max_temperature_per_station_year, MAX_PER_STATION_YEAR_SQL),
    "yearly_hottest_stations": (yearly_hottest_stations, YEARLY_HOTTEST_SQL),
    "monthly_mean_temperature_per_station": (monthly_mean_temperature_per_station, MONTHLY_MEAN_SQL),
    "max_temperature_by_country_year": (max_temperature_by_country_year, MAX_BY_COUNTRY_YEAR_SQL),
    "station_coverage": (station_coverage, STATION_COVERAGE_SQL),
    "daily_temperature_range": (daily_temperature_range, DAILY_RANGE_SQL),
    "station_temperature_trend": (station_temperature_trend, TREND_SQL),
}
