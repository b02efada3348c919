"""Restarts, concurrent writers, unfinished loops, disorder and other time zones."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.records import from_wall_micros, wall_micros
from tessera.operators import graph, ordered
from tessera.plans import aplogs, links
from tessera.sources.storage import BatchStore
from tessera.sources.text import read_tagged
from tessera.streaming import jobs


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def ranks(df):
    return {r["id"]: round(r["rank"], 9) for r in df.collect()}


def test_changed_graph_of_equal_size_is_not_resumed(spark, scratch):
    v = spark.range(1, 4).select("id")
    first, second = edges(spark, [(1, 2), (2, 3)]), edges(spark, [(2, 1), (3, 2)])
    graph.damped_rank(first, v, store_path=f"{scratch}/state", stop_after=1)
    assert ranks(graph.damped_rank(first, v, store_path=f"{scratch}/state")) == ranks(graph.damped_rank(first, v))
    with pytest.raises(ValueError):
        graph.damped_rank(second, v, store_path=f"{scratch}/state")


def test_restart_job_finds_its_state_after_the_checkpoint_folder_changed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    want = ranks(links.pagerank_restart(spark, root))
    base = spark.sparkContext.getCheckpointDir().rpartition("/")[0]
    states = [n for n in os.listdir(base.removeprefix("file:")) if n.startswith("tessera-pagerank-state")]
    # A later session gets a checkpoint folder of its own below the same base.
    spark.sparkContext.setCheckpointDir(base)
    assert ranks(links.pagerank_restart(spark, root)) == want
    assert states == [n for n in os.listdir(base.removeprefix("file:")) if n.startswith("tessera-pagerank-state")]


def test_rows_of_an_unfinished_batch_do_not_count(spark, scratch):
    rows = spark.range(3)
    store = BatchStore(spark, f"{scratch}/t", rows.schema)
    assert store.read("rows", rows.schema).count() == 0
    with pytest.raises(Exception, match="stopped"):
        store.add({"rows": rows}, rows.where(F.raise_error(F.lit("stopped")).isNull()))
    assert store.read("rows", rows.schema).count() == 0
    store.add({"rows": rows}, rows.limit(1))
    assert store.read("rows", rows.schema).count() == 3


def test_loops_that_do_not_finish_raise(spark):
    chain = edges(spark, [(i, i + 1) for i in range(40)])
    with pytest.raises(RuntimeError):
        graph.connected_components(chain, max_rounds=1)
    assert graph.connected_components(chain).select("component").distinct().count() == 1
    with pytest.raises(RuntimeError):
        graph.pagerank(chain, spark.range(41), max_iterations=2)


def test_wall_clock_arithmetic_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The hour from 02:00 does not exist in that zone on this day.
        t = F.expr("TIMESTAMP_NTZ'2026-03-08 02:30:15.250001'")
        row = spark.range(1).select(from_wall_micros(wall_micros(t)).alias("t"), wall_micros(t).alias("m")).first()
        assert row["t"] == datetime(2026, 3, 8, 2, 30, 15, 250001)
        assert row["m"] == (row["t"] - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_volume_keeps_an_hour_the_zone_skips(spark, scratch):
    at = datetime(2026, 3, 8, 2, 30)
    schema = "line_id long, source_file string, line_offset long, reported_at timestamp_ntz, received_at timestamp_ntz, value string"
    rows = [(1, "aplogs/ap-1/x.log", 0, at - timedelta(hours=1), at, "v"), (1, "aplogs/ap-1/x.log", 0, at - timedelta(hours=1), at, "v")]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/ap_log_lines.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [tuple(r) for r in aplogs.ap_hourly_volume(spark, scratch).collect()] == [("ap-1", datetime(2026, 3, 8, 2), 2, 1, 1)]
        assert [r["delay_seconds"] for r in aplogs.late_log_lines(spark, scratch).collect()] == [3600.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize(("extra", "count"), [(0, 1), (1, 2)])
def test_session_ends_after_more_than_the_gap(spark, extra, count):
    start = datetime(2026, 1, 1, 10, 5)
    rows = [("m", start), ("m", start + timedelta(minutes=30, microseconds=extra))]
    df = spark.createDataFrame(rows, "mac string, t timestamp_ntz")
    for bucket in (3600, 86400):
        assert ordered.sessions(df, "mac", "t", 1800, bucket).count() == count


def test_tagged_folder_names_are_decoded(spark, scratch):
    folder = f"{scratch}/my data+more"
    spark.range(1).select(F.lit("x").alias("value")).write.text(folder)
    assert read_tagged(spark, folder).first()["dataset"] == "my data+more"


def test_windows_of_a_stream_in_many_batches_equal_the_batch_result(spark, scratch, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ap_log_lines.parquet"))
    columns = table.select("line_id", "source_file", "reported_at", "received_at")
    lines = columns.withColumn("part", F.ntile(20).over(Window.orderBy("received_at"))).persist()
    source, schema = f"{scratch}/in", columns.schema
    os.makedirs(source)
    for k in range(20):
        lines.where(F.col("part") == k + 1).drop("part").coalesce(1).write.parquet(f"{source}/{k:02d}")
        if k in (0, 9, 19):  # the stream stops and starts again in between
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
            query = jobs.run_windowed_counts(stream, f"{scratch}/ck", f"{scratch}/out")
            jobs.drain(query)
            jobs.check_none_dropped(query)
    got = sorted(map(tuple, jobs.windowed_counts_published(spark, f"{scratch}/out").collect()))
    assert got == sorted(map(tuple, jobs.windowed_counts_batch(table).collect()))
    final = jobs.run_windowed_counts(spark.readStream.schema(schema).parquet(f"{source}/*"), f"{scratch}/ck2", f"{scratch}/final", final_only=True)
    jobs.drain(final)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/final").collect()} < set(got)
