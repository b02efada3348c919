"""Streaming jobs: results equal the batch jobs, across stops and restarts."""

import os
from datetime import datetime, timedelta

from pyspark.sql import types as T

from tessera.operators import text as textops
from tessera.streaming import jobs

LINES = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_offset", T.LongType()),
     T.StructField("value", T.StringType())]
)


def add_file(spark, folder, name, values):
    rows = [(name, i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_word_count_stream_survives_restart(spark, scratch):
    src, ck, out = (os.path.join(scratch, x) for x in ("in", "ck", "out"))
    os.makedirs(src)
    add_file(spark, src, "f1", ["a b a", "c"])
    stream = jobs.read_stream(spark, src + "/*", LINES, files_per_batch=1)
    jobs.drain(jobs.run_word_count(stream, ck, out))
    add_file(spark, src, "f2", ["a  d", ""])
    add_file(spark, src, "f3", ["b"])
    stream = jobs.read_stream(spark, src + "/*", LINES, files_per_batch=1)
    jobs.drain(jobs.run_word_count(stream, ck, out))
    # A third start with nothing new changes nothing.
    jobs.drain(jobs.run_word_count(jobs.read_stream(spark, src + "/*", LINES), ck, out))
    got = dict(jobs.word_counts_published(spark, out).collect())
    assert got == {"a": 3, "b": 2, "c": 1, "d": 1}


def test_log_extraction_stream_exactly_once(spark, scratch):
    schema = T.StructType([T.StructField("value", T.StringType())])
    src, ck, out, cnt = (os.path.join(scratch, x) for x in ("in", "ck", "rows", "skipped"))
    os.makedirs(src)
    spark.createDataFrame([("Apr 1 ap1 r w STA m1",), ("short",)], schema).write.parquet(os.path.join(src, "a"))
    for q in jobs.run_log_extraction(jobs.read_stream(spark, src + "/*", schema), ck, out, cnt):
        jobs.drain(q)
    spark.createDataFrame([("Apr 1 ap1 r w STA m1",), ("",)], schema).write.parquet(os.path.join(src, "b"))
    for q in jobs.run_log_extraction(jobs.read_stream(spark, src + "/*", schema), ck, out, cnt):
        jobs.drain(q)
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert rows == [("Apr", "1", "m1"), ("Apr", "1", "m1")]
    assert jobs.skipped_published(spark, cnt).first()[0] == 2


def test_replayed_batch_changes_nothing(spark, scratch):
    out = os.path.join(scratch, "log")
    assert jobs.word_counts_published(spark, out).count() == 0
    first, second = (spark.createDataFrame(rows, "word string, count bigint") for rows in ([("x", 1), ("y", 1)], [("x", 2)]))
    for batch_id, updates in ((0, first), (1, second), (1, second)):
        jobs.publish(updates, batch_id, out)
    assert dict(jobs.word_counts_published(spark, out).collect()) == {"x": 2, "y": 1}


def test_windowed_counts_stream_equals_batch(spark, scratch, data_dir):
    table = os.path.join(data_dir, "sf0.001", "ap_log_lines.parquet")
    out, ck = os.path.join(scratch, "w"), os.path.join(scratch, "ck")
    jobs.drain(jobs.run_windowed_counts(jobs.read_stream(spark, table), ck, out))
    got = sorted(map(tuple, jobs.windowed_counts_published(spark, out).collect()))
    want = sorted(map(tuple, jobs.windowed_counts_batch(spark.read.parquet(table)).collect()))
    assert got == want


def test_word_count_stream_on_table(spark, data_dir):
    from tessera.plans import streams

    root = os.path.join(data_dir, "sf0.001")
    got = sorted(map(tuple, streams.word_count_stream(spark, root).collect()))
    want = sorted(map(tuple, textops.word_count(spark.read.parquet(f"{root}/corpus_lines.parquet")).collect()))
    assert got == want


def test_final_windows_survive_a_restart_and_end_with_the_table(spark, scratch, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ap_log_lines.parquet"))
    src, out, ck, ending = (os.path.join(scratch, x) for x in ("in", "w", "ck", "ending"))
    half = table.approxQuantile("line_offset", [0.5], 0.0)[0]

    def start():
        lines = jobs.read_stream(spark, src, table.schema)
        # Files hold lines in any order here, so the stream may run long behind the latest one.
        return jobs.run_windowed_counts(lines, ck, out, final_only=True, disorder_seconds=40_000_000, ending=ending)

    table.where(table.line_offset <= half).write.parquet(src)
    jobs.drain(start())
    table.where(table.line_offset > half).write.mode("append").parquet(src)
    query = start()
    query.processAllAvailable()
    jobs.end_windows(spark, ending)
    jobs.drain(query)
    jobs.check_none_dropped(query)
    got = sorted(map(tuple, spark.read.schema(jobs.WINDOW_COUNT_SCHEMA).parquet(out).collect()))
    assert got == sorted(map(tuple, jobs.windowed_counts_batch(table).collect()))


def test_connections_survive_a_restart_and_end_with_the_table(spark, scratch):
    # Log lines made up for the test.
    day = datetime(2026, 3, 1)

    def line(i, hours, event, mac="0a:00:00:00:00:01", ap="ap-1", late=0.0):
        at = day + timedelta(hours=hours)
        return i, at, at + timedelta(hours=late), f"Mar 10:00 {ap} hostapd wlan0 STA {mac} {event} x"

    schema = "line_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, value string"
    src, out, ck, ending = (os.path.join(scratch, x) for x in ("in", "out", "ck", "ending"))
    batches = [
        [line(1, 0, "authenticated"), line(1, 0, "authenticated"), line(2, 1, "authenticated", ap="ap-2")],
        # The earlier one arrives later; one kind of line is too late to count.
        [line(3, 5, "deauthenticated"), line(4, 3, "deauthenticated", late=40), line(5, 2, "deauthenticated", late=49)],
        [line(6, 10, "authenticated", mac="0A:00:00:00:00:02"), line(7, 34.5, "deauthenticated", mac="0a:00:00:00:00:02"),
         line(8, 10, "authenticated", mac="no mac"), (9, None, day, "short")],
        [line(10, 400, "authenticated"), line(11, 400, "deauthenticated"), line(12, 424, "deauthenticated", ap="ap-3")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        query = jobs.run_device_connections(jobs.read_stream(spark, src), ck, out, ending)
        if rows is batches[-1]:
            query.processAllAvailable()
            before = spark.read.schema(jobs.CONNECTION_SCHEMA).parquet(out).count()
            jobs.end_connections(spark, ending)
        jobs.drain(query)
        jobs.check_none_dropped(query)
    assert before == 3
    got = {r.line_id: r.disconnected_at for r in spark.read.schema(jobs.CONNECTION_SCHEMA).parquet(out).collect()}
    three = day + timedelta(hours=3)
    assert got == {1: three, 2: three, 6: None, 10: day + timedelta(hours=424)}


def test_busy_device_waits_in_few_state_rows(spark, scratch):
    # Log lines made up for the test: one device that connects and disconnects all the time.
    day = datetime(2026, 3, 1)
    begun = {i: day + timedelta(seconds=997 * i) for i in range(300)}
    ended = {1000 + i: day + timedelta(seconds=1499 * (i + i // 40 * 60)) for i in range(200)}
    rows = [
        (i, at, at, f"Mar 10:00 ap-{i % 3} hostapd wlan0 STA 0a:00:00:00:00:01 {event} x")
        for times, event in ((begun, "authenticated"), (ended, "deauthenticated"))
        for i, at in times.items()
    ]
    src, out, ck, ending = (os.path.join(scratch, x) for x in ("in", "out", "ck", "ending"))
    spark.createDataFrame(rows, "line_id bigint, reported_at timestamp_ntz, received_at timestamp_ntz, value string").write.parquet(src)
    query = jobs.run_device_connections(jobs.read_stream(spark, src), ck, out, ending)
    query.processAllAvailable()
    jobs.end_connections(spark, ending)
    jobs.drain(query)
    got = {r.line_id: (r.ap, r.disconnected_at) for r in spark.read.schema(jobs.CONNECTION_SCHEMA).parquet(out).collect()}
    later = {i: [e for e in ended.values() if at < e <= at + timedelta(hours=24)] for i, at in begun.items()}
    assert got == {i: (f"ap-{i % 3}", min(found, default=None)) for i, found in later.items()}
    # Lines wait together by device and day; comparing all pairs of them would take one state row each.
    assert max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress) < 30
