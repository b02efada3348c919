"""File-to-file jobs: outputs, counters, quarantines and plan shape."""

import os
from datetime import date, datetime

import pytest

from tessera.operators.records import parse_fixed_width
from tessera.plans import aplogs, calls, links, weather
from tessera.sources.sinks import ReplacingOutput
from tessera.sources.text import read_lines


def text_of(spark, folder):
    return [r[0] for r in read_lines(spark, folder).collect()]


def test_log_extraction_job_output_and_counter(spark, scratch):
    rows = ["Apr 11:49:54 ap1 radio wlan0 STA 02:00:00:00:00:01 x", "short", None, "Jun  09 a b c STA"]
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    out = os.path.join(scratch, "log")
    got = aplogs.run_log_field_extraction_job(df, out)
    assert got["skipped"] == 2
    assert sorted(text_of(spark, out)) == sorted(["Apr 11:49:54 02:00:00:00:00:01", "Jun  STA"])


def test_call_index_job_output(spark, scratch):
    rows = ["137 10086", "135 10086", " 110", "138", None]
    rows.append("9 45\t6")  # a tab is part of the callee
    df = spark.createDataFrame([(v,) for v in rows], "value string")
    out = os.path.join(scratch, "idx")
    job = calls.run_call_inverted_index_job(df, out)
    assert job["skipped"] == 2
    assert text_of(spark, out) == ["10086\t135|137|", "110\t|", "45\t6\t9|"]
    assert sorted(map(tuple, job["result"].collect())) == [("10086", "135|137|"), ("110", "|"), ("45\t6", "9|")]


def test_max_temperature_job_quarantine(spark, scratch):
    good = "0" * 15 + "1950" + "0" * 68 + "+0022" + "1"
    rows = [("isd/a", 0, good), ("isd/a", 100, "short"), ("isd/b", 0, good[:87] + "+00x21"), ("isd/c", 0, good.replace("1950", "1\t50"))]
    df = spark.createDataFrame(rows, "source_file string, line_offset bigint, value string")
    out = os.path.join(scratch, "mt")
    got = weather.run_max_temperature_job(df, f"{out}/result", f"{out}/quarantine")
    assert got["malformed"] == 2
    assert text_of(spark, f"{out}/result") == ["1\t50\t22", "1950\t22"]
    assert dict(got["result"].collect()) == {"1950": 22, "1\t50": 22}
    q = sorted((r.source_file, r.line_offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert q == [("isd/a", 100, "short"), ("isd/b", 0, "bad_reading")]


def test_pagerank_job_writes_six_decimals_and_replaces(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "ranks")
    ranks = links.run_pagerank_job(spark, root, out, os.path.join(scratch, "q1"))
    folder = ReplacingOutput(spark, out).current()
    first = links.read_rank_output(spark, folder)
    lines = text_of(spark, folder)
    assert all(len(line.split("\t")[1].split(".")[1]) == 6 for line in lines)
    want = {r.id: round(r.rank, 6) for r in ranks.collect()}
    assert {r.id: r.rank for r in first.collect()} == pytest.approx(want, abs=1e-6)
    links.run_pagerank_job(spark, root, out, os.path.join(scratch, "q2"))
    assert ReplacingOutput(spark, out).current() != folder
    assert os.path.exists(folder.replace("file:", ""))


def test_generic_fixed_width(spark):
    df = spark.createDataFrame([("AB+012x",), ("AB 012x",), ("AB",)], "value string")
    layout = {"code": (1, 2, "string"), "n": (3, 4, "int"), "flag": (7, 1, "string")}
    got = parse_fixed_width(df, layout, "skip").collect()
    assert [(r.code, r.n, r.flag) for r in got] == [("AB", 12, "x")]
    with pytest.raises(Exception, match="malformed fixed-width line"):
        parse_fixed_width(df, layout, "fail").collect()


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = weather.min_temperature_per_year(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan
    wc = links.out_degree(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in wc


def test_no_python_in_core_plans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (aplogs.mac_activity(spark, root), calls.callee_caller_counts(spark, root),
               weather.temperature_stats_per_year(spark, root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_repeated_archive_run_adds_nothing(spark, scratch):
    line = "Apr 1 ap1 radio wifi0 STA AA:BB:CC:00:11:22 joined  twice"
    at = datetime(2026, 4, 1, 23, 59)
    rows = [(1, "d/a", 0, None, at, line), (1, "d/a", 0, None, at, line), (2, "d/a", 60, at, at, "short"), (3, "d/b", 0, at, at, None)]
    schema = "line_id long, source_file string, line_offset long, reported_at timestamp_ntz, received_at timestamp_ntz, value string"
    lines = spark.createDataFrame(rows, schema)
    want = [(1, at.date(), None, at, "ap1", "radio", "wifi0", "aa:bb:cc:00:11:22", "joined  twice")]
    for _ in range(2):
        assert [tuple(r) for r in aplogs.run_log_archive_job(lines, f"{scratch}/archive").collect()] == want
    rejects = spark.read.parquet(f"{scratch}/archive/rejects")
    assert sorted(r["line_id"] for r in rejects.collect()) == [2, 3]
    more = spark.createDataFrame([(9, "d/c", 0, at, at, line)], schema)
    assert aplogs.run_log_archive_job(more, f"{scratch}/archive").count() == 2


def test_call_records_of_every_style(spark, scratch):
    values = ["13 +8610086 007", "13\t \uff0c14", "+8613 14 x 9  ", " 13 14", "13", "13 +14", "13 14 1234567890", None, ""]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "source_file string, line_offset long, value string")
    got = calls.run_call_records_job(lines, f"{scratch}/records", f"{scratch}/rejects").collect()
    found = {r["line_offset"]: (r["caller"], r["callee"], r["seconds"]) for r in got}
    assert found == {0: ("13", "10086", 7), 1: ("13", "14", None), 2: ("13", "14", None), 6: ("13", "14", None)}
    assert spark.read.parquet(f"{scratch}/rejects").count() == 5


def weather_line(day, reading, dew="+0100", quality="1"):
    """A made-up weather line with only the fields in use filled in."""
    return f"0000123456{'99999'}{day}".ljust(87, "0") + f"{reading:+05d}{quality}{dew}"


def test_heat_waves_and_dew_point_spread(spark, scratch):
    days = ["20011230", "20011231", "20020101", "20020103", "20020104", "20020230"]
    values = [weather_line(d, 300 + i) for i, d in enumerate(days)] + [weather_line("20020105", 299), weather_line("20020102", 9999)]
    values.append(weather_line("20011230", 280, dew="-0020"))
    rows = [("f", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows + rows[:3], "source_file string, line_offset long, value string").write.parquet(f"{scratch}/weather_lines.parquet")
    station = "123456-99999"
    assert [tuple(r) for r in weather.heat_waves(spark, scratch).collect()] == [(station, date(2001, 12, 30), date(2002, 1, 1), 3, 302)]
    spread = {r["day"]: tuple(r)[2:] for r in weather.station_dew_point_spread(spark, scratch).collect()}
    assert spread["20011230"] == (2, 200, 300, 250.0) and "20020102" not in spread and len(spread) == 7


def test_weather_archive_takes_each_line_once(spark, scratch):
    good = "0" * 4 + "123456" + "00001" + "195002301200" + "0" + "+99999" + "-001000" + "0" * 5 + "-0012" + "0" * 36 + "-9999" + "1" + "+9999"
    real = good.replace("19500230", "19500228")
    rows = [("isd/a", 0, good), ("isd/a", 0, good), ("isd/a", 99, real + "x"), ("isd/b", 0, "short"), ("isd/b", 7, None)]
    df = spark.createDataFrame(rows, "source_file string, line_offset bigint, value string")
    archive = os.path.join(scratch, "archive")
    weather.run_weather_archive_job(df.limit(1), archive)
    for _ in range(2):
        got = weather.run_weather_archive_job(df, archive).select(weather.ARCHIVE_COLUMNS)
    values = ("123456-00001", None, None, -1000, -12, -9999, "1", None, None)
    assert sorted(map(tuple, got.collect())) == [
        ("isd/a", 0, *values),
        ("isd/a", 99, values[0], datetime(1950, 2, 28, 12), *values[2:]),
    ]
    assert spark.read.parquet(f"{archive}/rejects").count() == 2


def test_merged_links_stay_when_merged_again(spark, scratch):
    urls = {1: "http://A.example/x/", 5: "HTTPS://a.example/x", 6: "a.example/X", 7: "http://b.example?Q", 8: "http://B.example?q", 9: "http://b.example/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id bigint, url string")
    edges = spark.createDataFrame([(1, 5), (5, 6), (1, 6), (6, 5), (7, 8), (99, 5)], "src bigint, dst bigint")
    first = links.run_merged_link_graph_job(edges, pages, os.path.join(scratch, "1"))
    got = sorted(map(tuple, first.collect()))
    assert got == [(1, 6, 2), (6, 1, 1), (7, 8, 1), (99, 1, 1)]
    again = links.run_merged_link_graph_job(first, pages, os.path.join(scratch, "2"))
    assert sorted((r.src, r.dst) for r in again.collect()) == [r[:2] for r in got]


def test_crawl_queue_is_written_in_order(spark, scratch):
    pages = [(i, f"u{i}", "H" if i % 2 else "h", datetime(2026, 1, 1) if i < 5 else None) for i in range(1, 9)]
    pages = spark.createDataFrame(pages, "page_id bigint, url string, host string, fetched_at timestamp_ntz")
    edges = [(1, 5), (2, 5), (1, 5), (5, 5), (3, 6), (6, 4), (7, 7), (1, 70), (70, 6), (2, 6)]
    edges = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = links.run_crawl_queue_job(edges, pages, os.path.join(scratch, "queue"))
    assert [tuple(r) for r in got.collect()] == [(1, 6, "u6", 1, 3), (2, 5, "u5", 1, 2), (3, 70, None, 1, 1)]
