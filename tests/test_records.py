"""Fixed-width weather lines, access-point log lines and call pairs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import TAB_OR_COMMA, field_count, has_min_fields, split_fields
from tessera.operators.aggregates import count_skipped
from tessera.operators.records import parse_weather, weather_rejects
from tessera.plans import aplogs, calls, weather


def weather_line(year: str, reading: str, quality: str) -> str:
    return "0" * 15 + year + "0" * 68 + reading + quality


READINGS = [
    ("1950", "+0022", "1"), ("1950", "-0011", "1"), ("1950", "+9999", "9"), ("1950", "+0500", "2"),
    ("1949", "+0111", "5"), ("1949", "00078", "0"), ("1951", "-0040", "4"), ("1951", "-0007", "9"),
    ("1952", "+9999", "1"), ("1953", "-9999", "1"),
]
MALFORMED = [weather_line("1954", "+0022", "1")[:92], None, weather_line("1954", "+00x2", "1"),
             weather_line("1954", " 0022", "1"), weather_line("1954", "+-022", "1")]


def weather_df(spark, values):
    rows = [(f"isd/x/{i}", i * 100, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_offset bigint, value string")


def test_yearly_maximum_golden(spark):
    df = weather_df(spark, [weather_line(*r) for r in READINGS])
    got = dict(weather.yearly_maximum(df, "fail").collect())
    assert got == {"1949": 111, "1950": 22, "1951": -7, "1953": -9999}


@pytest.mark.parametrize("bad", MALFORMED)
def test_malformed_line_fails_strict_and_is_skipped_otherwise(spark, bad):
    df = weather_df(spark, [weather_line(*r) for r in READINGS] + [bad])
    with pytest.raises(Exception, match="malformed weather line in isd/x/10 at offset 1000"):
        weather.yearly_maximum(df, "fail").collect()
    assert dict(weather.yearly_maximum(df, "skip").collect())["1950"] == 22
    rejects = weather_rejects(df).collect()
    assert [(r.line_offset, r.reason) for r in rejects] == [
        (1000, "short" if bad is None or len(bad) < 93 else "bad_reading")
    ]


def test_strict_job_writes_nothing_on_failure(spark, scratch):
    import os

    df = weather_df(spark, [weather_line(*READINGS[0]), MALFORMED[2]])
    out = os.path.join(scratch, "strict")
    with pytest.raises(Exception):
        weather.run_max_temperature_strict(df, out)
    assert not os.path.exists(out)


def test_weather_fields(spark):
    line = "0000" + "123456" + "99999" + "198801010210" + "0" * 60 + "+0123" + "1"
    got = parse_weather(weather_df(spark, [line, "0000" + "123456" + "99999" + "198802310210" + "0" * 60 + "+0123" + "1"]), "skip")
    rows = got.orderBy("line_offset").collect()
    assert rows[0].station_key == "123456-99999" and rows[0].year == "1988" and rows[0].reading == 123
    assert str(rows[0].observed_at) == "1988-01-01 02:10:00" and rows[0].valid
    assert rows[1].observed_at is None


LOG_LINES = [
    "Apr 11:49:54 ap1 radio wlan0 STA 02:00:00:00:00:01",
    "Apr 11:49:54 ap1 radio wlan0 STA 02:00:00:00:00:01",
    "May 08:00:00 ap2 radio wlan0 STA 02:00:00:00:00:02 joined",
    "Jun  09:00:00 ap1 radio wlan0 STA 02:00:00:00:00:03",
    "Jul 10:00:00 ap1 radio wlan0 STA ",
    "short line",
    "",
]


def test_log_fields_golden(spark):
    df = spark.createDataFrame([(v,) for v in LOG_LINES], "value string")
    got = sorted(tuple(r) for r in aplogs.extract_log_fields(df).collect())
    assert got == sorted([
        ("Apr", "11:49:54", "02:00:00:00:00:01"), ("Apr", "11:49:54", "02:00:00:00:00:01"),
        ("May", "08:00:00", "02:00:00:00:00:02"), ("Jun", "", "STA"),
    ])
    skipped = count_skipped(df, split_fields(F.col("value"), " "), 7).first()[0]
    assert skipped == 3


def test_log_extraction_has_no_shuffle(spark):
    df = spark.createDataFrame([(v,) for v in LOG_LINES], "value string")
    plan = aplogs.extract_log_fields(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "ArrowEval" not in plan


def test_null_log_line_is_skipped(spark):
    df = spark.createDataFrame([(None,), ("a b c d e f g",)], "value string")
    assert aplogs.extract_log_fields(df).count() == 1
    assert count_skipped(df, split_fields(F.col("value"), " "), 7).first()[0] == 1


CALL_LINES = ["137 10086", "135 10086", "135 10086", "135 120 extra", " 110", "139 ", "138", ""]


def test_inverted_index_golden(spark):
    df = spark.createDataFrame([(v,) for v in CALL_LINES], "value string")
    got = dict(calls.inverted_index(df).collect())
    assert got == {"10086": "135|135|137|", "110": "|", "120": "135|"}
    assert count_skipped(df, split_fields(F.col("value"), " "), 2).first()[0] == 3


def test_empty_separator_splits_characters(spark):
    df = spark.createDataFrame([("abc",)], "value string")
    assert df.select(split_fields(F.col("value"), "")).first()[0] == ["a", "b", "c"]


line_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,\t\n")), max_size=10))


@settings(max_examples=10, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=12))
def test_field_count_test_equals_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    for sep, literal in ((" ", True), (TAB_OR_COMMA, False)):
        for n in (1, 2, 3, 7):
            fast = has_min_fields(F.col("value"), n, sep, literal)
            slow = field_count(split_fields(F.col("value"), sep, literal)) >= n
            assert all(r[0] == r[1] for r in df.select(fast, slow).collect())
