"""Text readers and writers."""

import os
import re

import pytest

from tessera.sources.sinks import ReplacingOutput, six_decimals, write_key_value, write_values
from tessera.sources.text import parse_pairs, read_lines, read_lines_with_offset, read_pairs, read_tagged


def make_files(root):
    os.makedirs(os.path.join(root, "left"))
    os.makedirs(os.path.join(root, "right"))
    with open(os.path.join(root, "left", "a.txt"), "wb") as f:
        f.write("ab\r\né\n\nz".encode())
    with open(os.path.join(root, "right", "b.txt"), "wb") as f:
        f.write(b"ab\n")
    with open(os.path.join(root, "right", "_SUCCESS"), "wb") as f:
        f.write(b"no\n")


def test_lines_with_offsets(spark, scratch):
    make_files(scratch)
    got = sorted(map(tuple, read_lines_with_offset(spark, os.path.join(scratch, "left")).collect()))
    assert got == [(0, "ab"), (4, "é"), (7, ""), (8, "z")]


def test_offsets_of_a_file_read_in_many_blocks(spark, scratch):
    """Every line once with its offset, wherever the blocks are cut."""
    ends = [b"\n", b"\r\n", b"\r", b"\n\n"]
    parts = [("é" * (i % 7) + f"line {i}").encode() + ends[i % 4] for i in range(400)] + [b"x" * 500, b"\n", b"last"]
    data = b"".join(parts)
    for name in ("one", "two"):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    expected, start = [], 0
    for found in re.finditer(b"\r\n|\r|\n|$", data):
        if start < len(data):
            expected.append((start, data[start : found.start()].decode()))
        start = found.end()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97b")
    try:
        lines = read_lines_with_offset(spark, scratch)
        got = sorted(map(tuple, lines.collect()))
        assert "Python" not in lines._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(expected * 2)


def test_tagged_lines(spark, scratch):
    make_files(scratch)
    got = sorted(map(tuple, read_tagged(spark, [os.path.join(scratch, "left"), os.path.join(scratch, "right")]).collect()))
    assert got == sorted([("left", "ab\r"), ("left", "é"), ("left", ""), ("left", "z"), ("right", "ab")])


def test_read_lines_keeps_empty_lines(spark, scratch):
    make_files(scratch)
    assert sorted(r[0] for r in read_lines(spark, os.path.join(scratch, "left")).collect()) == ["", "ab\r", "z", "é"]


def test_pairs_reader(spark, scratch):
    path = os.path.join(scratch, "edges.csv")
    with open(path, "w") as f:
        f.write("1\t2\n3,4,extra\n")
    assert sorted(map(tuple, read_pairs(spark, path).collect())) == [(1, 2), (3, 4)]
    bad = spark.createDataFrame([("5",)], "value string")
    with pytest.raises(Exception, match="unreadable pair line: 5"):
        parse_pairs(bad).collect()


def test_sinks_refuse_to_overwrite_their_input(spark, scratch):
    path = os.path.join(scratch, "in")
    spark.createDataFrame([("a",)], "value string").write.text(path)
    df = read_lines(spark, path)
    with pytest.raises(ValueError, match="overlaps"):
        write_values(df, path, ["value"], mode="overwrite")


def test_six_decimals_round_half_even(spark):
    df = spark.createDataFrame([(0.0000005,), (0.0000015,), (0.1234565,), (2.5e-7,)], "x double")
    got = [r[0] for r in df.select(six_decimals("x")).collect()]
    assert got == ["0.000000", "0.000002", "0.123456", "0.000000"]


def test_replacing_output_keeps_old_runs_and_reads_newest(spark, scratch):
    out = ReplacingOutput(spark, os.path.join(scratch, "ranks"))
    out.write_text(spark.createDataFrame([("1\t0.5",)], "value string"))
    first = out.current()
    out.write_text(spark.createDataFrame([("1\t0.25",)], "value string"))
    assert [r[0] for r in read_lines(spark, out.current()).collect()] == ["1\t0.25"]
    assert os.path.exists(first.replace("file:", ""))


def test_key_value_lines(spark, scratch):
    out = os.path.join(scratch, "kv")
    write_key_value(spark.createDataFrame([("w", 3)], "k string, v bigint"), out, "k", "v")
    assert [r[0] for r in read_lines(spark, out).collect()] == ["w\t3"]
