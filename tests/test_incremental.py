"""Stored tables merged batch by batch: re-delivery and failed batches."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregates import concat_by_key
from tessera.plans import calls, corpus, weather


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_offset bigint, value string")


def test_word_count_store_never_double_counts(spark, scratch):
    store = corpus.word_count_store(spark, os.path.join(scratch, "wc"))
    b1 = lines(spark, [("f1", 0, "a b"), ("f2", 0, "a")])
    b2 = lines(spark, [("f3", 0, "b c"), ("f1", 0, "a b")])
    store.apply(b1)
    store.apply(b2)
    assert store.apply(b1) is None
    assert dict(store.current().collect()) == {"a": 2, "b": 2, "c": 1}
    assert sorted(r[0] for r in store.applied().collect()) == ["f1", "f2", "f3"]


def test_failed_batch_leaves_table_unchanged(spark, scratch):
    store = corpus.word_count_store(spark, os.path.join(scratch, "wc"))
    store.apply(lines(spark, [("f1", 0, "a")]))
    before = store.applied().collect()
    bad = lines(spark, [("f2", 0, "a")]).withColumn(
        "value", F.when(F.col("source_file") == "f2", F.raise_error(F.lit("disk gone"))).otherwise(F.col("value"))
    )
    with pytest.raises(Exception):
        store.apply(bad)
    assert store.applied().collect() == before
    assert dict(store.current().collect()) == {"a": 1}
    store.apply(lines(spark, [("f2", 0, "a")]))
    assert dict(store.current().collect()) == {"a": 2}


def test_distinct_lines_and_maxima_stores(spark, scratch):
    dl = corpus.distinct_line_store(spark, os.path.join(scratch, "dl"))
    dl.apply(lines(spark, [("f1", 0, "x"), ("f1", 2, "")]))
    dl.apply(lines(spark, [("f2", 0, "x"), ("f2", 2, "y")]))
    assert sorted(r[0] for r in dl.stored().collect()) == ["", "x", "y"]
    def line(y, r):
        return "0" * 15 + y + "0" * 68 + r + "1"

    mt = weather.max_temperature_store(spark, os.path.join(scratch, "mt"))
    mt.apply(lines(spark, [("w1", 0, line("1950", "+0010")), ("w1", 1, "short")]))
    mt.apply(lines(spark, [("w2", 0, line("1950", "+0005")), ("w2", 1, line("1951", "-0003"))]))
    assert dict(mt.current().collect()) == {"1950": 10, "1951": -3}
    assert [r.reason for r in mt.side_output("quarantine").collect()] == ["short"]


def test_a_batch_writes_its_own_rows_only(spark, scratch):
    store = corpus.word_count_store(spark, os.path.join(scratch, "wc"))
    store.apply(lines(spark, [("f1", i, f"w{i} again") for i in range(500)]))
    newest = store.apply(lines(spark, [("f2", 0, "w1 new")]))
    added = store.store.read("result", store.schema).where(F.col("batch") == newest).select("word", "count")
    assert sorted(map(tuple, added.collect())) == [("new", 1), ("w1", 1)]
    before = sorted(map(tuple, store.current().collect()))
    assert dict(before)["w1"] == 2 and len(before) == 502
    store = store.compacted(os.path.join(scratch, "compacted"))
    assert store.stored().count() == 502
    assert sorted(map(tuple, store.current().collect())) == before
    assert store.apply(lines(spark, [("f1", 0, "w0 again")])) is None
    store.apply(lines(spark, [("f3", 0, "w1")]))
    assert dict(store.current().collect())["w1"] == 3


def test_a_batch_fails_when_another_was_committed_meanwhile(spark, scratch):
    one, two = (corpus.word_count_store(spark, os.path.join(scratch, "wc")) for _ in range(2))
    batch = lines(spark, [("f1", 0, "a")])
    summarize = two.summarize
    # The other writer applies the same file after this one has looked.
    two.summarize = lambda fresh: one.apply(batch) and summarize(fresh)
    with pytest.raises(RuntimeError):
        two.apply(batch)
    assert dict(one.current().collect()) == {"a": 1}


def test_call_index_keeps_one_row_per_posting(spark, scratch):
    store = calls.call_index_store(spark, os.path.join(scratch, "ix"))
    store.apply(lines(spark, [("f1", 0, "b x"), ("f1", 4, "a x"), ("f1", 8, "alone")]))
    store.apply(lines(spark, [("f2", 0, "a x"), ("f2", 4, " y")]))
    assert store.current().count() == 4
    assert dict(concat_by_key(store.current(), "key", "value").collect()) == {"x": "a|a|b|", "y": "|"}
