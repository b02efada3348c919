"""The keyed aggregations, filters, projections and sorts on small hand-built rows."""

from pyspark.sql import functions as F

from tessera.operators import aggregates as agg
from tessera.operators.records import filter_valid_readings, project_fields, reverse_pairs


def test_keyed_aggregations(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), ("a", 2), ("b", None), ("c", -3)], "k string, v int")
    assert dict(agg.sum_by_key(df, "k", "v").collect()) == {"a": 3, "b": 5, "c": -3}
    assert dict(agg.max_by_key(df, "k", "v").collect()) == {"a": 2, "b": 5, "c": -3}
    assert dict(agg.min_by_key(df, "k", "v").collect()) == {"a": 1, "b": 5, "c": -3}
    assert dict(agg.count_by_key(df, "k").collect()) == {"a": 2, "b": 2, "c": 1}
    assert agg.distinct_rows(df.union(df)).count() == 5


def test_concat_by_key_keeps_duplicates_and_final_terminator(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "b"), ("j", "")], "key string, value string")
    assert dict(agg.concat_by_key(df, "key", "value").collect()) == {"k": "a|b|b|", "j": "|"}


def test_normalize_sum_and_zero_total(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0)], "id int, rank double")
    assert dict(agg.normalize_sum(df, "rank").select("id", "rank").collect()) == {1: 0.25, 2: 0.75}
    zero = spark.createDataFrame([(1, 0.0), (2, 0.0)], "id int, rank double")
    assert [r.rank for r in agg.normalize_sum(zero, "rank").collect()] == [None, None]


def test_sort_by_key_is_byte_order(spark):
    df = spark.createDataFrame([(v,) for v in ["2", "10", "é", "e", "Z", ""]], "k string")
    got = [r[0] for r in agg.sort_by_key(df, "k").collect()]
    assert got == sorted(got, key=lambda s: s.encode()) == ["", "10", "2", "Z", "e", "é"]
    nums = spark.createDataFrame([(2,), (10,)], "k int")
    assert [r[0] for r in agg.sort_by_key(nums, "k").collect()] == [10, 2]
    per_part = agg.sort_by_key(df.repartition(2), "k", total=False)
    assert sorted(r[0] for r in per_part.collect()) == sorted(got)


def test_top_n_and_out_degree(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "w string, n int")
    top = agg.top_n(df, [F.col("n").desc(), F.col("w")], 2).collect()
    assert [(r.rank, r.w) for r in top] == [(1, "a"), (2, "b")]
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 2)], "src bigint, dst bigint")
    assert dict(agg.out_degree(edges).collect()) == {1: 2, 2: 1}


def test_filters_and_projections(spark):
    rows = spark.createDataFrame([(22, "1"), (9999, "1"), (5, "2"), (-9999, "9"), (None, "1")], "reading int, quality string")
    assert sorted(r.reading for r in filter_valid_readings(rows).collect()) == [-9999, 22]
    lines = spark.createDataFrame([("a  b c",), ("x",), (None,)], "value string")
    got = [tuple(r) for r in project_fields(lines, {"first": 1, "third": 3}).collect()]
    assert got == [("a", "b"), ("x", None), (None, None)]
    pairs = spark.createDataFrame([("135", "10086")], "source string, target string")
    assert [tuple(r) for r in reverse_pairs(pairs).collect()] == [("10086", "135")]
