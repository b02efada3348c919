"""Approximate distinct counts, quantiles, heavy hitters and near duplicates."""

import random

from pyspark.sql import functions as F

from tessera.operators import sketches


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(200_000).select((F.col("id") % 50_000).cast("string").alias("w"))
    est = df.agg(sketches.approx_distinct("w")).first()[0]
    assert abs(est - 50_000) / 50_000 < 0.02
    small = spark.createDataFrame([(str(i % 7),) for i in range(100)], "w string")
    assert abs(small.agg(sketches.approx_distinct("w")).first()[0] - 7) <= 1


def test_quantiles_rank_error(spark):
    values = list(range(10_000))
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = df.agg(sketches.approx_quantiles("x", [0.1, 0.5, 0.9])).first()[0]
    for q, v in zip([0.1, 0.5, 0.9], got):
        assert abs(v - q * 10_000) <= 100


def test_heavy_hitters_find_every_frequent_word(spark):
    rnd = random.Random(2)
    words = ["hot"] * 3000 + ["warm"] * 120 + ["cool"] * 20
    words += [f"w{rnd.randint(0, 50_000)}" for _ in range(80_000)]
    rnd.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    total = len(words)
    got = dict(sketches.heavy_hitters(df, capacity=2_000).collect())
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0001 * total * 5


def test_near_duplicates_exact_jaccard_and_recall(spark):
    # Invented sentences; one pair differs only in spacing, one in a last word.
    base = "the quick brown fox jumps over the lazy dog again and again today"
    lines = [
        base,
        base.replace(" ", "  "),
        base + " now",
        "completely different words that share nothing with the others here",
        "short line",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {(r.a, r.b): r.jaccard for r in sketches.near_duplicates(df).collect()}

    def shingles(s):
        t = s.split()
        return {tuple(t[i : i + 3]) for i in range(len(t) - 2)}

    expected = {}
    for i, a in enumerate(lines):
        for b in lines[i + 1 :]:
            if len(a.split()) >= 5 and len(b.split()) >= 5:
                j = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
                if j >= 0.8:
                    expected[(min(a, b), max(a, b))] = j
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)
