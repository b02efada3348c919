"""Tokens, word counts, distinct lines and document statistics."""

import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import text as textops
from tessera.plans import corpus
from tessera.sources.sinks import write_key_value
from tessera.sources.text import read_lines

FREE_TEXT = ["to be  or\tnot to be", "", " To be, ", "a\fb", "x\vy", "p\xa0q"]


def lines_df(spark, values, extra=None):
    rows = [(f"docs/f{i % 2}.txt", i * 10, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_offset bigint, value string")


def test_word_count_golden(spark):
    got = dict(textops.word_count(lines_df(spark, FREE_TEXT)).collect())
    assert got == {
        "To": 1, "a": 1, "b": 1, "be": 2, "be,": 1, "not": 1, "or": 1, "p\xa0q": 1, "to": 2, "x\vy": 1,
    }


def test_null_line_has_no_tokens(spark):
    df = lines_df(spark, ["a b", None, "b"])
    assert dict(textops.word_count(df).collect()) == {"a": 1, "b": 2}


def test_dedup_golden_and_key_value_output(spark, scratch):
    df = lines_df(spark, ["b", "a", "b", "a ", "A", "", ""])
    distinct = textops.dedup_lines(df).orderBy("value")
    assert [r[0] for r in distinct.collect()] == ["", "A", "a", "a ", "b"]
    out = os.path.join(scratch, "kv")
    write_key_value(distinct.withColumn("empty", F.lit("")), out, "value", "empty")
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "\t\nA\t\na\t\na \t\nb\t\n"


def test_line_dedup_job_is_idempotent(spark, scratch):
    df = lines_df(spark, ["b", "a", "b", "a ", "A", "", "é", "é"])
    first = os.path.join(scratch, "first")
    corpus.run_line_dedup_job(df, first)
    once = [r[0] for r in read_lines(spark, first).collect()]
    second = os.path.join(scratch, "second")
    again = read_lines(spark, first).withColumn("source_file", F.lit("x"))
    corpus.run_line_dedup_job(again, second)
    assert [r[0] for r in read_lines(spark, second).collect()] == once
    assert once == sorted(once, key=lambda s: s.encode())


def test_word_count_job_refuses_existing_output(spark, scratch):
    df = lines_df(spark, ["a b"])
    out = os.path.join(scratch, "wc")
    corpus.run_word_count_job(df, out)
    try:
        corpus.run_word_count_job(df, out)
    except Exception as e:
        assert "already exists" in str(e)
    else:
        raise AssertionError("an existing output folder must be an error")


def test_word_count_output_in_byte_order(spark, scratch):
    df = lines_df(spark, ["zeta Zeta 10 2 é e"])
    out = os.path.join(scratch, "wc")
    corpus.run_word_count_job(df, out)
    words = [r[0].split("\t")[0] for r in read_lines(spark, out).collect()]
    assert words == sorted(words, key=lambda s: s.encode())


def test_tokens_positions_and_bigrams(spark):
    df = lines_df(spark, ["a b  c", "", "d", "e f"])
    toks = textops.tokens_with_position(df).orderBy("line_offset", "position").collect()
    assert [(r.position, r.word) for r in toks] == [(1, "a"), (2, "b"), (3, "c"), (1, "d"), (1, "e"), (2, "f")]
    pairs = sorted(tuple(r) for r in textops.bigram_count(df).collect())
    assert pairs == [("a", "b", 1), ("b", "c", 1), ("e", "f", 1)]


def test_folding(spark):
    # Composed and decomposed accents, case and edge punctuation fold together.
    df = lines_df(spark, ["Café café CAFÉ, (café). ... x"])
    got = dict(textops.folded_word_count(textops.word_count(df)).collect())
    assert got == {"café": 4, "x": 1}


def test_file_statistics(spark):
    df = lines_df(spark, ["a b", "", "é", None])
    got = {r.source_file: r for r in textops.file_line_stats(df).collect()}
    assert (got["docs/f0.txt"].lines, got["docs/f0.txt"].empty_lines, got["docs/f0.txt"].tokens) == (2, 0, 3)
    assert got["docs/f0.txt"].bytes == 3 + 2
    assert (got["docs/f1.txt"].lines, got["docs/f1.txt"].empty_lines, got["docs/f1.txt"].bytes) == (2, 1, 0)


def test_tfidf_zero_for_words_in_every_file(spark):
    df = lines_df(spark, ["a b", "a c"])
    got = {(r.source_file, r.word): r.tfidf for r in textops.tfidf(df).collect()}
    assert got[("docs/f0.txt", "a")] == 0.0
    assert abs(got[("docs/f0.txt", "b")] - math.log(2)) < 1e-12


words = st.text(alphabet=st.sampled_from(list("ab \t\n\r\f\v\xa0,")), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(words, max_size=8))
def test_counts_sum_to_token_count(spark, values):
    df = lines_df(spark, values)
    total = textops.tokenize(df).count()
    counts = textops.word_count(df).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert counts == total
    expected = sum(len([t for t in re.split(r"[ \t\n\r\f]+", v) if t]) for v in values)
    assert total == expected


def test_file_line_numbers_span_buckets(spark):
    from tessera.operators import ordered

    rows = [("big.txt", off, f"l{off}") for off in (0, 5, (1 << 20) + 1, (3 << 20), (3 << 20) + 7)]
    rows += [("small.txt", 0, "x")]
    df = spark.createDataFrame(rows, "source_file string, line_offset bigint, value string")
    got = ordered.line_numbers(df, ["source_file"], ["line_offset"], ordered.offset_bucket("line_offset"))
    nums = sorted((r.source_file, r.line_offset, r.line_number) for r in got.collect())
    assert [n for f, _, n in nums if f == "big.txt"] == [1, 2, 3, 4, 5]
    assert [n for f, _, n in nums if f == "small.txt"] == [1]


def test_sessions_across_buckets_match_brute_force(spark):
    import datetime
    import random

    from tessera.operators import ordered

    rnd = random.Random(5)
    base = datetime.datetime(2026, 1, 1)
    rows = []
    for key in ("hot", "a", "b"):
        t = base
        for _ in range(300 if key == "hot" else 20):
            t += datetime.timedelta(seconds=rnd.choice([1, 60, 1799, 1800, 1801, 3600, 7200]))
            rows.append((key, t))
    rows.append(("a", rows[-1][1]))  # a repeated time stays in its session
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    got = sorted(tuple(r) for r in ordered.sessions(df, "k", "ts", 1800, bucket_seconds=600).collect())
    want = []
    for key in ("hot", "a", "b"):
        times = sorted(t for k, t in rows if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > 1800:
                want.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((key, start, prev, n))
    assert got == sorted(want)


def test_search_ranks_by_relevance(spark):
    docs = {"a": "Kel, mar! tor", "b": "kel kel other words here", "c": "nothing of it", "d": "\uff2bel mar tor", "e": "..."}
    df = spark.createDataFrame(list(docs.items()), "source_file string, value string")
    words = {"a": ["kel", "mar", "tor"], "b": docs["b"].split(), "c": docs["c"].split(), "d": ["kel", "mar", "tor"]}
    mean = sum(map(len, words.values())) / 4
    scores = {}
    for d, found in words.items():
        for w in ("kel", "mar"):
            n, tf = sum(w in x for x in words.values()), found.count(w)
            scores[d] = scores.get(d, 0) + math.log(1 + (4.5 - n) / (n + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(found) / mean))
    got = [tuple(r) for r in textops.search(df, "KEL mar kel").collect()]
    assert [r[:2] for r in got] == [(1, "a"), (2, "d"), (3, "b")]
    assert all(abs(s - scores[d]) < 1e-12 for _, d, s in got)
    assert textops.search(df, "missing").count() == textops.search(df, "").count() == 0
