"""Phrases found in the index of word positions, against a scan of all words."""

import re
from collections import defaultdict

import pytest

from tessera.operators import postings
from tessera.operators.text import fold_word
from tessera.plans import corpus

SPLIT = re.compile("[ \t\n\r\f]+")


def scan(rows, phrase):
    """Every place of ``phrase``, from the words of each document in order."""
    wanted, words = [w for w in map(fold_word, SPLIT.split(phrase)) if w], defaultdict(list)
    for doc, offset, value in sorted(rows, key=lambda r: (r[0], r[1])):
        words[doc] += [(w, offset) for w in map(fold_word, SPLIT.split(value or "")) if w]
    return sorted(
        (doc, i + 1, found[i][1])
        for doc, found in words.items()
        for i in range(len(found) - len(wanted) + 1)
        if wanted and [w for w, _ in found[i : i + len(wanted)]] == wanted
    )


@pytest.mark.parametrize("block_words", [postings.BLOCK_WORDS, 5])
def test_phrases_equal_a_scan(spark, scratch, block_words, monkeypatch):
    monkeypatch.setattr(postings, "BLOCK_WORDS", block_words)
    rows = [("a", 0, "A b, a b a"), ("a", 11, ""), ("a", 12, "-- b (a) b"), ("b", 0, "a b " * 30), ("b", 500, "É a"), ("c", 0, None), ("c", 9, "é A. b")]
    lines = spark.createDataFrame(rows, "source_file string, line_offset long, value string")
    index = f"{scratch}/index"
    postings.write_positions(postings.word_positions(lines), index)
    for phrase in ("a b a", "B", "é a", "a é a b", "b a b a b a b a b a b", "no such", "a " * 200, "", " -- "):
        assert sorted(map(tuple, postings.find_phrase(spark, index, phrase).collect())) == scan(rows, phrase), phrase
    places = spark.read.parquet(index).selectExpr("max(size(places)) as n").first()["n"]
    assert places <= block_words


def test_words_become_rows_after_their_lines_moved(spark):
    lines = spark.createDataFrame([("a", 0, "a b")], "source_file string, line_offset long, value string")
    plan = postings.word_positions(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_words_without_a_known_place(spark, scratch):
    # The words of a line without an offset have no numbers, but count as if it came first.
    rows = [("a", 0, "x -- y"), ("a", None, "x y"), (None, 5, "y"), ("a", 1 << 21, "Y\u00a0z .")]
    lines = spark.createDataFrame(rows, "source_file string, line_offset long, value string")
    words = postings.word_positions(lines)
    assert words.columns == ["source_file", "position", "word", "line_offset"]
    got = sorted(map(tuple, words.collect()), key=str)
    want = [("a", 3, "x", 0), ("a", 4, "y", 0), ("a", None, "x", None), ("a", None, "y", None), (None, None, "y", 5), ("a", 5, "y z", 1 << 21)]
    assert got == sorted(want, key=str)
    postings.write_positions(words, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert index.count() == index.select("word", "doc", "block").distinct().count() == 6


def test_phrase_search_of_the_corpus(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in corpus.corpus(spark, root).select("source_file", "line_offset", "value").collect()]
    got = sorted(map(tuple, corpus.phrase_search(spark, root).collect()))
    assert got == scan(rows, "ne qui ne") and got
