"""Spelling variants: words that one letter more, less or other turns into each other.

Every word, closed by an end mark, is rotated so that each letter comes last
once.  Without that letter the rotations of ``colour``, ``colonr`` and
``color`` begin alike, so after sorting they lie side by side: words that
replace the letter share the range, and the word that lacks it is the range's
beginning itself.  A range holds one word for each letter of the alphabet at
most, and a scan of it finds all neighbours without listing their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import ascii_lower, stored

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as frequent as a word its usual form must be.
FORM_RATIO = 10
END = "\n"


def words_in(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Every run of ``least_letters`` or more letters: ``<id_column>, word``, A to Z in lower case.

    Repeated runs give repeated rows; null and empty texts give none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return docs.select(id_column, F.explode(runs).alias("word")).withColumn("word", ascii_lower(F.col("word")))


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word: ``word, entry, range, whole, last``.

    ``range`` is the rotation without its last letter, or with it if ``whole``.
    Of equal letters in a row only the ``last`` counts as left out, so a pair
    of words meets once.
    """
    turns = words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * F.length("word"))).alias("turn"))
    placed = turns.select("word", "n", F.shiftright("turn", 1).alias("place"), (F.col("turn") % 2 == 0).alias("whole"))
    place, skipped = F.col("place"), F.when(F.col("whole"), 0).otherwise(1)
    letter = lambda i: F.substr("word", i, F.lit(1))
    return placed.select(
        "word",
        F.struct((-F.col("n")).alias("minus_n"), "word").alias("entry"),
        F.concat(F.substr("word", place + 1 + skipped), F.lit(END), F.substr("word", F.lit(1), place)).alias("range"),
        "whole",
        (~F.col("whole") & (letter(place + 1) != letter(place + 2))).alias("last"),
    )


def _neighbours(words: DataFrame) -> DataFrame:
    """Per word with neighbours: ``word, n_near`` and ``best``, its most frequent neighbour or itself."""
    group = Window.partitionBy("range")
    count = lambda condition: F.count_if(condition).over(group)
    best = lambda condition: F.min(F.when(condition, F.col("entry"))).over(group)
    whole, last = F.col("whole"), F.col("last")
    found = _rotations(words).select(
        "word",
        F.when(whole, count(last)).otherwise(count(~whole) - 1 + F.when(last, count(whole)).otherwise(0)).alias("near"),
        F.when(whole, best(last)).otherwise(F.least(best(~whole), F.when(last, best(whole)))).alias("best"),
    )
    return found.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word -> form`` ends.

    Each form is more frequent than its word, so the steps never run in a
    circle; every round doubles the steps taken.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(
    occurrences: DataFrame,
    word: str = "word",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    form_ratio: int = FORM_RATIO,
) -> DataFrame:
    """Group the words of ``occurrences`` (one row for each) under their usual spelling.

    Takes part: every word of ``least_letters`` or more code points that
    occurs ``least_count`` times.  Returns ``word, form, root, n, n_near,
    form_n``: ``n_near`` words differ by one inserted, deleted or replaced
    code point.  The most frequent of them (ties: the smallest) is the word's
    ``form`` if it is ``form_ratio`` times as frequent (above 1), else null.
    ``root`` is the last form reached from the word, the word itself without
    any.  Null words are left out; words must not hold line feeds.
    """
    counts = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= least_letters)
    words = stored(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "spelling-words")
    usual = -F.col("best.minus_n") >= form_ratio * F.col("n")
    near = words.join(_neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.minus_n")).alias("form_n"),
    )
    near = stored(near, "spelling-forms")
    roots = _roots(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
