"""Operators over lines of free text: tokens, counts, distinct lines, n-grams,
document statistics and folding."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
import regex

from tessera.functions.text import TOKEN_SEPARATORS, tokens
from tessera.operators.aggregates import top_n
from tessera.operators.joins import skew_join
from tessera.session import cut_lineage


def tokenize(df: DataFrame, col: str = "value", word: str = "word") -> DataFrame:
    """One row per token occurrence of ``col``, tokens kept exactly."""
    return df.select(F.explode(tokens(F.col(col))).alias(word))


def tokens_with_position(
    df: DataFrame, col: str = "value", keep: tuple[str, ...] = ("source_file", "line_offset")
) -> DataFrame:
    """One row per token with the line's ``keep`` columns and its 1-based position."""
    exploded = df.select(*keep, F.posexplode(tokens(F.col(col))).alias("pos", "word"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each distinct token: ``word, count``."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def dedup_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Each distinct line once, compared whole and untrimmed."""
    return df.select(col).distinct()


def bigrams(df: DataFrame, col: str = "value") -> DataFrame:
    """One row per pair of adjacent tokens within a line: ``first, second``."""
    t = tokens(F.col(col))
    n = F.size(t)
    pairs = F.when(
        n >= 2, F.arrays_zip(F.slice(t, 1, n - 1).alias("first"), F.slice(t, 2, n - 1).alias("second"))
    )
    return df.select(F.explode(pairs).alias("p")).select("p.first", "p.second")


def bigram_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens."""
    return bigrams(df, col).groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(df: DataFrame, doc: str = "source_file", col: str = "value") -> DataFrame:
    """Occurrences of each token in each document: ``doc, word, tf``."""
    exploded = df.select(doc, F.explode(tokens(F.col(col))).alias("word"))
    return exploded.groupBy(doc, "word").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """From term frequencies: ``word, files, count``."""
    return tf.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("tf").cast("bigint").alias("count")
    )


def tfidf(df: DataFrame, doc: str = "source_file", col: str = "value") -> DataFrame:
    """tf * ln(F / df) of every token in every document."""
    tf = cut_lineage(term_frequencies(df, doc, col))
    dfreq = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    docs = df.agg(F.countDistinct(doc).alias("__docs"))
    # A word found in most documents has one tf row per document: such hot
    # words meet a broadcast of their (bounded) document-frequency rows.
    scored = skew_join(tf, dfreq, "word").crossJoin(F.broadcast(docs))
    return scored.select(
        doc,
        "word",
        "tf",
        "df",
        (F.col("tf") * F.ln(F.col("__docs") / F.col("df"))).alias("tfidf"),
    )


def word_share(counts: DataFrame) -> DataFrame:
    """Add ``share``: each count over the total, via a broadcast one-row total."""
    total = counts.agg(F.sum("count").alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "word", "count", (F.col("count") / F.col("__total")).alias("share")
    )


_EDGE_PUNCTUATION = regex.compile(r"^\p{P}+|\p{P}+$")


def fold_word(word: str) -> str:
    """NFKC, Unicode default lower case, strip edge punctuation, NFKC again."""
    w = unicodedata.normalize("NFKC", word).lower()
    w = _EDGE_PUNCTUATION.sub("", w)
    return unicodedata.normalize("NFKC", w)


@F.pandas_udf(T.StringType())
def folded(words: pd.Series) -> pd.Series:
    """:func:`fold_word` of every word; repeats within a batch are folded once.

    A value may hold several words, parted by line feeds, and keeps their number.
    """
    values = {value: value.split("\n") for value in words.unique()}
    known = {word: fold_word(word) for word in {word for found in values.values() for word in found}}
    return words.map({value: "\n".join([known[word] for word in found]) for value, found in values.items()})


def folded_word_count(counts: DataFrame) -> DataFrame:
    """Re-aggregate exact token counts under case, Unicode form and punctuation folding.

    Folding runs once per distinct token (after the exact count), not once per
    occurrence, so the Python step touches the vocabulary only.
    """
    words = counts.select(folded("word").alias("word"), "count").where(F.col("word") != "")
    return words.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


# The usual BM25 constants: how fast repeats of a word stop counting, and how
# much a document's length matters.
BM25_K1 = 1.2
BM25_B = 0.75


def search(df: DataFrame, query: str, n: int = 10, col: str = "value", doc: str = "source_file") -> DataFrame:
    """The ``n`` documents that match ``query`` best by BM25: ``rank, <doc>, score``.

    Words match when they fold alike; a repeated query word counts once.  One
    aggregate per document holds its length and the count of each query word,
    so no posting list is built.
    """
    words = sorted({fold_word(w) for w in re.split(TOKEN_SEPARATORS, query)} - {""})
    counts = df.select(doc, F.explode(tokens(F.col(col))).alias("word")).groupBy(doc, "word").count()
    alike = counts.select(doc, folded("word").alias("word"), "count").where(F.col("word") != "")
    names = [f"tf{i}" for i in range(len(words))]
    hits = [F.sum(F.when(F.col("word") == w, F.col("count"))).alias(c) for w, c in zip(words, names, strict=True)]
    documents = cut_lineage(alike.groupBy(doc).agg(F.sum("count").alias("length"), *hits))
    totals = documents.agg(
        F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean"), *[F.count(c).alias(f"d{c}") for c in names]
    )
    matching = documents.where(F.coalesce(*names, F.lit(0)) > 0).crossJoin(F.broadcast(totals))
    damping = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / F.col("mean"))
    score = F.lit(0.0)
    for c in names:
        rarity = F.log(1 + (F.col("documents") - F.col(f"d{c}") + 0.5) / (F.col(f"d{c}") + 0.5))
        score = score + F.coalesce(rarity * (BM25_K1 + 1) * F.col(c) / (F.col(c) + damping), F.lit(0.0))
    scored = matching.select(doc, score.alias("score"))
    return top_n(scored, [F.col("score").desc(), F.col(doc).asc()], n).select("rank", doc, "score")


def line_frequency(df: DataFrame, col: str = "value", doc: str = "source_file") -> DataFrame:
    """Each distinct line with its number of rows and of distinct documents."""
    per_doc = df.groupBy(col, doc).agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy(col).agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )


def file_line_stats(df: DataFrame, col: str = "value", doc: str = "source_file") -> DataFrame:
    """Per document: lines, empty lines, tokens and UTF-8 bytes."""
    return df.groupBy(doc).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(col) == "").cast("bigint").alias("empty_lines"),
        F.sum(F.coalesce(F.size(tokens(F.col(col))), F.lit(0))).cast("bigint").alias("tokens"),
        F.sum(F.coalesce(F.octet_length(col), F.lit(0))).cast("bigint").alias("bytes"),
    )


def word_file_index(df: DataFrame, col: str = "value", doc: str = "source_file") -> DataFrame:
    """For each token, the sorted distinct documents holding it.

    Pairs are made distinct first (a shuffle on word and document, which
    spreads a frequent word over many tasks), then each word's list is built.
    """
    pairs = df.select(F.explode(tokens(F.col(col))).alias("word"), doc).distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list(doc)).alias("files"))
