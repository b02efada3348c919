"""Jobs over the corpus line table (``corpus_lines``: source_file, line_offset, value).

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed, kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import ordered, postings, sketches
from tessera.operators import text as textops
from tessera.operators.aggregates import sort_by_key, sum_by_key, top_n
from tessera.operators.incremental import IncrementalTable
from tessera.session import scratch_path
from tessera.sources.sinks import write_key_value, write_lines
from tessera.sources.text import load_table, read_lines

TABLE = "corpus_lines"


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


# -- word count -------------------------------------------------------------

WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""


def run_word_count_job(lines: DataFrame, output: str) -> DataFrame:
    """Count tokens of ``lines.value`` and write ``word<TAB>count`` lines in byte order.

    An existing ``output`` folder is an error.  Returns the counts.
    """
    counts = textops.word_count(lines)
    write_key_value(sort_by_key(counts, "word"), output, "word", "count")
    return counts


def read_word_count_output(spark: SparkSession, output: str) -> DataFrame:
    """Parse ``word<TAB>count`` lines back into ``word, count``."""
    lines = read_lines(spark, output)
    parts = F.split("value", "\t", 2)
    return lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count"))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every corpus line, written as text and read back."""
    out = scratch_path(spark, "word-count")
    run_word_count_job(corpus(spark, root), out)
    return read_word_count_output(spark, out)


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every corpus line: ``word, count``."""
    return textops.word_count(corpus(spark, root))


# -- distinct lines ----------------------------------------------------------

LINE_DEDUP_SQL = "SELECT DISTINCT value FROM corpus_lines"


def run_line_dedup_job(lines: DataFrame, output: str) -> DataFrame:
    """Write each distinct line once, in byte order, with no key or tab."""
    distinct = textops.dedup_lines(lines)
    write_lines(sort_by_key(distinct, "value"), output, F.col("value"))
    return distinct


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct corpus lines, written as text and read back."""
    out = scratch_path(spark, "line-dedup")
    run_line_dedup_job(corpus(spark, root), out)
    return read_lines(spark, out)


# -- token level views ------------------------------------------------------

TOKENS_SQL = """
SELECT source_file, line_offset, CAST(position AS INTEGER) AS position, word
FROM (
  SELECT source_file, line_offset, w.word, w.position
  FROM (
    SELECT source_file, line_offset,
           list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS ws
    FROM corpus_lines
  ), LATERAL (SELECT unnest(ws) AS word, unnest(range(1, len(ws) + 1)) AS position) w
)
"""


def tokens_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence: ``source_file, line_offset, position, word``."""
    return textops.tokens_with_position(corpus(spark, root))


FILE_LINE_NUMBERS_SQL = """
SELECT source_file, line_offset,
       row_number() OVER (PARTITION BY source_file ORDER BY line_offset) AS line_number, value
FROM corpus_lines
"""


def file_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Lines numbered 1, 2, ... in byte-offset order within each file.

    Files are split into 1 MiB offset buckets, so one huge file is numbered by
    many tasks (see ``ordered.line_numbers``).
    """
    df = corpus(spark, root)
    numbered = ordered.line_numbers(
        df, ["source_file"], ["line_offset"], ordered.offset_bucket("line_offset")
    )
    return numbered.select("source_file", "line_offset", "line_number", "value")


WORD_SHARE_SQL = """
WITH c AS (""" + WORD_COUNT_SQL + """)
SELECT word, count, count / (SELECT sum(count) FROM c) AS share FROM c
"""


def word_share(spark: SparkSession, root: str) -> DataFrame:
    """Each token's count and share of all occurrences."""
    return textops.word_share(textops.word_count(corpus(spark, root)))


WORD_DOCUMENT_FREQUENCY_SQL = """
SELECT word, CAST(count(DISTINCT source_file) AS BIGINT) AS files, CAST(count(*) AS BIGINT) AS count
FROM (SELECT source_file, unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per token: distinct files holding it and total occurrences."""
    tf = textops.term_frequencies(corpus(spark, root))
    return textops.document_frequency(tf).select("word", "files", "count")


WORD_FILE_INDEX_SQL = """
SELECT word, list_sort(list(DISTINCT source_file)) AS files
FROM (SELECT source_file, unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
WHERE word <> ''
GROUP BY word
"""


def word_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Per token, the sorted list of files that contain it."""
    return textops.word_file_index(corpus(spark, root))


TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (""" + WORD_COUNT_SQL + """)
ORDER BY count DESC, word
LIMIT 100
"""


def top_words(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens, ties broken by the token's bytes."""
    counts = textops.word_count(corpus(spark, root))
    ranked = top_n(counts, [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select("rank", "word", "count")


BIGRAM_COUNT_SQL = """
WITH t AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS ws FROM corpus_lines
), p AS (
  SELECT ws[i] AS first, ws[i + 1] AS second
  FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM t WHERE len(ws) >= 2)
)
SELECT first, second, CAST(count(*) AS BIGINT) AS count FROM p GROUP BY first, second
"""


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each ordered pair of adjacent tokens within a line."""
    return textops.bigram_count(corpus(spark, root))


LINE_FREQUENCY_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM corpus_lines GROUP BY value
"""


def line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct line with its row count and number of files."""
    return textops.line_frequency(corpus(spark, root))


FILE_LINE_STATS_SQL = """
SELECT source_file,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty_lines,
       CAST(coalesce(sum(len(list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> ''))), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS bytes
FROM corpus_lines GROUP BY source_file
"""


def file_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines, empty lines, tokens and UTF-8 bytes."""
    return textops.file_line_stats(corpus(spark, root))


def word_count_folded(spark: SparkSession, root: str) -> DataFrame:
    """Counts under NFKC, lower case and edge-punctuation folding."""
    return textops.folded_word_count(textops.word_count(corpus(spark, root)))


WORD_TFIDF_SQL = """
WITH tf AS (
  SELECT source_file, word, CAST(count(*) AS BIGINT) AS tf
  FROM (SELECT source_file, unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS word FROM corpus_lines)
  WHERE word <> '' GROUP BY source_file, word
), d AS (SELECT word, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY word),
n AS (SELECT count(DISTINCT source_file) AS f FROM corpus_lines)
SELECT source_file, word, tf, df, tf * ln(n.f / df) AS tfidf FROM tf JOIN d USING (word), n
"""


def word_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """tf * ln(files / document frequency) per file and token."""
    return textops.tfidf(corpus(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tokens (HLL sketch, about 0.4% error)."""
    words = textops.tokenize(corpus(spark, root))
    return words.agg(F.coalesce(sketches.approx_distinct("word"), F.lit(0.0)).alias("distinct_words"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens holding at least 0.1% of all occurrences, from bounded summaries."""
    return sketches.heavy_hitters(textops.tokenize(corpus(spark, root)))


def corpus_search(spark: SparkSession, root: str, query: str = "kel mar tor") -> DataFrame:
    """The ten corpus files that match ``query`` best."""
    return textops.search(corpus(spark, root), query)


def phrase_search(spark: SparkSession, root: str, phrase: str = "ne qui ne") -> DataFrame:
    """All places of ``phrase`` in the corpus files, over line ends too, from a written index of word positions."""
    index = f"{scratch_path(spark, 'word-positions')}/index"
    postings.write_positions(postings.word_positions(corpus(spark, root)), index)
    return postings.find_phrase(spark, index, phrase)


def near_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct lines whose word 3-shingles have Jaccard >= 0.8."""
    return sketches.near_duplicates(corpus(spark, root))


__all__ = [
    "approx_distinct_words",
    "approx_top_words",
    "bigram_count",
    "corpus_search",
    "file_line_numbers",
    "file_line_stats",
    "line_dedup_job",
    "line_frequency",
    "near_duplicate_lines",
    "tokens_table",
    "top_words",
    "word_count",
    "word_count_folded",
    "word_count_job",
    "word_document_frequency",
    "word_file_index",
    "word_share",
    "word_tfidf",
]


# -- stored tables merged batch by batch --------------------------------------


def word_count_store(spark: SparkSession, path: str) -> IncrementalTable:
    """A stored ``word, count`` table; each batch of whole files adds its counts."""
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    return IncrementalTable(spark, path, schema, textops.word_count, lambda parts: sum_by_key(parts, "word", "count", "count"))


def distinct_line_store(spark: SparkSession, path: str) -> IncrementalTable:
    """A stored set of distinct lines; each batch adds those not seen before."""
    schema = T.StructType([T.StructField("value", T.StringType())])
    return IncrementalTable(spark, path, schema, textops.dedup_lines, lambda parts: parts, only_new=True)


# Reference SQL for DuckDB, keyed by query name, for the tests.
ORACLES = {
    "word_count_job": (word_count_job, WORD_COUNT_SQL),
    "line_dedup_job": (line_dedup_job, LINE_DEDUP_SQL),
    "tokens": (tokens_table, TOKENS_SQL),
    "file_line_numbers": (file_line_numbers, FILE_LINE_NUMBERS_SQL),
    "word_share": (word_share, WORD_SHARE_SQL),
    "word_document_frequency": (word_document_frequency, WORD_DOCUMENT_FREQUENCY_SQL),
    "word_file_index": (word_file_index, WORD_FILE_INDEX_SQL),
    "top_words": (top_words, TOP_WORDS_SQL),
    "bigram_count": (bigram_count, BIGRAM_COUNT_SQL),
    "line_frequency": (line_frequency, LINE_FREQUENCY_SQL),
    "file_line_stats": (file_line_stats, FILE_LINE_STATS_SQL),
    "word_tfidf": (word_tfidf, WORD_TFIDF_SQL),
}
