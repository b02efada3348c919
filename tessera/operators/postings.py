"""Where every word stands: a stored index of word positions, and phrases found with it.

The words of a document are numbered through all its lines.  The index cuts
these numbers into blocks and keeps one record for each word, document and
block: small distances from the block's start, which parquet packs into a few
bits each.  So the places of a frequent word fill many records, none larger
than a block.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import TOKEN_SEPARATORS, tokens
from tessera.operators.ordered import line_numbers, offset_bucket
from tessera.operators.text import fold_word, folded

BLOCK_WORDS = 4096


def word_positions(df: DataFrame, col: str = "value", doc: str = "source_file", offset: str = "line_offset") -> DataFrame:
    """Every folded word with its number in its document: ``<doc>, position, word, <offset>``.

    Numbers start at 1 and run through the lines in ascending ``offset``.
    Tokens that fold to nothing are no words.
    """
    found = df.select(doc, offset, tokens(F.col(col)).alias("found")).where(F.size("found") > 0)
    lines = found.select(doc, offset, folded(F.array_join("found", "\n")).alias("text"))
    words = F.filter(F.split("text", "\n"), lambda w: w != "")
    # Whole lines are sent between tasks and numbered; only then do their words become rows.
    numbered = line_numbers(lines, [doc], [offset], offset_bucket(offset), "first", F.size(words))
    placed = numbered.select(doc, "first", F.posexplode(words).alias("after", "word"), offset)
    return placed.select(doc, (F.col("first") + F.col("after")).alias("position"), "word", offset)


def write_positions(words: DataFrame, path: str, doc: str = "source_file", offset: str = "line_offset") -> None:
    """Write the index of ``words`` (from :func:`word_positions`) to ``path``, which must not exist.

    Records lie sorted by word over all files, so a search reads only the
    files and row groups whose range holds its words.
    """
    block = F.floor(F.col("position") / BLOCK_WORDS)
    line = F.min(offset)
    entry = F.struct((F.col("position") % BLOCK_WORDS).cast("smallint").alias("place"), F.col(offset).alias("line"))
    # The words of a record meet where it will be written, so they move only once.
    order = ["word", "doc", "block"]
    placed = words.select("word", F.col(doc).alias("doc"), block.alias("block"), "position", offset).repartitionByRange(*order)
    records = placed.groupBy(*order).agg(line.alias("first_line"), F.array_sort(F.collect_list(entry)).alias("places"))
    near = F.transform("places", lambda p: F.struct(p["place"].alias("place"), (p["line"] - F.col("first_line")).alias("line")))
    records.withColumn("places", near).sortWithinPartitions(*order).write.parquet(path)


def find_phrase(spark: SparkSession, path: str, phrase: str, doc: str = "source_file", offset: str = "line_offset") -> DataFrame:
    """All places of ``phrase`` in the index at ``path``: ``<doc>, position, <offset>`` of its first word.

    Each place of a word votes for the phrase starts that would put it there;
    a start with all votes holds the phrase.  Places may overlap; a phrase
    without words has none.
    """
    wanted = [w for w in map(fold_word, re.split(TOKEN_SEPARATORS, phrase)) if w]
    steps = F.create_map(*[x for w in set(wanted) for x in (F.lit(w), F.array(*[F.lit(i) for i, v in enumerate(wanted) if v == w]))]) if wanted else None
    index = spark.read.parquet(path).where(F.col("word").isin(wanted))
    if steps is None:
        return index.select(F.col("doc").alias(doc), F.lit(0).cast("bigint").alias("position"), F.col("first_line").alias(offset))
    found = index.select("doc", "word", "block", "first_line", F.inline("places"))
    votes = found.select(
        "doc", (F.col("block") * BLOCK_WORDS + F.col("place")).alias("at"), (F.col("first_line") + F.col("line")).alias("line"), F.explode(steps[F.col("word")]).alias("step")
    )
    starts = votes.groupBy("doc", (F.col("at") - F.col("step")).alias("position")).agg(
        F.count(F.lit(1)).alias("votes"), F.min(F.when(F.col("step") == 0, F.col("line"))).alias(offset)
    )
    return starts.where(F.col("votes") == len(wanted)).select(F.col("doc").alias(doc), "position", offset)
