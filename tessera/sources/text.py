"""Readers for line-oriented text inputs and for the standard parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.records import edge_fields
from tessera.functions.text import field, field_count, parent_dir, split_fields


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored in folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line (``value``) of the text files, empty lines included.

    Only line feed ends a line, so a carriage return inside a line stays part
    of it, as do all other characters.  Files whose names start with ``_`` or
    ``.`` are skipped.
    """
    return spark.read.option("lineSep", "\n").text(_paths(paths)).select("value")


def read_lines_with_offset(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Each line with its byte offset in its file: ``offset BIGINT, value STRING``.

    Lines end at LF, CR or CRLF.  Spark reads a large file in several blocks;
    a line's offset is the length of all blocks before its own plus that of
    the lines before it in the block, so no task handles more than one block
    of a file at once.  A byte order mark is not counted.
    """
    block = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(_paths(paths)).select(*block, F.monotonically_increasing_id().alias("line"), "value")
    # A carriage return before the line feed belongs to the line's end; others end lines of their own.
    ends_in_cr = F.endswith("value", F.lit("\r"))
    parts = F.split(F.when(ends_in_cr, F.expr("left(value, length(value) - 1)")).otherwise(F.col("value")), "\r", -1)
    cut = lines.select("file", "block", "line", ends_in_cr.cast("int").alias("cr"), F.size(parts).alias("parts"), F.posexplode(parts).alias("part", "value"))
    end = F.when(F.col("part") == F.col("parts") - 1, F.col("cr")).otherwise(0) + 1
    sized = cut.select("file", "block", "line", "part", "value", (F.octet_length("value") + end).cast("bigint").alias("size"))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = sized.groupBy("file", "block").agg(F.sum("size").alias("size"))
    starts = blocks.select("file", "block", before(Window.partitionBy("file").orderBy("block")).alias("start"))
    inside = sized.select("file", "block", "value", before(Window.partitionBy("file", "block").orderBy("line", "part")).alias("inside"))
    return inside.join(starts, ["file", "block"]).select((F.col("start") + F.col("inside")).alias("offset"), "value")


def read_tagged(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read several inputs as one bag, labelling each line with its parent folder.

    Columns ``dataset, value``; ``dataset`` is the name of the folder that
    holds the line's file.
    """
    df = spark.read.option("lineSep", "\n").text(_paths(paths))
    # The path is percent-encoded, except that a plus sign stands for itself.
    folder = F.url_decode(F.replace(parent_dir(F.col("_metadata.file_path")), F.lit("+"), F.lit("%2B")))
    return df.select(folder.alias("dataset"), "value")


def with_dataset(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``dataset``, the parent folder name of each row's file path."""
    return df.withColumn("dataset", parent_dir(F.col(path_col)))


def read_pairs(
    spark: SparkSession,
    paths: str | Sequence[str],
    names: tuple[str, str] = ("src", "dst"),
    types: tuple[str, str] = ("bigint", "bigint"),
) -> DataFrame:
    """Read ``a<TAB or comma>b`` lines into two typed columns.

    Extra fields are ignored.  A line with fewer than two fields, or a field
    that does not convert, fails the job with the offending line in the error.
    """
    return parse_pairs(read_lines(spark, paths), names, types)


def parse_pairs(
    lines: DataFrame,
    names: tuple[str, str] = ("src", "dst"),
    types: tuple[str, str] = ("bigint", "bigint"),
    col: str = "value",
) -> DataFrame:
    """Typed two-column form of tab- or comma-separated lines; bad lines raise."""
    parts = edge_fields(F.col(col))
    first = field(parts, 1).try_cast(types[0])
    second = field(parts, 2).try_cast(types[1])
    bad = (field_count(parts) < 2) | first.isNull() | second.isNull()
    checked = F.when(
        bad, F.raise_error(F.concat(F.lit("unreadable pair line: "), F.coalesce(F.col(col), F.lit("NULL"))))
    )
    return lines.select(
        F.coalesce(checked.cast(types[0]), first).alias(names[0]), second.alias(names[1])
    )


def read_matrix(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``i<TAB>w1,w2,...,wN`` rows into cells ``i, j, weight`` (j from 1)."""
    return parse_matrix(read_lines(spark, paths))


def parse_matrix(lines: DataFrame, col: str = "value") -> DataFrame:
    """Unpivot dense matrix text rows into one cell per weight."""
    parts = split_fields(F.col(col), "\t")
    row = lines.select(
        field(parts, 1).cast("bigint").alias("i"),
        F.split(field(parts, 2), ",", -1).alias("weights"),
    )
    return row.select(
        "i", F.posexplode("weights").alias("pos", "w")
    ).select("i", (F.col("pos") + 1).cast("bigint").alias("j"), F.col("w").cast("double").alias("weight"))
