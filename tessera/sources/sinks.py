"""Writers for line-oriented text outputs.

Every sink refuses an output path that overlaps one of the plan's input files:
overwriting a text path that the same plan reads would delete the input
before it is read.  By default an existing output folder is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.storage import read_stored


def _check_overlap(df: DataFrame, path: str) -> None:
    target = path.rstrip("/")
    for f in df.inputFiles():
        if f == target or f.startswith(target + "/") or target.startswith(f.rstrip("/") + "/"):
            raise ValueError(f"output path {path} overlaps input file {f}")
        bare = f.split(":", 1)[1].lstrip("/") if ":" in f else f.lstrip("/")
        tgt = target.split(":", 1)[1].lstrip("/") if ":" in target else target.lstrip("/")
        if bare == tgt or bare.startswith(tgt + "/"):
            raise ValueError(f"output path {path} overlaps input file {f}")


def _as_str(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """Write one text line per row, in the DataFrame's order."""
    _check_overlap(df, path)
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def key_value_line(key: Column | str, value: Column | str) -> Column:
    return F.concat(F.coalesce(_as_str(key), F.lit("")), F.lit("\t"), F.coalesce(_as_str(value), F.lit("")))


def write_key_value(
    df: DataFrame, path: str, key: str, value: str | Column, mode: str = "errorifexists"
) -> None:
    """Write ``key<TAB>value`` lines."""
    write_lines(df, path, key_value_line(key, value), mode)


def write_values(
    df: DataFrame, path: str, cols: Sequence[str], sep: str = " ", mode: str = "errorifexists"
) -> None:
    """Write lines of the given columns joined by ``sep``, with no key and no tab."""
    write_lines(df, path, F.concat_ws(sep, *[_as_str(c) for c in cols]), mode)


def six_decimals(x: Column | str) -> Column:
    """A double as text with exactly six decimals, ties rounded to even."""
    x = F.col(x) if isinstance(x, str) else x
    return F.format_string("%.6f", F.bround(x, 6))


def write_ranks(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``id<TAB>rank`` lines with exactly six decimals, ordered by id."""
    write_key_value(ranks.orderBy("id"), path, "id", six_decimals("rank"), mode)


def write_matrix(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Pack cells ``i, j, weight`` into one ``i<TAB>w1,...,wN`` line per row i.

    Weights are ordered by ``j``.  A row is one record, so this is meant for
    matrices whose rows fit in a task; it is the inverse of ``read_matrix``.
    """
    rows = cells.groupBy("i").agg(
        F.array_sort(F.collect_list(F.struct("j", "weight"))).alias("cells")
    )
    packed = rows.select(
        "i", F.array_join(F.transform("cells", lambda c: c["weight"].cast("string")), ",").alias("w")
    )
    write_key_value(packed.orderBy("i"), path, "i", "w", mode)


def write_counts(spark: SparkSession, path: str, **counts: int) -> None:
    """Write a job's counters, such as skipped lines, as one JSON record."""
    row = spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])
    row.coalesce(1).write.mode("errorifexists").json(path)


class ReplacingOutput:
    """A text output whose runs replace each other without deleting anything.

    Each run writes a folder of its own below ``path`` and is then noted as
    the newest; readers see that one.  So a job never removes a folder that it
    was handed, and a failed run leaves the earlier output in place.
    """

    _RUN = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _newest(self) -> Row | None:
        return read_stored(self.spark, f"{self.path}/runs", self._RUN).orderBy(F.desc("number"), "folder").first()

    def write_text(self, lines: DataFrame) -> None:
        """Write ``lines`` (one string column) as the newest run."""
        self.write(lambda folder: write_lines(lines, folder, F.col(lines.columns[0])))

    def write(self, save: Callable[[str], None]) -> None:
        """Let ``save`` write the newest run to the folder it is given."""
        newest, folder = self._newest(), uuid.uuid4().hex
        save(f"{self.path}/{folder}")
        run = self.spark.createDataFrame([(newest["number"] + 1 if newest else 1, folder)], self._RUN)
        run.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")

    def current(self) -> str | None:
        """Folder of the text files of the newest run, if any."""
        newest = self._newest()
        return f"{self.path}/{newest['folder']}" if newest else None
