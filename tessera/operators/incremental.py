"""Stored tables kept up to date as whole input files arrive in batches.

Every batch adds its own summary, and the names of the source files it read.
A batch drops the files already applied (so a file delivered again changes
nothing) and writes an amount set by its own size, not by the table's.  A batch
that fails counts for nothing and can be applied again.

Reading combines the summaries by key.  ``compacted`` writes them as one batch
into a new folder; do so now and then to keep reads short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.storage import BatchStore

APPLIED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


class IncrementalTable:
    """A stored result to which each batch of files adds its ``summarize`` rows.

    ``combine`` turns the rows of all batches into the result; it must give
    the same for any grouping of the files into batches.  With ``only_new``
    rows that are already stored are not written again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        summarize: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
        side_outputs: dict[str, tuple[T.StructType, Callable[[DataFrame], DataFrame]]] | None = None,
        only_new: bool = False,
    ):
        self.store = BatchStore(spark, path, APPLIED_SCHEMA)
        self.schema = schema
        self.summarize = summarize
        self.combine = combine
        # Tables that accumulate rows per batch, e.g. a quarantine of bad lines.
        self.side_outputs = side_outputs or {}
        self.only_new = only_new

    def stored(self) -> DataFrame:
        """The rows of all batches as they were written."""
        return self.store.read("result", self.schema).select(*self.schema.names)

    def current(self) -> DataFrame:
        return self.combine(self.stored()).select(*self.schema.names)

    def applied(self) -> DataFrame:
        return self.store.entries().select("source_file")

    def side_output(self, name: str) -> DataFrame:
        schema = self.side_outputs[name][0]
        return self.store.read(name, schema).select(*schema.names)

    def apply(self, batch: DataFrame) -> str | None:
        """Add the rows of not-yet-applied files of ``batch``; returns the name of what was added.

        ``batch`` must have a ``source_file`` column.  When every file of the
        batch was already applied nothing is written and None is returned.
        Apply one batch at a time: files that another writer has applied in
        the meantime raise an error.
        """
        known = self.applied().count()
        fresh = batch.join(self.applied(), "source_file", "left_anti")
        files = fresh.select("source_file").distinct()
        if files.isEmpty():
            return None
        result = self.summarize(fresh).select(*self.schema.names)
        tables = {"result": result.subtract(self.stored()) if self.only_new else result}
        for name, (schema, rows) in self.side_outputs.items():
            tables[name] = rows(fresh).select(*schema.names)
        if self.applied().count() != known:
            raise RuntimeError(f"{self.store.path} was changed by another writer")
        return self.store.add(tables, files)

    def compacted(self, path: str) -> IncrementalTable:
        """A copy of the table in a new folder, its result combined into one batch."""
        outputs = self.schema, self.summarize, self.combine, self.side_outputs, self.only_new
        copy = IncrementalTable(self.store.spark, path, *outputs)
        copy.store.add({"result": self.current()} | {name: self.side_output(name) for name in self.side_outputs}, self.applied())
        return copy


def latest_sighting(parts: DataFrame) -> DataFrame:
    """Per device the sighting with the latest time (then largest line id); lines add up."""
    last = F.max(F.struct("last_seen", "last_line_id", "last_ap")).alias("last")
    return parts.groupBy("mac").agg(last, F.sum("lines").alias("lines")).select("mac", "last.*", "lines")
