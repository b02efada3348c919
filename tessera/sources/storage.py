"""Tables that grow by whole batches, kept in plain parquet folders.

The rows of a batch are appended under a name of their own.  The batch counts
once its entries are written, as one small file and last, so what a failed
batch leaves behind is never read and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The parquet table at ``path``, or an empty one before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class BatchStore:
    """Named tables below one folder, each holding the rows of all finished batches.

    ``entries`` is the schema of what is noted about a batch, such as the
    files it read; every batch needs at least one entry.
    """

    def __init__(self, spark: SparkSession, path: str, entries: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self._entries = entries

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_stored(self.spark, f"{self.path}/{name}", T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())]))

    def entries(self) -> DataFrame:
        """The entries of all finished batches, with their ``batch``."""
        return self._read("batches", self._entries)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of table ``name`` of all finished batches, with their ``batch``."""
        return self._read(name, schema).join(self.entries().select(BATCH), BATCH, "left_semi")

    def add(self, tables: dict[str, DataFrame], entries: DataFrame) -> str:
        """Append one batch to ``tables`` and return its name."""
        batch = uuid.uuid4().hex
        for name, rows in tables.items():
            rows.withColumn(BATCH, F.lit(batch)).write.mode("append").partitionBy(BATCH).parquet(f"{self.path}/{name}")
        entries.withColumn(BATCH, F.lit(batch)).coalesce(1).write.mode("append").parquet(f"{self.path}/batches")
        return batch


def append_unseen(rows: DataFrame, path: str, key: str | list[str], partition: str | None = None) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks, one for each, and return the table.

    A run that failed half-way is completed by the next one.  With
    ``partition``, a column that equal keys share, only the partitions of the
    new rows are searched.
    """
    spark, schema = rows.sparkSession, rows.schema
    keys = [key] if isinstance(key, str) else key
    known = read_stored(spark, path, schema)
    if partition:
        known = known.join(F.broadcast(rows.select(partition).distinct()), partition, "left_semi")
    new = rows.join(known.select(keys), keys, "left_anti").select(schema.names).dropDuplicates(keys)
    # Rebalancing gives a partition few files, and a busy one more than one task.
    writer = (new.hint("rebalance", partition) if partition else new).write.mode("append")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return read_stored(spark, path, schema).select(schema.names)
