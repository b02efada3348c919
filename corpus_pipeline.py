"""Prepare a text corpus for training, stage by stage.

``run`` applies the stages to the ``documents`` table in a folder.  Each stage
takes what its predecessor kept; its result is written to the shared scratch
folder and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, jobs, line_dedup, mixing, quality, simhash
from tessera.llm.common import stored


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from the labels in ``sf_dir``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    forest = quality.train(docs, labels.where(~jobs.held_out()))
    return docs.where(quality.score(F.col("text"), forest) >= quality.ACCEPT_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    return cleaned.select(*docs.columns).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, jobs.ranks_path())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_recurring_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus in ``sf_dir`` after all stages: token ids of the documents that train."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
