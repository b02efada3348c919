"""The corpus operators applied to the standard tables.

Each job is a function ``(spark, root) -> DataFrame`` over whole tables in
``root``: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label) and
``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact_dedup, html_text, line_dedup, mixing, passages, pii, quality, simhash, url_filter, vector_search

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def ranks_path() -> str:
    """The merge ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def held_out() -> Column:
    """Whether a document belongs to the quarter whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every text, with digests of its token ids and of the text they decode to."""
    tokens = bpe.encode_texts(_table(spark, root, "documents"), ranks_path())
    decoded = bpe.decode_tokens(tokens, ranks_path())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text without passages of 200 bytes or more that occur elsewhere."""
    cleaned = passages.drop_repeated_passages(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of all with an equal text."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text: counts by kind, and where it and the terms that disclose it stand."""
    found = pii.sanitise(_table(spark, root, "documents"))
    counts = [pii.count_kind(F.col("base"), k).alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.describe(F.col("base")), 256).alias("base_sha256"), pii.describe(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_vectors(_table(spark, root, "embeddings"), lambda i: i % 20 == 0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model that never sees the held-out quarter's labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    forest = quality.train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), forest).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT_SCORE).cast("int"))


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines whose template recurs across documents."""
    return line_dedup.drop_recurring_lines(_table(spark, root, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a balanced mix of the sources takes from every document."""
    mixed = mixing.mix(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, root, "pages"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages")
    return html_text.main_text(pages, html_text.train(pages))
