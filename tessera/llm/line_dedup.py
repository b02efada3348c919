"""Drop lines whose template recurs across documents.

A line is filed in a tree of fixed depth: by its number of words, then by its
leading words, then by the rest.  Fields that vary are generalised on the way
down: a leading word with a digit, and in the rest also addresses, links and
quoted values.  Lines that end in the same leaf share a template, such as one
notice with different dates or numbers.  Lines that are equal word for word need
no such evidence: they recur from the second document on.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import map_slices, stored

LEADING_WORDS = 3
LEAST_WORDS = 4
LEAST_CONSTANT_WORDS = 3
LEAST_DOCUMENTS = 5
BROADCAST_LEAVES = 1_000
FIELD = "<*>"
_DIGIT = re.compile(r"\d").search
_VARIABLE = re.compile(r"""\d|@|://|^["<\[(].*[">\])][.,;:]?$""").search
# A line without any of these has no field to generalise.
_HINT = re.compile(r"""[\d@/"<\[(]""").search
_LETTER = re.compile(r"[^\W\d_]").search


def template(line: str, leading_words: int = LEADING_WORDS) -> tuple[int, tuple[str, ...], tuple[str, ...]]:
    """The path of a line in the tree: word count, leading words, other words."""
    words = line.split()
    if not _HINT(line):
        return len(words), tuple(words[:leading_words]), tuple(words[leading_words:])
    head = tuple(FIELD if _DIGIT(w) else w for w in words[:leading_words])
    return len(words), head, tuple(FIELD if _VARIABLE(w) else w for w in words[leading_words:])


def leaves(line: str, leading_words: int = LEADING_WORDS, least_words: int = LEAST_WORDS) -> tuple[bytes | None, bytes | None]:
    """128-bit names of the line's words and of its template.

    Both are None for blank lines, the second also for lines of fewer than
    ``least_words`` words, for those without fields and for those that are
    little else, such as rows of a table: their template would say nothing.
    """
    words = line.split()
    if not words:
        return None, None
    exact = xxhash.xxh3_128_digest("\n".join(words).encode("utf-8"))
    if len(words) < least_words or not _HINT(line):
        return exact, None
    count, head, rest = template(line, leading_words)
    constant = [w for w in (*head, *rest) if w != FIELD and _LETTER(w)]
    if [*head, *rest] == words or len(set(constant)) < LEAST_CONSTANT_WORDS or 2 * len(constant) < count:
        return exact, None
    return exact, xxhash.xxh3_128_digest("\n".join((str(count), *head, *rest)).encode("utf-8"))


def drop_recurring_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
    leading_words: int = LEADING_WORDS,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``.

    A line recurs when two documents hold the same words, or at least
    ``least_documents`` documents its template; it stays in the document with
    the smallest id and goes from all others.
    Lines of fewer than ``least_words`` words have no template, and blank lines
    always stay.  Adds ``n_lines``
    and ``n_dropped`` (any columns of those names are replaced) and keeps all
    other columns.  A null text stays null with no lines; documents that
    repeat id and text are one document and change alike.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))

    def file(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [{leaves(line, leading_words, least_words) for line in t.split("\n")} if t else () for t in batch.column(2).to_pylist()]
        names = [pa.array([list({x[k] for x in f} - {None}) for f in found], pa.list_(pa.binary())) for k in (0, 1)]
        return pa.record_batch([batch.column(0), batch.column(1), *names], ["id", "key", "exact", "general"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), key.alias("key"), F.col(text).alias("text"))
    filed = stored(map_slices(rows, file, f"id {kind}, key bigint, exact array<binary>, general array<binary>"), "line-leaves")
    # Repeated rows are one document, and count once.
    filed = filed.dropDuplicates(["id", "key"])
    exact = F.transform("exact", lambda x: F.struct(x.alias("leaf"), F.lit(2).alias("least")))
    general = F.transform("general", lambda x: F.struct(x.alias("leaf"), F.lit(least_documents).alias("least")))
    filed = filed.select("id", "key", F.inline(F.concat(exact, general)))
    owner = F.struct("id", "key")
    holders = filed.groupBy("leaf", "least").agg(F.count(F.lit(1)).alias("n"), F.min(owner).alias("first"))
    recurring = stored(holders.where(F.col("n") >= F.col("least")), "recurring-leaves")
    # The most frequent templates meet their lines where these are; of the rest,
    # none holds more than a small share of all lines.
    frequent = F.broadcast(recurring.orderBy(F.desc("n"), "leaf").limit(BROADCAST_LEAVES).select("leaf", "first"))
    rest = filed.join(frequent, "leaf", "left_anti").join(recurring.select("leaf", "first"), "leaf")
    gone = filed.join(frequent, "leaf").unionByName(rest).where(~owner.eqNullSafe(F.col("first")))
    gone = gone.groupBy(F.col("id").alias("__id"), F.col("key").alias("__key")).agg(F.collect_set("leaf").alias("__gone"))
    marked = docs.select(*columns, key.alias("__text_key")).join(
        gone, F.col(id_column).eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key")), "left"
    )
    marked = marked.select(*columns, "__gone")
    place = columns.index(text)
    schema = docs.select(*columns).schema.add("n_lines", T.LongType()).add("n_dropped", T.LongType())

    def rebuild(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, lines, dropped = [], [], []
        for t, out in zip(batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist(), strict=True):
            parts = t.split("\n") if t is not None else []
            kept = parts
            if out:
                out = set(out)
                kept = [x for x in parts if out.isdisjoint(leaves(x, leading_words, least_words))]
            texts.append(None if t is None else "\n".join(kept))
            lines.append(len(parts))
            dropped.append(len(parts) - len(kept))
        arrays = [*batch.columns[: len(columns)], pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
        arrays[place] = pa.array(texts, pa.string())
        return pa.record_batch(arrays, schema.names)

    return map_slices(marked, rebuild, schema)
