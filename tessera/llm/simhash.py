"""Near-duplicate texts by SimHash fingerprints, compared tile by tile.

Distinct fingerprints are sorted by their number of set bits and cut into
tiles.  Two fingerprints within ``radius`` bits cannot differ by more than
``radius`` in that number, so only tiles whose ranges are that close meet.
Inside such a pair the same bound on the four 16-bit quarters leaves few
rows for the exact exclusive-or and bit count in numpy.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_slices, stored
from tessera.llm.components import component_roots

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_ROWS = 131_072
_HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the lower-cased (A to Z) word shingles of ``text``.

    A bit is set when more than half of the shingles' hashes have it.  Repeats
    count; a text of fewer words is one shingle; no words give zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start : start + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, key, fingerprint`` of every row of ``docs``: its text's hash and SimHash, both as signed 64-bit integers."""

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()], np.uint64)
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], ["id", "key", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), _text_key(text).alias("key"), F.col(text).alias("text"))
    return map_slices(rows, compute, f"id {kind}, key bigint, fingerprint bigint")


def _quarters(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def _by_quarters(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``prints`` sorted by the bit counts of their quarters, the distinct counts, and where each begins."""
    counts, group = np.unique(_quarters(prints), axis=0, return_inverse=True)
    order = np.argsort(group.ravel(), kind="stable")
    return order, counts, np.searchsorted(group.ravel()[order], np.arange(len(counts) + 1))


def link_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Links that connect all fingerprints within ``radius`` bits, as pairs of fingerprints.

    Compares ``left`` with ``right`` (with itself if None).  Every group that
    the close pairs connect comes back as a star, so a tile pair returns fewer
    links than it has fingerprints.
    """
    prints = left if right is None else np.concatenate([left, right])
    a_order, a_counts, a_start = _by_quarters(left)
    b_order, b_counts, b_start = (a_order, a_counts, a_start) if right is None else _by_quarters(right)
    b_prints = (left if right is None else right)[b_order]
    b_group = np.repeat(np.arange(len(b_counts)), np.diff(b_start))
    b_place = b_order + (0 if right is None else len(left))
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for k in range(len(a_counts)):
        near = np.abs(b_counts - a_counts[k]).sum(axis=1) <= radius
        columns = np.flatnonzero(near[b_group])
        if not len(columns):
            continue
        # A few rows at a time: a tile of equal bit counts must not build one huge matrix.
        step = max(1, 4_000_000 // len(columns))
        for start in range(a_start[k], a_start[k + 1], step):
            rows = a_order[start : min(start + step, a_start[k + 1])]
            close = np.bitwise_count(left[rows][:, None] ^ b_prints[columns][None, :]) <= radius
            i, j = np.nonzero(close)
            i, j = rows[i], b_place[columns[j]]
            while len(apart := np.flatnonzero(root[i] != root[j])):
                i, j = i[apart], j[apart]
                for x, y in zip(i[:1000].tolist(), j[:1000].tolist(), strict=True):
                    x, y = find(x), find(y)
                    root[max(x, y)] = min(x, y)
                while (root != root[root]).any():
                    root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.column_stack([prints[linked], prints[root[linked]]])


def near_links(prints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints within ``radius`` bits."""
    counted = prints.select("fingerprint", F.bit_count("fingerprint").cast("int").alias("bits"))
    # At most 65 rows: how many fingerprints have each number of set bits.
    sizes = {r["bits"]: r["n"] for r in counted.groupBy("bits").agg(F.count(F.lit(1)).alias("n")).collect()}
    bands: list[list[int]] = []  # lowest and highest bit count, rows
    for bits in sorted(sizes):
        if bands and bands[-1][2] + sizes[bits] <= tile_rows:
            bands[-1][1:] = [bits, bands[-1][2] + sizes[bits]]
        else:
            bands.append([bits, bits, sizes[bits]])
    tiles = [-(-n // tile_rows) for _, _, n in bands]
    begin = np.concatenate([[0], np.cumsum(tiles)]).astype(int).tolist()
    slots = [[0, 1, 0, 0] for _ in range(65)]  # by bit count: first tile, tiles, first and last partner
    for k, (low, high, _) in enumerate(bands):
        partners = [j for j, (lo, hi, _) in enumerate(bands) if lo - high <= radius and low - hi <= radius]
        for bits in range(low, high + 1):
            slots[bits] = [begin[k], tiles[k], begin[partners[0]], begin[partners[-1] + 1] - 1]
    slot = F.element_at(F.array(*[F.array(*map(F.lit, s)) for s in slots]), F.col("bits") + 1)
    placed = counted.select("fingerprint", slot.alias("slot"))
    tile = F.col("slot")[0] + F.pmod(F.xxhash64("fingerprint"), F.col("slot")[1]).cast("int")
    placed = placed.select("fingerprint", tile.alias("tile"), F.explode(F.sequence(F.col("slot")[2], F.col("slot")[3])).alias("other"))
    pairs = placed.select(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "fingerprint")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        first = rows["tile"].to_numpy() == key[0]
        left, right = values[first], None if key[0] == key[1] else values[~first]
        if not len(left) or right is not None and not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        return pd.DataFrame(link_tiles(left, right, radius).view(np.int64), columns=["a", "b"])

    return pairs.groupBy("low", "high").applyInPandas(compare, "a bigint, b bigint")


def _first_rows(rows: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """``fingerprint, first``: the row (``id, key``) with the smallest id in each fingerprint's component."""
    first = F.struct(F.col("id").isNull().alias("nameless"), "id", "key")
    distinct = rows.groupBy("fingerprint").agg(F.min(first).alias("first"))
    roots = component_roots(near_links(distinct.select("fingerprint"), radius, tile_rows))
    member = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = member.groupBy("root").agg(F.min("first").alias("first"))
    return member.select("fingerprint", "root").join(least, "root").select("fingerprint", "first")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """``<id_column>, fingerprint, component_id`` of every row of ``docs``.

    Texts link when their fingerprints differ in at most ``radius`` bits; the
    component is the smallest id that links reach, the row's own included
    (null only where all its ids are null).  Null and blank texts have
    fingerprint zero and link like any other.  Repeated rows come back as
    often as given.  Other columns are not read.
    """
    rows = stored(fingerprints(docs, id_column, text, shingle_words), "fingerprints")
    labels = _first_rows(rows, radius, tile_rows).select("fingerprint", F.col("first.id").alias("component_id"))
    return rows.join(labels, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the smallest id.

    Rows that repeat id and text count as one document, and one of them stays;
    different texts under one id are judged apart.
    """
    rows = stored(fingerprints(docs, id_column, text), "fingerprints")
    keep = _first_rows(rows, RADIUS, TILE_ROWS).select(F.col("first.id").alias("__id"), F.col("first.key").alias("__key")).distinct()
    named = docs.withColumn("__text_key", _text_key(text))
    stay = named.join(keep, F.col(id_column).eqNullSafe(F.col("__id")) & (F.col("__text_key") == F.col("__key")), "left_semi")
    return stay.dropDuplicates([id_column, "__text_key"]).select(*docs.columns)
