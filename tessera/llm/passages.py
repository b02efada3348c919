"""Remove passages that occur more than once, byte by byte.

Prefix-free parsing cuts every text at rolling-hash triggers, so equal
passages are cut alike wherever they stand.  A position of the text is then
known by the end of the phrase it lies in and by the phrases that follow.
Positions whose surroundings recur as a whole are settled by counting.  For
the others, near the ends of copied passages, two suffix arrays decide: one of
the phrase ends, one of what follows; together they order the positions as a
suffix array of the whole corpus would, and equal strings are neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

LENGTH = 200
# The trigger of a position is the least hash of TRIGGER bytes in the REACH
# positions from it on, so any string of LENGTH bytes holds its trigger and the
# CORE bytes from there.
TRIGGER = 16
REACH = 128
CORE = LENGTH - REACH + 1
SHARD_ROWS = 20_000
_SLICE_BYTES = 400_000
# Positions cut into phrases at once; their hashes fit into a processor's cache.
BLOCK = 1 << 15
_BYTES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
# The hash of a string is the sum of its bytes' values times powers of an odd base, modulo 2**64.
_BASE = 0xD1342543DE82EF95


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + LENGTH + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def _cut_block(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of :func:`parse` for one block, those without a string included (``at`` is -1)."""
    n = len(data) - LENGTH + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _UP[: len(data)], out=sums[1:])

    def digest(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return ((sums[end] - sums[begin]) * _DOWN[begin]).view(np.int64)

    least = (sums[TRIGGER:] - sums[:-TRIGGER]) * _DOWN[: len(data) - TRIGGER + 1]
    least *= np.uint64(0x9E3779B97F4A7C15)
    least &= np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(least), dtype=np.uint64)
    size = 1
    while size < REACH:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    trigger = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in ends.tolist():
        trigger[max(0, end - LENGTH + 1) : end] = -1
    start = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    stop = np.append(start[1:], n)
    at = trigger[start]
    return {"start": start, "stop": stop, "at": at, "core": digest(at, at + CORE), "whole": digest(start, stop - 1 + LENGTH)}


def parse(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The phrases' triggers in ``data``, texts joined end to end that stop at ``ends``.

    One row for each run of positions with the same trigger: ``start`` and
    ``stop`` of the run, ``at`` (the trigger), ``core`` and ``whole``: hashes of
    the bytes that all strings of the run share and of all that they cover.
    Only positions where a string of LENGTH bytes fits into the text count.
    """
    n = len(data) - LENGTH + 1
    found: dict[str, list[np.ndarray]] = {k: [np.zeros(0, np.int64)] for k in ("start", "stop", "at", "core", "whole")}
    begin = 0
    while begin < n:
        block = data[begin : begin + BLOCK + LENGTH - 1]
        near = ends[np.searchsorted(ends, begin, side="right") : np.searchsorted(ends, begin + len(block))]
        runs = _cut_block(block, near - begin)
        inside = runs["at"] >= 0
        more = begin + BLOCK < n
        # The last run may go on behind the block, and is cut again with the next one.
        inside[-1] &= not more
        for k, values in runs.items():
            found[k].append(values[inside] + (begin if k in ("start", "stop", "at") else 0))
        begin += (int(runs["start"][-1]) if more else 0) or BLOCK
    return {k: np.concatenate(parts) for k, parts in found.items()}


def _slices(batch: pa.RecordBatch):
    """Runs of rows whose texts (the last column) hold about _SLICE_BYTES together."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])).tolist()
    for begin, end in zip(begins, [*begins[1:], batch.num_rows], strict=True):
        yield batch.slice(begin, end - begin)


def _phrases(rows: DataFrame, with_place: bool) -> DataFrame:
    """``core, whole`` of every run of positions, or ``core`` and where the run stands."""

    def cut(batches):
        for batch in batches:
            for part in _slices(batch):
                texts = [x.as_buffer() for x in part.column(2)]
                ends = np.cumsum([t.size for t in texts])
                runs = parse(np.frombuffer(b"".join(texts), np.uint8), ends)
                if not with_place:
                    yield pa.record_batch([pa.array(runs["core"]), pa.array(runs["whole"])], ["core", "whole"])
                    continue
                owner = np.searchsorted(ends, runs["start"], side="right")
                begin = np.concatenate([[0], ends])[owner]
                who = pa.array(owner)
                place = [pa.array(runs[k] - begin) for k in ("start", "stop", "at")]
                yield pa.record_batch([part.column(0).take(who), part.column(1).take(who), pa.array(runs["core"]), *place], ["id", "key", "core", "start", "stop", "at"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, key bigint, core bigint, start bigint, stop bigint, at bigint" if with_place else "core bigint, whole bigint"
    return rows.mapInArrow(cut, schema)


def _ordered(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``strings`` and how many first bytes each shares with the one before it."""
    table = np.zeros((len(strings), -(-width // 8) * 8), np.uint8)
    for row, s in zip(table, strings, strict=True):
        row[: len(s)] = np.frombuffer(s, np.uint8)
    order = np.lexsort(table.view(">u8").T[::-1])
    table = table[order]
    differs = table[1:] != table[:-1]
    shared = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return order, np.concatenate([[-1], shared])


def repeated_positions(before: list[bytes], behind: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each phrase, the distances from its trigger back to positions that start a repeated string.

    ``before`` has the bytes from the first position to the trigger, ``behind``
    those from the trigger to the end of the last position's string; ``copies``
    says how often that surrounding occurs.
    """
    n = len(before)
    farthest = np.array([len(x) for x in before])
    nearest = LENGTH - np.array([len(x) for x in behind])
    ends, shared_ends = _ordered([x[::-1] for x in before], REACH)
    next_, shared_next = _ordered(behind, LENGTH)
    found: list[list[int]] = [[] for _ in range(n)]
    end_class, next_class = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for back in range(int(nearest.min()), int(farthest.max()) + 1):
        rows = np.flatnonzero((nearest <= back) & (back <= farthest))
        end_class[ends] = np.cumsum(shared_ends < back)
        next_class[next_] = np.cumsum(shared_next < LENGTH - back)
        _, which, times = np.unique(end_class[rows] * (n + 1) + next_class[rows], return_inverse=True, return_counts=True)
        for row in rows[(times[which] > 1) | (copies[rows] > 1)].tolist():
            found[row].append(back)
    return [np.array(x, np.int64) for x in found]


def _resolve(group: pd.DataFrame) -> pd.DataFrame:
    surroundings = group.groupby(["before", "behind"], sort=False)
    number = surroundings.ngroup().to_numpy()
    first = np.unique(number, return_index=True)[1]
    distinct = group.iloc[first]
    found = repeated_positions(distinct["before"].tolist(), distinct["behind"].tolist(), np.bincount(number))
    rows, ranges = [], []
    for i, (at, k) in enumerate(zip(group["at"].tolist(), number.tolist(), strict=True)):
        if len(found[k]):
            starts = np.sort(at - found[k])
            cuts = np.flatnonzero(np.diff(starts) > 1)
            for a, b in zip(np.append(starts[0], starts[cuts + 1]).tolist(), np.append(starts[cuts], starts[-1]).tolist(), strict=True):
                rows.append(i), ranges.append((a, b + 1))
    out = group.iloc[rows][["id", "key"]].reset_index(drop=True)
    return out.assign(start=[a for a, _ in ranges], stop=[b for _, b in ranges]).astype({"start": "int64", "stop": "int64"})


def _with_text(rows: DataFrame, lists: DataFrame) -> DataFrame:
    """``rows`` with packed text joined to per-text ``lists``; texts without one have null."""

    def pack(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in _slices(batch):
                packed = pa.array([packer.compress(t.as_buffer()) for t in part.column(2)], pa.binary())
                yield pa.record_batch([part.column(0), part.column(1), packed], ["id", "key", "packed"])

    kind = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(pack, f"id {kind}, key bigint, packed binary")
    lists = lists.withColumnsRenamed({"id": "i", "key": "k"})
    return packed.join(lists, F.col("id").eqNullSafe(F.col("i")) & (F.col("key") == F.col("k")), "left").drop("i", "k")


def _surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around every open phrase of ``texts``."""

    def cut(batches):
        for batch in batches:
            out: list[tuple] = []
            for i, key, packed, phrases in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = zstandard.decompress(packed)
                for p in phrases:
                    a, b, at = p["start"], p["stop"], p["at"]
                    out.append((i, key, p["core"], at, text[a:at], text[at : b - 1 + LENGTH]))
            columns = list(zip(*out, strict=True)) or [[]] * 6
            types = [batch.column(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "key", "core", "at", "before", "behind"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, key bigint, core bigint, at bigint, before binary, behind binary")


def _count_windows(crowded: DataFrame) -> DataFrame:
    """Repeated positions of phrases too many for one task: each string is counted on its own."""
    text, at = F.concat("before", "behind"), F.col("at") - F.octet_length("before")
    windows = crowded.select("id", "key", text.alias("text"), at.alias("first"), F.explode(F.sequence(F.lit(0), F.octet_length(text) - LENGTH)).alias("i"))
    string = F.substring("text", F.col("i") + 1, F.lit(LENGTH))
    named = windows.select("id", "key", (F.col("first") + F.col("i")).alias("start"), F.sha2(string, 256).alias("name"))
    repeated = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    return named.join(repeated, "name").select("id", "key", "start", (F.col("start") + 1).alias("stop"))


def repeated_ranges(rows: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``id, key, ranges``: where strings of LENGTH bytes begin that also begin elsewhere.

    ``rows`` has ``id``, ``key`` (a hash of the text) and ``text`` as bytes.
    """
    cores = _phrases(rows, with_place=False).groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    repeated = cores.where("n > 1").select("core", (F.col("a") != F.col("b")).alias("open"))
    placed = _phrases(rows, with_place=True).join(repeated, "core")
    phrase = F.struct("start", "stop", "at", "core")
    by_text = placed.groupBy("id", "key").agg(
        F.collect_list(F.when(~F.col("open"), F.struct("start", "stop"))).alias("settled"), F.collect_list(F.when(F.col("open"), phrase)).alias("open")
    )
    by_text = stored(by_text, "phrases")
    unsettled = by_text.where(F.size("open") > 0).select("id", "key", "open")
    around = stored(_surroundings(_with_text(rows, unsettled).where("open is not null")), "surroundings")
    sizes = around.groupBy("core").agg(F.count(F.lit(1)).alias("n"))
    crowded = sizes.where(F.col("n") > shard_rows).select("core")
    shards = max(1, around.count() // shard_rows * 2)
    fit = around.join(crowded, "core", "left_anti").withColumn("shard", F.pmod("core", F.lit(shards)))
    kind = rows.schema["id"].dataType.simpleString()
    found = fit.groupBy("shard").applyInPandas(_resolve, f"id {kind}, key bigint, start bigint, stop bigint")
    found = found.unionByName(_count_windows(around.join(crowded, "core", "left_semi")))
    settled = by_text.select("id", "key", F.explode("settled").alias("r")).select("id", "key", "r.start", "r.stop")
    return found.unionByName(settled).groupBy("id", "key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def covered(size: int, ranges: list[dict] | None) -> list[tuple[int, int]]:
    """The maximal runs of bytes that strings beginning in ``ranges`` cover."""
    runs: list[list[int]] = []
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges or ()):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop - 1 + LENGTH)
        else:
            runs.append([start, stop - 1 + LENGTH])
    return [(a, min(b, size)) for a, b in runs]


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Every text without the bytes of strings of LENGTH bytes that begin more than once.

    Strings are compared within and across texts as UTF-8 bytes, overlapping
    ones included, and judged on the texts as given; all occurrences go.
    Returns one row per input row: ``<id_column>, n_bytes, n_removed, n_spans,
    kept`` with the remaining bytes.  Null texts count as empty; repeated rows
    are copies of each other.  Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(body).alias("key"), F.encode(body, "UTF-8").alias("text"))
    texts = _with_text(rows, repeated_ranges(rows, shard_rows))

    def clean(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, out = batch.slice(start, 256), []
                for packed, ranges in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                    data = zstandard.decompress(packed)
                    runs = covered(len(data), ranges)
                    edges = [0, *(x for run in runs for x in run), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    out.append((len(data), len(data) - len(kept), len(runs), kept))
                columns = zip(*out, strict=True)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([part.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    cleaned = texts.mapInArrow(clean, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return cleaned.withColumnRenamed("id", id_column)
