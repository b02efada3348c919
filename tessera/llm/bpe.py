"""Byte-level BPE encoding and decoding with a rank queue.

A text is split by the tokenizer's pattern and every piece is merged on its
own.  Pairs that can merge wait in one bucket per merge rank; a hierarchical
bitmap over the ranks finds the lowest waiting rank with two find-first-set
steps, so a piece of n bytes takes O(n log n) time however long it is.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces whose ids a worker remembers, and the longest piece worth remembering.
MEMO_PIECES = 500_000
MEMO_CHARS = 48

_WORD = 8  # a word of the bitmap holds 2**8 ranks
_MASK = (1 << _WORD) - 1


class Codec:
    """Encodes and decodes texts by one file of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # The bytes of all tokens in one array, and where each token lies in it.
        known = sorted((rank, token) for token, rank in ranks.items())
        self._bytes = np.frombuffer(b"".join(token for _, token in known), np.uint8)
        self._size = np.zeros(known[-1][0] + 1 if known else 0, np.int64)
        self._size[[rank for rank, _ in known]] = [len(token) for _, token in known]
        self._start = np.cumsum(self._size) - self._size
        # The rank at which each pair of bytes merges, -1 if never.
        self._pairs = [ranks.get(bytes(pair), -1) for pair in product(range(256), repeat=2)]
        # The lower level of the bitmap: one bit for each rank that has a bucket.
        self._words = [0] * ((max(ranks.values(), default=0) >> _WORD) + 1)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the lowest rank merges first, leftmost on ties."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n, rank_of, words, pairs = len(piece), ranks.get, self._words, self._pairs
        # Part i spans piece[i:after[i]]; waiting[i] is the rank at which it
        # merges with the part behind it.  Bucket entries that disagree are stale.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting = [pairs[a << 8 | b] for a, b in pairwise(piece)]
        waiting.append(-1)
        buckets: dict[int, list[int]] = {}
        for i, rank in enumerate(waiting):
            if rank in buckets:
                buckets[rank].append(i)
            else:
                buckets[rank] = [i]
        del buckets[-1]
        occupied = 0  # the upper level: one bit for each word with a bit set
        for rank in buckets:
            words[rank >> _WORD] |= 1 << (rank & _MASK)
            occupied |= 1 << (rank >> _WORD)
        while occupied:
            high = (occupied & -occupied).bit_length() - 1
            word = words[high]
            rank = high << _WORD | (word & -word).bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                words[high] = word = word & (word - 1)
                if not word:
                    occupied &= occupied - 1
            if waiting[i] != rank:
                continue
            gone = after[i]
            after[i] = following = after[gone]
            waiting[gone] = -1
            if following < n:
                before[following] = i
                waiting[i] = new = rank_of(piece[i : after[following]], -1)
                if new >= 0:
                    if new in buckets:
                        heappush(buckets[new], i)
                    else:
                        buckets[new] = [i]
                        words[new >> _WORD] |= 1 << (new & _MASK)
                        occupied |= 1 << (new >> _WORD)
            else:
                waiting[i] = -1
            i = before[i]
            if i >= 0:
                waiting[i] = new = rank_of(piece[i:following], -1)
                if new >= 0:
                    if new in buckets:
                        heappush(buckets[new], i)
                    else:
                        buckets[new] = [i]
                        words[new >> _WORD] |= 1 << (new & _MASK)
                        occupied |= 1 << (new >> _WORD)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def _packed(self, piece: str) -> bytes:
        packed = self._older.get(piece) or array("I", self.merge(piece.encode("utf-8"))).tobytes()
        if len(piece) <= MEMO_CHARS:
            if len(self._memo) >= MEMO_PIECES:
                # Frequent pieces come back from the older half when next seen.
                self._older, self._memo = self._memo, {}
            self._memo[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        known, packed = self._memo, self._packed
        return b"".join([known.get(piece) or packed(piece) for piece in self._split(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        ids = np.frombuffer(ids, np.uint32)
        size = self._size[ids]
        ends = np.cumsum(size)
        # Each byte's place in the array: the start of its token plus its place inside it.
        places = np.repeat(self._start[ids] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
        return self._bytes[places].tobytes()


@lru_cache(maxsize=2)
def load_codec(ranks_file: str) -> Codec:
    """The codec of a ``.tiktoken`` rank file, loaded once per worker process."""
    with open(ranks_file, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return Codec({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_texts(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``<id_column>, token_ids, n_tokens``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers.  A
    null text counts as empty and has no tokens; each input row gives one
    output row, repeated rows included.  Other columns are not read.
    ``ranks_file`` must be readable at the same path on every machine.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = load_codec(ranks_file)
        ids = [codec.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], ["id", "token_ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    packed = map_slices(rows, encode, f"id {kind}, token_ids binary")
    n_tokens = (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens")
    return packed.select(F.col("id").alias(id_column), "token_ids", n_tokens)


def decode_tokens(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that its packed ``token_ids`` stand for.

    Null ids decode to no bytes.
    """
    schema = tokens.drop("decoded").schema.add("decoded", "binary")
    place = schema.names.index("token_ids")

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = load_codec(ranks_file)
        out = [codec.decode(x) if x else b"" for x in batch.column(place).to_pylist()]
        return pa.record_batch([*batch.columns, pa.array(out, pa.binary())], schema.names)

    return map_slices(tokens.drop("decoded"), decode, schema)
