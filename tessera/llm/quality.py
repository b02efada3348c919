"""Text quality scores from histogram gradient-boosted trees.

Each text is described by statistics of its characters, words and lines.
Trees grow on binned statistics: one histogram of gradients per statistic and
level finds every split.  The finished trees are flattened into arrays, so a
batch of documents walks all of them together in numpy.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import map_slices

ACCEPT_SCORE = 0.7
# Labelled rows a model is fitted on, at most.
TRAIN_ROWS = 20_000
BINS, TREES, DEPTH, RATE, SHRINK, LEAST_WEIGHT = 64, 80, 4, 0.15, 1.0, 2.0

_SYMBOLS = np.frombuffer(b"#$%&*|!<>{}=_~^@+\\/", np.uint8)
STATISTICS = (
    "bytes", "upper", "lower", "digits", "spaces", "stops", "symbols", "other_ascii", "beyond_ascii", "top_byte",
    "words", "word_bytes", "distinct_words", "top_word", "repeated_neighbours", "upper_words", "symbol_words", "bare_symbols",
    "lines", "distinct_lines", "worst_line",
)


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; all zero without any text."""
    data = (text or "").encode("utf-8")
    if not data:
        return [0.0] * len(STATISTICS)
    n = len(data)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower, digits = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum()
    spaces, stops = seen[[32, 9, 10, 11, 12, 13]].sum(), seen[[44, 46]].sum()
    symbols, beyond = seen[_SYMBOLS].sum(), seen[128:].sum()
    rest = n - upper - lower - digits - spaces - stops - symbols - beyond
    characters = [np.log1p(n), *(x / n for x in (upper, lower, digits, spaces, stops, symbols, rest, beyond, np.delete(seen, 32).max()))]
    words = data.split()
    m = max(1, len(words))
    counts = Counter(words)
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    tails = [w for w in words if w[-1] in b"#$%&*|!"]
    upper_words = sum(map(bytes.isupper, words))
    per_word = [
        np.log1p(len(words)), sum(map(len, words)) / m, len(counts) / m, max(counts.values(), default=0) / m,
        repeated / m, upper_words / m, len(tails) / m, sum(len(w) == 1 for w in tails) / m,
    ]
    lines = [line for line in data.split(b"\n") if line]
    worst = max((1 - len(line.translate(None, b"#$%&*|!")) / len(line) for line in lines), default=0.0)
    return [*characters, *per_word, np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)), worst]


@dataclass
class Forest:
    """Complete trees of one depth as arrays: node k's children are 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        tree = np.arange(trees)[None, :]
        node = np.zeros((len(rows), trees), np.int64)
        for _ in range(inner.bit_length()):
            right = np.take_along_axis(rows, self.feature[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.base + self.value[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Boosted trees for labels 0 and 1; without rows a forest that accepts everything."""
    n, width = rows.shape
    share = np.clip((labels.sum() + 1) / (n + 1), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    forest = Forest(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not n:
        return forest
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T  # statistic x inner edges
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)])
    score = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes = 2**level
            place = node * BINS + binned
            g, h = (np.stack([np.bincount(p, x, nodes * BINS).reshape(nodes, BINS) for p in place]).cumsum(axis=2) for x in (gradient, weight))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SHRINK) + (g_all - g) ** 2 / (h_all - h + SHRINK) - g_all**2 / (h_all + SHRINK)
            gain[(h < LEAST_WEIGHT) | (h_all - h < LEAST_WEIGHT)] = 0
            gain = gain[:, :, :-1].transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(nodes), best] > 1e-9
            cut = np.where(useful, cut, BINS)
            at = nodes - 1 + np.arange(nodes)
            forest.feature[t, at] = feature
            forest.threshold[t, at] = np.where(useful, edges[feature, np.minimum(cut, BINS - 2)], np.inf)
            node = 2 * node + (binned[feature[node], np.arange(n)] > cut[node])
        value = RATE * np.bincount(node, gradient, leaves) / (np.bincount(node, weight, leaves) + SHRINK)
        forest.value[t] = value
        score += value[node]
    return forest


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = TRAIN_ROWS) -> Forest:
    """Fit a forest on the documents that ``labels`` marks 0 or 1.

    Uses at most ``most_rows`` labelled ids, chosen by a hash of the id; only
    their statistics reach the driver.  An id with several labels has their
    mean.  Other labels, null ids and ids without a document are left out.
    """
    marked = labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
    chosen = marked.agg(F.avg(label).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [statistics(t) for t in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(values, pa.list_(pa.float64())), batch.column(2)], ["id", "x", "y"])

    kind = docs.schema[id_column].dataType.simpleString()
    found = map_slices(rows.select("id", "text", "label"), describe, f"id {kind}, x array<double>, y double")
    # An id may have several documents; the bound holds for what is collected too.
    found = found.orderBy(F.xxhash64("id"), "id", "x").limit(most_rows).toArrow()
    x = found["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    return fit(x, found["y"].to_numpy())


def score(text: Column, forest: Forest) -> Column:
    """The probability that each text has quality label 1; null counts as empty."""
    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        parts = [texts.iloc[i : i + 512] for i in range(0, len(texts), 512)]
        rows = (np.array([statistics(t) for t in part], float) for part in parts)
        return pd.Series(np.concatenate([forest.predict(x) for x in rows]) if parts else [], dtype=float)

    return predict(text)
