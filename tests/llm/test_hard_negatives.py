"""Hard negatives against a plain search over all rows; vectors and labels are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<double>, label int, id string, row string, score string, width string"


def by_force(rows, anchors):
    """Each anchor's positives and their negatives, from the full score matrix."""
    kept = []
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and None not in vector and np.isfinite(vector).all() and max(map(abs, vector), default=0) < 1e7:
            kept.append((i, np.floor(256 * np.array(vector)).astype(int), label))
    out = []
    for a, (i, vector, label) in enumerate(kept):
        if not anchors(i):
            continue
        found = [(-int(v @ vector), j, b, l) for b, (j, v, l) in enumerate(kept) if b != a and len(v) == len(vector)]
        found.sort()
        for minus, j, _, _ in [f for f in found if f[3] == label][: hn.POSITIVES]:
            below = [f for f in found if f[3] != label and -50 * minus <= -100 * f[0] <= -95 * minus]
            out += [(i, j, rank, f[1], -minus, -f[0]) for rank, f in enumerate(below[: hn.NEGATIVES], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(5)
    made = [(i, (pick.normal(size=6) + 0.4).tolist(), int(pick.integers(0, 3))) for i in range(300)]
    made += [(i, [0.5] * 6, 1) for i in range(300, 340)] + [(i, [0.4] * 6, 2) for i in range(340, 380)]
    made += [(5, [0.5] * 6, 1), (5, [0.5] * 6, 1), (5, None, 1), (None, [1.0] * 6, 1), (400, [1.0] * 6, None)]
    made += [(405, [1.0] * 5 + [float("inf")], 1), (410, [None] * 6, 1), (415, [1e300] * 6, 1), (420, [], 1), (425, [0.0] * 6, 1)]
    made += [(430, [1.0, 2.0], 0), (431, [1.0, 2.1], 0), (432, [0.9, 1.1], 1)]
    return [(*r, "x", "x", "x", "x") for r in made]


@pytest.mark.parametrize("tile_cells", [hn.TILE_CELLS, 300])
def test_negatives_equal_a_plain_search(spark, rows, tile_cells, monkeypatch):
    monkeypatch.setattr(hn, "TILE_CELLS", tile_cells)
    found = hn.hard_negatives(spark.createDataFrame(rows, ROWS), lambda i: i % 5 == 0)
    got = sorted(tuple(r) for r in found.collect())
    assert got == by_force(rows, lambda i: i % 5 == 0)
    assert len(got) > 500


def test_no_rows_give_no_negatives(spark, rows):
    empty = spark.createDataFrame(rows, ROWS).where(F.lit(False))
    assert hn.hard_negatives(empty, lambda i: i % 5 == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (70, 64, 90), (101, 67, 130), (200, 200, 200)])
def test_products_are_exact(shape):
    pick = np.random.default_rng(sum(shape))
    m, k, n = shape
    a, b = pick.integers(-(2**20), 2**20, (m, k)), pick.integers(-(2**20), 2**20, (k, n))
    assert (hn.multiply(a, b) == a @ b).all()
