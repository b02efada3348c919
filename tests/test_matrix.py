"""Matrices in blocks against plain sums over their cells."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.matrix import BlockMatrix


@pytest.fixture(scope="module")
def matrix(spark, tmp_path_factory):
    """A written and reread matrix of 90 ids with one full row and one full column."""
    pick = random.Random(4)
    ids = [pick.randrange(2**40) for _ in range(90)]
    cells = {(ids[0], j): pick.random() for j in ids} | {(i, ids[1]): pick.random() for i in ids}
    cells |= {(pick.choice(ids), pick.choice(ids)): pick.random() for _ in range(300)}
    table = spark.createDataFrame([(i, j, w) for (i, j), w in cells.items()], "i long, j long, weight double")
    path = f"{tmp_path_factory.mktemp('matrix')}/links"
    BlockMatrix.of_cells(table, spark.createDataFrame([(i,) for i in ids], "id long"), side=16).write(path)
    return ids, cells, BlockMatrix.read(spark, path)


def product(cells, vector):
    out = defaultdict(float)
    for (i, j), w in cells.items():
        out[i] += w * vector[j]
    return out


def test_products_equal_plain_sums(spark, matrix):
    ids, cells, stored = matrix
    vector = {i: k - 30.5 for k, i in enumerate(ids)}
    table = spark.createDataFrame([*vector.items(), (-1, 7.0)], "id long, value double")
    turned = {(j, i): w for (i, j), w in cells.items()}
    for one, plain in ((stored, cells), (stored.transpose(), turned)):
        got, expected = dict(one.times(table).collect()), product(plain, vector)
        assert set(got) == set(ids)
        assert all(got[i] == pytest.approx(expected[i], abs=1e-9) for i in ids)


def test_blocks_keep_all_cells_and_cut_rows(matrix):
    ids, cells, stored = matrix
    assert {(r["i"], r["j"]): r["weight"] for r in stored.cells().collect()} == cells
    most = stored.blocks.select(F.inline("cells"), "row_block", "col_block").groupBy("row_block", "col_block", "row").count()
    assert most.agg(F.max("count")).first()[0] == 16
    back = stored.transpose().transpose()
    assert sorted(map(str, back.blocks.collect())) == sorted(map(str, stored.blocks.collect()))


def test_a_column_without_vector_entry_fails(spark, matrix):
    ids, _, stored = matrix
    short = spark.createDataFrame([(i, 1.0) for i in ids[1:]], "id long, value double")
    with pytest.raises(Exception, match="no vector entry"):
        stored.times(short).collect()
