"""Rank steps, dense and sparse matrices, components, traversal and HITS."""

import os
import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.joins import join_split, split_by_hot_keys

GRAPH_A = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 2)]
GRAPH_B = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 3)]
A_STEPS = [
    [0.150000, 1.283333, 0.858333, 1.708333],
    [0.150000, 1.644583, 0.737916, 1.467500],
    [0.150000, 1.439875, 0.891448, 1.518676],
]
A_NORMALIZED = [0.037500, 0.359969, 0.222862, 0.379669]
A_MATRIX = {
    1: [0.037500, 0.320833, 0.320833, 0.320833],
    2: [0.037500, 0.037500, 0.462500, 0.462500],
    3: [0.037500, 0.037500, 0.037500, 0.887500],
    4: [0.037500, 0.887500, 0.037500, 0.037500],
}
B_STEPS = [
    [0.075000, 0.783333, 0.783333, 0.075000],
    [0.032187, 0.386354, 0.386354, 0.032187],
    [0.015695, 0.189015, 0.189015, 0.015695],
]
B_NORMALIZED = [0.038335, 0.461665, 0.461665, 0.038335]
B_MATRIX = {1: [0.037500, 0.320833, 0.320833, 0.037500], 2: [0.037500, 0.462500, 0.462500, 0.037500]}


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def ids_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def as_list(df, col="rank"):
    return [r[col] for r in df.orderBy("id").collect()]


@pytest.mark.parametrize(
    "pairs,steps,normalized", [(GRAPH_A, A_STEPS, A_NORMALIZED), (GRAPH_B, B_STEPS, B_NORMALIZED)]
)
def test_damped_rank_fixtures(spark, pairs, steps, normalized):
    e, v = edges_df(spark, pairs), ids_df(spark, [1, 2, 3, 4])
    for k, expected in enumerate(steps, start=1):
        got = as_list(graph.damped_rank(e, v, iterations=k, step_decimals=6, normalize=False))
        assert np.allclose(got, expected, atol=2e-6)
    got = as_list(graph.damped_rank(e, v, step_decimals=6))
    assert np.allclose(got, normalized, atol=2e-6)


@pytest.mark.parametrize("pairs,matrix", [(GRAPH_A, A_MATRIX), (GRAPH_B, B_MATRIX)])
def test_dense_matrix_fixtures(spark, pairs, matrix):
    e, v = edges_df(spark, pairs), ids_df(spark, [1, 2, 3, 4])
    cells = graph.transition_matrix(e, v).collect()
    got = {}
    for c in cells:
        got.setdefault(c.i, [0.0] * 4)[c.j - 1] = c.weight
    assert sorted(got) == sorted(matrix)
    for i, row in matrix.items():
        assert np.allclose(got[i], row, atol=1e-6)


def test_dense_matrix_text_round_trip(spark, scratch):
    from tessera.sources.sinks import write_lines, write_matrix
    from tessera.sources.text import read_matrix

    e, v = edges_df(spark, GRAPH_B), ids_df(spark, [1, 2, 3, 4])
    out = os.path.join(scratch, "m")
    write_lines(graph.dense_matrix_lines(e, v).orderBy("i"), out, F.col("value"))
    back = graph.matrix_cells_to_ids(read_matrix(spark, out), v)
    direct = graph.transition_matrix(e, v)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    out2 = os.path.join(scratch, "m2")
    write_matrix(direct, out2)
    assert sorted(map(tuple, graph.matrix_cells_to_ids(read_matrix(spark, out2), v).collect())) == sorted(
        map(tuple, direct.collect())
    )


def random_graph(seed, n=30, m=80):
    rnd = random.Random(seed)
    return [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(m)], list(range(1, n + 5))


@pytest.mark.parametrize("seed", [1, 2])
def test_dense_step_equals_sparse_step(spark, seed):
    pairs, ids = random_graph(seed)
    e, v = edges_df(spark, pairs), ids_df(spark, ids)
    sparse = as_list(graph.damped_rank(e, v, iterations=1, normalize=False))
    cells = graph.transpose(graph.transition_matrix(e, v))
    dense = graph.matrix_vector_product(cells, v.select("id", F.lit(1.0).alias("rank")))
    dense = v.join(dense, "id", "left").select("id", F.coalesce("rank", F.lit(0.0)).alias("rank"))
    assert np.allclose(as_list(dense), sparse, rtol=1e-12, atol=1e-12)


def test_matrix_vector_product_needs_every_column(spark):
    cells = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.5)], "i bigint, j bigint, weight double")
    vec = spark.createDataFrame([(1, 1.0), (3, 9.0)], "id bigint, rank double")
    with pytest.raises(Exception, match="no vector entry for column 2"):
        graph.matrix_vector_product(cells, vec).collect()


def union_find_components(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_components_match_union_find(spark, seed):
    pairs, ids = random_graph(seed, n=60, m=50)
    got = dict(graph.connected_components(edges_df(spark, pairs), ids_df(spark, ids)).collect())
    assert got == union_find_components(pairs, ids)


def test_components_of_a_long_chain_and_strings(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    got = dict(graph.connected_components(edges_df(spark, chain), ids_df(spark, range(1, 42))).collect())
    assert got == union_find_components(chain, list(range(1, 42)))
    words = [("b", "a"), ("c", "b"), ("x", "y")]
    df = spark.createDataFrame(words, "src string, dst string")
    nodes = spark.createDataFrame([(w,) for w in "abcxyz"], "id string")
    assert dict(graph.connected_components(df, nodes).collect()) == {
        "a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"
    }


def bfs(pairs, start):
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
    dist, q = {start: 0}, deque([start])
    while q:
        x = q.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


@pytest.mark.parametrize("seed", [6, 7])
def test_hop_distance_matches_bfs(spark, seed):
    pairs, _ = random_graph(seed, n=40, m=70)
    got = dict(graph.hop_distance(spark, edges_df(spark, pairs), 1).collect())
    assert got == bfs(pairs, 1)


def test_hop_distance_of_isolated_start(spark):
    got = graph.hop_distance(spark, edges_df(spark, [(2, 3)]), 99).collect()
    assert [(r.id, r.hops) for r in got] == [(99, 0)]


def test_hits_matches_power_iteration(spark):
    pairs, ids = random_graph(8, n=25, m=60)
    got = {r.id: (r.hub, r.authority) for r in graph.hits(edges_df(spark, pairs), ids_df(spark, ids), 20).collect()}
    idx = {x: i for i, x in enumerate(ids)}
    adj = np.zeros((len(ids), len(ids)))
    for a, b in set(pairs):
        adj[idx[a], idx[b]] = 1.0
    h = np.ones(len(ids))
    for _ in range(20):
        a = adj.T @ h
        a = a / np.linalg.norm(a) if np.linalg.norm(a) else a
        h = adj @ a
        h = h / np.linalg.norm(h) if np.linalg.norm(h) else h
    for x in ids:
        assert abs(got[x][0] - h[idx[x]]) < 1e-12 and abs(got[x][1] - a[idx[x]]) < 1e-12


def test_converged_pagerank_matches_linear_solve(spark):
    pairs, ids = random_graph(9, n=30, m=70)
    got = dict(graph.pagerank(edges_df(spark, pairs), ids_df(spark, ids)).collect())
    links = {(a, b) for a, b in pairs if a != b}
    out = {}
    for a, _ in links:
        out[a] = out.get(a, 0) + 1
    n, d = len(ids), 0.85
    idx = {x: i for i, x in enumerate(ids)}
    m = np.zeros((n, n))
    for a, b in links:
        m[idx[b], idx[a]] += 1.0 / out[a]
    dangling = np.array([0.0 if x in out else 1.0 for x in ids])
    r = np.linalg.solve(np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n), np.full(n, (1 - d) / n))
    for x in ids:
        assert abs(got[x] - r[idx[x]]) / r[idx[x]] < 1e-6
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_restart_resumes_and_ignores_partial_steps(spark, scratch):
    pairs, ids = random_graph(10)
    e, v = edges_df(spark, pairs), ids_df(spark, ids)
    whole = dict(graph.damped_rank(e, v).collect())
    state = os.path.join(scratch, "state")
    partial = dict(graph.damped_rank(e, v, store_path=state, stop_after=1).collect())
    assert partial != whole
    # A step whose write never committed: data folder without its marker.
    os.makedirs(os.path.join(state, "v0000000002-deadbeef", "ranks"))
    resumed = dict(graph.damped_rank(e, v, store_path=state).collect())
    assert resumed.keys() == whole.keys()
    assert all(abs(resumed[k] - whole[k]) < 1e-12 for k in whole)
    again = dict(graph.damped_rank(e, v, store_path=state).collect())
    assert all(abs(again[k] - whole[k]) < 1e-12 for k in whole)
    with pytest.raises(ValueError):
        graph.damped_rank(e, v, damping=0.5, store_path=state).collect()


def test_hot_key_split_join_equals_plain_join(spark):
    # One key holds most rows, so it is split off and joined by broadcast.
    big = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 40)], "src bigint, dst bigint")
    small = spark.createDataFrame([(k, float(k)) for k in range(1, 40)], "src bigint, w double")
    side = split_by_hot_keys(big, "src", max_hot=10, min_rows=50)
    assert side.has_hot and [r[0] for r in side.hot_keys.collect()] == [1]
    got = sorted(map(tuple, join_split(side, small).select("src", "dst", "w").collect()))
    want = sorted(map(tuple, big.join(small, "src").select("src", "dst", "w").collect()))
    assert got == want


def test_skew_join_equals_plain_join(spark):
    from tessera.operators.joins import skew_join

    big = spark.createDataFrame([(1, i) for i in range(300)] + [(k, k) for k in range(2, 40)], "src bigint, dst bigint")
    small = spark.createDataFrame([(k, float(k)) for k in range(1, 45)], "src bigint, w double")
    got = skew_join(big, small, "src", max_hot=10, min_rows=50)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    want = big.join(small, "src")
    assert sorted(map(tuple, got.select("src", "dst", "w").collect())) == sorted(
        map(tuple, want.select("src", "dst", "w").collect())
    )


def test_dense_transposed_product_equals_sparse_step(spark):
    pairs, ids = random_graph(11)
    e, v = edges_df(spark, pairs), ids_df(spark, ids)
    sparse = as_list(graph.damped_rank(e, v, iterations=1, normalize=False))
    rows = graph.dense_matrix_arrays(e, v)
    dense = graph.dense_transposed_product(rows, v.select("id", F.lit(1.0).alias("rank")), v)
    assert np.allclose(as_list(dense), sparse, rtol=1e-12, atol=1e-12)
    with pytest.raises(Exception, match="no vector entry for row"):
        graph.dense_transposed_product(rows, v.limit(0).select("id", F.lit(1.0).alias("rank")), v).collect()


def test_strongly_connected_components(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(200, 212)] + [(i + 1, i) for i in range(300, 312)]
    pairs = [(draw.randrange(1, 90), draw.randrange(1, 90)) for _ in range(110)] + chain + [(312, 300), (400, 400)]
    nodes = {x for p in pairs for x in p} | {500}
    reach = {}
    for x in nodes:
        seen, todo = {x}, [x]
        while todo:
            y = todo.pop()
            new = {b for a, b in pairs if a == y} - seen
            seen |= new
            todo += new
        reach[x] = seen
    group = {x: min(y for y in reach[x] if x in reach[y]) for x in nodes}
    leaves = {group[a] for a, b in pairs if group[a] != group[b]}
    edges = spark.createDataFrame(pairs + pairs[:5], "src long, dst long")
    vertices = spark.createDataFrame([(x,) for x in nodes], "id long")
    got = {tuple(r) for r in graph.strongly_connected_components(edges, vertices).collect()}
    assert got == {(x, group[x], group[x] not in leaves) for x in nodes}
    none = graph.strongly_connected_components(edges.limit(0), vertices.limit(0))
    assert none.count() == 0 and graph.pagerank(edges.limit(0), vertices.limit(0)).count() == 0


def test_steps_join_kept_links_without_broadcast(spark, capsys):
    links = spark.range(100).select((F.col("id") % 10).alias("src"), F.col("id").alias("dst"))
    side = split_by_hot_keys(links, "src").persist()
    ranks = spark.range(10).select(F.col("id").alias("src"), F.lit(1.0).alias("rank"))
    joined = join_split(side, ranks)
    assert joined.count() == 100
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
    side.unpersist()


def test_component_search_passes_on_changes_only(spark, monkeypatch):
    sent = []

    def counting(side, small):
        sent.append(small.count())
        return join_split(side, small)

    monkeypatch.setattr(graph, "join_split", counting)
    ring = [(i, i % 8 + 1) for i in range(1, 9)]
    leaves = list(range(100, 300))
    edges = spark.createDataFrame(ring + [(1, leaf) for leaf in leaves], "src bigint, dst bigint")
    got = graph.strongly_connected_components(edges, graph.vertex_table(edges)).collect()
    assert {tuple(r) for r in got} == {(i, 1, False) for i in range(1, 9)} | {(leaf, leaf, True) for leaf in leaves}
    # The leaves are settled after one step and have nothing to pass on in the others.
    assert sum(sent) < 1000
