"""Ranks near a page, triangles and core numbers against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from tessera.operators import neighbourhoods as nb
from tessera.plans import links


@pytest.fixture(scope="module")
def graph(spark):
    """A hub linked with everyone, two dense groups, a chain, loops, repeats and a page alone."""
    pick = random.Random(8)
    links = [(1, i) for i in range(2, 120)] + [(i, 1) for i in range(50, 70)]
    links += [(a, b) for a, b in combinations(range(2, 12), 2)] + [(b, a) for a, b in combinations(range(20, 28), 2) if pick.random() < 0.8]
    links += [(pick.randrange(1, 150), pick.randrange(1, 150)) for _ in range(150)] + [(i, i + 1) for i in range(200, 210)] + [(7, 7), (2, 3)]
    pages = sorted({p for link in links for p in link} | {999})
    return links, pages, spark.createDataFrame(links, "src long, dst long"), spark.createDataFrame([(p,) for p in pages], "id long")


def exact_ranks(links, pages, start, damping=0.85):
    """The ranks as the solution of their linear equations."""
    links, place = {(a, b) for a, b in links if a != b}, {p: i for i, p in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for a, b in links:
        moves[place[b], place[a]] = 1
    out = moves.sum(axis=0)
    moves[:, out > 0] /= out[out > 0]
    moves[place[start], out == 0] = 1
    jump = np.zeros(len(pages))
    jump[place[start]] = 1 - damping
    return dict(zip(pages, np.linalg.solve(np.eye(len(pages)) - damping * moves, jump), strict=True))


def assert_close(got, exact):
    assert all(abs(got.get(p, 0) - r) <= 0.01 * r for p, r in exact.items() if r >= 1e-6 or p in got)
    assert all(exact[p] > 1e-15 for p in got)


@pytest.mark.parametrize("start", [5, 205, 999])
def test_personalised_ranks_solve_their_equations(spark, graph, start, monkeypatch):
    monkeypatch.setattr(nb, "LIST_LINKS", 20)
    links, pages, edges, _ = graph
    assert_close(dict(nb.personalised_rank(spark, edges, start).collect()), exact_ranks(links, pages, start))


def test_personalised_ranks_of_the_crawl(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    edges = [(r["src"], r["dst"]) for r in links.edges(spark, root).collect()]
    pages = sorted({p for edge in edges for p in edge} | {1})
    assert_close(dict(links.personalised_pagerank(spark, root).collect()), exact_ranks(edges, pages, 1))


def neighbours_of(links, pages):
    near = {p: set() for p in pages}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def test_triangles_and_clustering(graph):
    links, pages, edges, vertices = graph
    near = neighbours_of(links, pages)
    expected = {}
    for p, around in near.items():
        closed, n = sum(b in near[a] for a, b in combinations(around, 2)), len(around)
        expected[p] = (n, closed, closed / (n * (n - 1) / 2) if n > 1 else None)
    got = {r[0]: tuple(r)[1:] for r in nb.clustering(edges, vertices).collect()}
    assert got == expected and sum(t for _, t, _ in got.values()) % 3 == 0


def test_core_numbers_equal_peeling(spark, graph, data_dir):
    def peeled(near):
        near, core, k = {p: set(s) for p, s in near.items()}, {}, 0
        while near:
            p = min(near, key=lambda x: len(near[x]))
            k = core[p] = max(k, len(near[p]))
            for q in near.pop(p):
                near[q].discard(p)
        return core

    pairs, pages, edges, vertices = graph
    assert dict(nb.core_numbers(edges, vertices).collect()) == peeled(neighbours_of(pairs, pages))
    root = f"{data_dir}/sf0.001"
    crawl = [(r["src"], r["dst"]) for r in links.edges(spark, root).collect()]
    every = [r["id"] for r in links.vertices(spark, root).collect()]
    assert dict(links.page_core_numbers(spark, root).collect()) == peeled(neighbours_of(crawl, every))


def test_a_graph_without_links(spark):
    edges, vertices = spark.createDataFrame([(3, 3)], "src long, dst long"), spark.createDataFrame([(3,), (4,)], "id long")
    assert sorted(map(tuple, nb.clustering(edges, vertices).collect())) == [(3, 0, 0, None), (4, 0, 0, None)]
    assert sorted(map(tuple, nb.core_numbers(edges, vertices).collect())) == [(3, 0), (4, 0)]
    assert list(map(tuple, nb.personalised_rank(spark, edges, 4).collect())) == [(4, 1.0)]
