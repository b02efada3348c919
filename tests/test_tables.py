"""Jobs over the standard tables, compared with their reference SQL or with
exact brute-force results computed in Python."""

import os
import re
import unicodedata
from collections import Counter

import duckdb
import numpy as np
import pytest
import regex

from helpers import diff, duckdb_result
from tessera.plans import aplogs, calls, corpus, links, streams, weather

TABLES = ["corpus_lines", "weather_lines", "weather_stations", "ap_log_lines", "call_pairs",
          "link_edges", "page_catalog", "start_ranks"]
CASES = [
    (name, fn, sql)
    for module in (corpus, weather, aplogs, calls, links, streams)
    for name, (fn, sql) in module.ORACLES.items()
]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, name, fn, sql):
    tables = {t: f"{root}/{t}.parquet" for t in TABLES}
    got = fn(spark, root).toPandas()
    assert diff(got, duckdb_result(sql, tables)) == ""


def table(root, name, sql="SELECT * FROM t"):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


TOKEN_SPLIT = re.compile(r"[ \t\n\r\f]+")


def exact_word_counts(root):
    c = Counter()
    for (v,) in table(root, "corpus_lines", "SELECT value FROM t"):
        if v is not None:
            c.update(t for t in TOKEN_SPLIT.split(v) if t)
    return c


def test_approx_distinct_words(spark, root):
    exact = len(exact_word_counts(root))
    est = corpus.approx_distinct_words(spark, root).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_words(spark, root):
    exact = exact_word_counts(root)
    total = sum(exact.values())
    got = dict(corpus.approx_top_words(spark, root).collect())
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_word_count_folded(spark, root):
    exact = Counter()
    edge = regex.compile(r"^\p{P}+|\p{P}+$")
    for w, c in exact_word_counts(root).items():
        f = unicodedata.normalize("NFKC", edge.sub("", unicodedata.normalize("NFKC", w).lower()))
        if f:
            exact[f] += c
    assert dict(corpus.word_count_folded(spark, root).collect()) == dict(exact)


def test_approx_distinct_per_group(spark, root):
    exact = {}
    for caller, callee in [r[1:] for r in calls.calls(spark, root).select("source_file", "caller", "callee").collect()]:
        exact.setdefault(callee, set()).add(caller)
    got = dict(calls.approx_distinct_callers_per_callee(spark, root).collect())
    assert got.keys() == exact.keys()
    for k, s in exact.items():
        n = len(s)
        assert abs(got[k] - n) <= (1 if n < 50 else 0.02 * n)
    macs = {}
    for r in aplogs.device_lines(spark, root).select("ap", "mac").collect():
        macs.setdefault(r.ap, set()).add(r.mac)
    got = dict(aplogs.approx_distinct_macs_per_ap(spark, root).collect())
    assert got.keys() == macs.keys()
    for k, s in macs.items():
        n = len(s)
        assert abs(got[k] - n) <= (1 if n < 50 else 0.02 * n)


def test_quantiles_per_year(spark, root):
    vals = {}
    for r in weather.valid_readings(spark, root).select("year", "reading").collect():
        vals.setdefault(r.year, []).append(r.reading)
    got = {r.year: (r.p10, r.p50, r.p90) for r in weather.approx_temperature_quantiles_per_year(spark, root).collect()}
    assert got.keys() == vals.keys()
    for y, xs in vals.items():
        xs.sort()
        n = len(xs)
        for q, v in zip((0.1, 0.5, 0.9), got[y]):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_anomaly_model_flags_outliers_only(spark, root):
    rows = weather.temperature_anomaly_model(spark, root).collect()
    assert rows
    for r in rows:
        if r.anomaly:
            assert r.model_readings >= 10 and abs(r.z_score) > 3.5


def components_by_union_find(pairs, nodes):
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
    return {x: find(x) for x in nodes}


def test_link_components(spark, root):
    e, v = links.graph_inputs(spark, root)
    pairs = [tuple(r) for r in e.collect()]
    nodes = [r[0] for r in v.collect()]
    assert dict(links.weakly_connected_components(spark, root).collect()) == components_by_union_find(pairs, nodes)


def test_call_components(spark, root):
    c = calls.calls(spark, root).select("caller", "callee").collect()
    nodes = {x for r in c for x in r if x != ""}
    pairs = [(a, b) for a, b in c if a != "" and b != ""]
    got = dict(calls.call_graph_components(spark, root).collect())
    assert got == components_by_union_find(pairs, nodes)


def test_hop_distance(spark, root):
    from collections import deque

    adj = {}
    for a, b in links.edges(spark, root).select("src", "dst").collect():
        adj.setdefault(a, set()).add(b)
    dist, q = {1: 0}, deque([1])
    while q:
        x = q.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    assert dict(links.hop_distance_from_hub(spark, root).collect()) == dist


def test_pagerank_converged_and_hits(spark, root):
    e, v = links.graph_inputs(spark, root)
    pairs = [tuple(r) for r in e.collect()]
    ids = sorted(r[0] for r in v.collect())
    idx = {x: i for i, x in enumerate(ids)}
    n, d = len(ids), 0.85
    link_set = {(a, b) for a, b in pairs if a != b}
    out = Counter(a for a, _ in link_set)
    m = np.zeros((n, n))
    for a, b in link_set:
        m[idx[b], idx[a]] += 1.0 / out[a]
    dangling = np.array([0.0 if x in out else 1.0 for x in ids])
    r = np.linalg.solve(np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n), np.full(n, (1 - d) / n))
    got = dict(links.pagerank_converged(spark, root).collect())
    assert max(abs(got[x] - r[idx[x]]) / r[idx[x]] for x in ids) < 1e-6
    adj = np.zeros((n, n))
    for a, b in set(pairs):
        adj[idx[a], idx[b]] = 1.0
    h = np.ones(n)
    for _ in range(20):
        a = adj.T @ h
        a = a / np.linalg.norm(a)
        h = adj @ a
        h = h / np.linalg.norm(h)
    got = {row.id: (row.hub, row.authority) for row in links.hits_scores(spark, root).collect()}
    assert max(max(abs(got[x][0] - h[idx[x]]), abs(got[x][1] - a[idx[x]])) for x in ids) < 1e-9


def test_host_ranks_solve_their_equation(spark, root):
    pairs = {(a, b) for a, b in links.host_link_graph(spark, root).select("from_host", "to_host").collect() if a != b}
    hosts = sorted({h.lower() for (h,) in table(root, "page_catalog", "SELECT host FROM t WHERE host IS NOT NULL")})
    at = {h: i for i, h in enumerate(hosts)}
    m, n = np.zeros((len(hosts), len(hosts))), len(hosts)
    for a, b in pairs:
        m[at[b], at[a]] = 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = dict(links.host_pagerank_converged(spark, root).collect())
    assert got.keys() == at.keys() and all(abs(got[h] / exact[i] - 1) < 1e-6 for h, i in at.items())


def test_dense_matrix_rows(spark, root):
    cells = links.dense_matrix_rows(spark, root)
    sparse = {(r.i, r.j): r.weight for r in links.link_transition_weights(spark, root).collect()}
    e, v = links.graph_inputs(spark, root)
    n = v.count()
    sources = e.select("src").distinct().count()
    assert cells.count() == n * sources
    teleport = 0.15 / n
    for r in cells.collect():
        assert abs(r.weight - sparse.get((r.i, r.j), teleport)) < 1e-15


def test_max_temperature_strict_names_a_line(spark, root):
    with pytest.raises(Exception, match=r"malformed weather line in isd/.* at offset \d+"):
        weather.max_temperature_strict(spark, root).collect()
