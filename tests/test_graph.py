"""Graph operators against small brute-force versions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from mailsift.operators import graph

EDGES = [
    # (sender, receiver, weight): a 3-cycle a-b-c, a 2-cycle c<->d, a tail d->e, a self-loop, a dangling f
    ("a", "b", 2), ("b", "c", 1), ("c", "a", 3), ("c", "d", 1), ("d", "c", 1),
    ("d", "e", 4), ("e", "e", 1), ("a", "f", 1), ("b", "d", 1),
]
SCHEMA = "sender string, receiver string, weight long"


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(EDGES, SCHEMA)


def _nodes():
    return sorted({s for s, _, _ in EDGES} | {r for _, r, _ in EDGES})


def _undirected():
    und = {frozenset((s, r)) for s, r, _ in EDGES if s != r}
    adj = {n: set() for n in _nodes()}
    for pair in und:
        a, b = tuple(pair)
        adj[a].add(b)
        adj[b].add(a)
    return adj


def test_pagerank_matches_power_iteration(edges):
    nodes = _nodes()
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, r, wt in EDGES:
        w[idx[s], idx[r]] += wt
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(200):
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += rank[i] * w[i] / out[i]
        dangling = rank[out == 0].sum()
        rank = 0.15 / n + 0.85 * (contrib + dangling / n)
    got = {r["node"]: r["pagerank"] for r in graph.pagerank(edges, tol=1e-12, max_iter=200).collect()}
    for node in nodes:
        assert math.isclose(got[node], rank[idx[node]], abs_tol=1e-7)
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)


def test_triangles_and_clustering(edges):
    adj = _undirected()
    got = {r["node"]: r for r in graph.triangles_clustering(edges).collect()}
    for node, nbrs in adj.items():
        tri = sum(1 for u, v in itertools.combinations(sorted(nbrs), 2) if v in adj[u])
        k = len(nbrs)
        assert got[node]["degree"] == k
        assert got[node]["triangles"] == tri
        assert math.isclose(got[node]["clustering"], 2 * tri / (k * (k - 1)) if k >= 2 else 0.0)


def _reach(start, forward=True):
    out = {start}
    frontier = [start]
    while frontier:
        nxt = []
        for s, r, _ in EDGES:
            a, b = (s, r) if forward else (r, s)
            if a in frontier and b not in out:
                out.add(b)
                nxt.append(b)
        frontier = nxt
    return out


def test_strong_components(edges):
    got = {r["node"]: r for r in graph.strong_components(edges).collect()}
    for node in _nodes():
        members = _reach(node) & _reach(node, forward=False)
        assert got[node]["component"] == min(members)
        assert got[node]["size"] == len(members)
    largest = max(len(_reach(n) & _reach(n, False)) for n in _nodes())
    assert {n for n, r in got.items() if r["in_largest"]} == {
        n for n in _nodes() if len(_reach(n) & _reach(n, False)) == largest
    }


def test_core_number_matches_peeling(edges):
    adj = {k: set(v) for k, v in _undirected().items()}
    core = {}
    k = 0
    remaining = dict(adj)
    while remaining:
        k = max(k, min(len(v) for v in remaining.values()))
        peel = [n for n, v in remaining.items() if len(v) <= k]
        while peel:
            for n in peel:
                core[n] = k
                for u in remaining.pop(n, set()):
                    if u in remaining:
                        remaining[u].discard(n)
            peel = [n for n, v in remaining.items() if len(v) <= k]
    got = {r["node"]: r["core_number"] for r in graph.core_number(edges).collect()}
    assert got == core


def test_closeness_and_harmonic_use_incoming_distances(edges):
    nodes = _nodes()
    n = len(nodes)
    dist = {}
    for src in nodes:
        seen, frontier, d = {src: 0}, [src], 0
        while frontier:
            d += 1
            nxt = []
            for s, r, _ in EDGES:
                if s != r and s in frontier and r not in seen:
                    seen[r] = d
                    nxt.append(r)
            frontier = nxt
        dist[src] = seen
    got = {r["node"]: r for r in graph.closeness_harmonic(edges).collect()}
    for v in nodes:
        ds = [dist[u][v] for u in nodes if u != v and v in dist[u]]
        r = len(ds)
        close = (r / sum(ds)) * (r / (n - 1)) if r else 0.0
        assert math.isclose(got[v]["closeness"], close, abs_tol=1e-12)
        assert math.isclose(got[v]["harmonic"], sum(1 / d for d in ds), abs_tol=1e-12)


def test_build_edges_counts(small_messages):
    got = {(r["sender"], r["receiver"]): (r["weight"], r["spam_count"], r["ham_count"]) for r in graph.build_edges(small_messages).collect()}
    assert got[("hot@a.example", "x@b.example")] == (2, 1, 1)
    assert got[("hot@a.example", "hot@a.example")] == (1, 1, 0)
    assert sum(v[0] for v in got.values()) == small_messages.count()


def _matrix(weighted: bool):
    nodes = _nodes()
    idx = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for s, r, wt in EDGES:
        a[idx[s], idx[r]] = wt if weighted else 1.0
    return nodes, idx, a


def test_eigenvector_matches_power_iteration(edges):
    nodes, idx, a = _matrix(weighted=False)
    x = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        y = x + a.T @ x
        new = y / np.linalg.norm(y)
        if np.abs(new - x).sum() / len(nodes) < 1e-12:
            x = new
            break
        x = new
    got = {r["node"]: r["eigenvector"] for r in graph.eigenvector_centrality(edges, max_iter=1000, tol=1e-9).collect()}
    for node in nodes:
        assert math.isclose(got[node], x[idx[node]], abs_tol=1e-5)


def test_hits_hubs_match_power_iteration(edges):
    nodes, idx, w = _matrix(weighted=True)
    h = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(1000):
        auth = w.T @ h
        auth = auth / auth.sum()
        hub = w @ auth
        hub = hub / hub.sum()
        done = np.abs(hub - h).sum() < 1e-12
        h = hub
        if done:
            break
    got = {r["node"]: r["hub"] for r in graph.hits_hubs(edges, max_iter=1000, tol=1e-9).collect()}
    for node in nodes:
        assert math.isclose(got[node], h[idx[node]], abs_tol=1e-5)


def test_hop_sums_search_only_from_addresses_that_need_it(spark, monkeypatch):
    random = np.random.default_rng(3)
    pairs = {(f"c{a}", f"c{b}") for a, b in random.integers(0, 12, (22, 2))}
    pairs |= {(f"leaf{i}", f"c{i % 5}") for i in range(20)} | {(f"c{i % 4}", f"tip{i}") for i in range(8)}
    pairs |= {("leaf20", "tip0"), ("leaf21", "tip20"), ("both", "c1"), ("both", "tip21"), ("c2", "tip22"), ("c3", "tip22")}
    pairs = {(a, b) for a, b in pairs if a != b}
    searched, rank = [], graph.global_rank
    monkeypatch.setattr(graph, "global_rank", lambda df, *rest: searched.extend(r.node for r in df.collect()) or rank(df, *rest))
    got = {r.node: r for r in graph.hop_sums(spark.createDataFrame(sorted(pairs), "sender string, receiver string")).collect()}
    assert searched and all(n == "both" or n.startswith("c") for n in searched)
    want = {}
    for start in {n for pair in pairs for n in pair}:
        distance, frontier = {start: 0}, {start}
        while frontier:
            frontier = {b for a, b in pairs if a in frontier} - set(distance)
            distance |= dict.fromkeys(frontier, max(distance.values()) + 1)
        for node, d in distance.items():
            if d:
                want.setdefault(node, []).append(d)
    assert set(got) == set(want)
    for node, d in want.items():
        r = got[node]
        assert (r.reached, r.hops, r.farthest) == (len(d), sum(d), max(d))
        assert math.isclose(r.reciprocals, sum(1 / x for x in d))


def test_only_edges_that_may_lie_on_a_cycle_are_coloured(spark):
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(3)]
    e = spark.createDataFrame([*chain, ("a", "b"), ("b", "a"), ("b", "c00"), ("z", "a"), ("l", "l")], "sender string, receiver string")
    left = graph._between_writers(e.filter("sender != receiver"))
    assert {tuple(r) for r in left.collect()} == {("a", "b"), ("b", "a")}
    got = {r.node: (r.component, r.size, r.in_largest) for r in graph.strong_components(e).collect()}
    assert got == {n: ("a", 2, 1) if n in "ab" else (n, 1, 0) for n in ("a", "b", "c00", "c01", "c02", "c03", "z", "l")}
