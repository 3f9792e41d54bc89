"""Point-in-time centralities against a replay of the messages."""

from __future__ import annotations

import numpy as np
import pytest

from mailsift.operators import graph


def _replayed(rows):
    """Closeness, eigenvector and PageRank of the senders in a graph of some messages."""
    nodes = sorted({n for r in rows for n in r[1:3]})
    at, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    weight = np.zeros((n, n))
    for r in rows:
        weight[at[r[1]], at[r[2]]] += 1
    linked, x, rank = (weight > 0).astype(float), np.ones(n), np.full(n, 1 / n)
    for _ in range(100):
        x = x + linked.T @ x
        x /= np.linalg.norm(x)
    out = weight.sum(axis=1)
    for _ in range(300):
        rank = 0.15 / n + 0.85 * ((weight / np.where(out, out, 1)[:, None]).T @ rank + rank[out == 0].sum() / n)
    found = {}
    for v in nodes:
        distance, frontier, hop = {at[v]: 0}, {at[v]}, 0
        while frontier:
            hop += 1
            frontier = {u for u in range(n) for w in frontier if linked[u, w]} - set(distance)
            distance |= dict.fromkeys(frontier, hop)
        r, total = len(distance) - 1, sum(distance.values())
        found[v] = (r * r / total / (n - 1) if r else 0.0, x[at[v]], rank[at[v]])
    return found, rank.min()


def test_distances_of_more_than_one_block(spark):
    n = 150
    ring = spark.createDataFrame([(f"n{i:03}", f"n{(i + 1) % n:03}", 1) for i in range(n)] + [("n000", "n075", 1)], "sender string, receiver string, weight long")
    got = {r["node"]: r for r in graph.hop_sums(ring, max_hops=5).collect()}
    assert len(got) == n and got["n010"]["reached"] == 5 and got["n010"]["hops"] == 15
    # Five nodes reach n075 along the ring; n000 and the four before it come over the chord.
    assert got["n075"]["reached"] == 10 and got["n075"]["farthest"] == 5


def test_eccentricity_follows_outgoing_edges(spark):
    links = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1), ("d", "a", 1), ("d", "b", 1), ("d", "out", 1)]
    edges = spark.createDataFrame(links, "sender string, receiver string, weight long")
    components = spark.createDataFrame([(n, int(n != "out")) for n in ("a", "b", "c", "d", "out")], "node string, in_largest int")
    got = {r["node"]: r["eccentricity"] for r in graph.eccentricity(edges, components).collect()}
    assert got == {"a": 3, "b": 3, "c": 2, "d": 2, "out": 0}
