"""Approximate nearest neighbours by an inverted multi-index.

Vectors are scaled to length one and split into two halves, each with a small codebook of its own. The pair of
nearest centroids is a vector's cell, so few centroids make many cells. A query walks the cells by the sum of its two
half distances, nearest first, using a heap, until they hold a fixed share of all vectors, and all
vectors in these cells are compared with it exactly.

Vectors that are null, zero or hold null or non-finite numbers take no part, and neither do those of another length
than most of the training sample. Equal scores go to the smaller id. Repeated rows of an id count once. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.staging import staged

#: Centroids per half, rows that train them, and the share of all vectors that a query compares.
CENTROIDS, SAMPLE_ROWS, SHARE = 32, 20_000, 0.6
#: Vectors and queries compared at once.
BLOCK = 4096


def usable(vector: str) -> Column:
    """Whether a vector can take part."""
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps very large and very small numbers in range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def train_codebooks(vectors: np.ndarray, size: int = CENTROIDS, rounds: int = 15, seed: int = 7) -> list[np.ndarray]:
    """k-means centroids of the left and right halves of unit vectors."""
    random, books = np.random.default_rng(seed), []
    for half in np.split(vectors, [vectors.shape[1] // 2], axis=1):
        centres = half[random.choice(len(half), min(size, len(half)), replace=False)]
        for _ in range(rounds):
            nearest = _distances(half, centres).argmin(1)
            centres = np.stack([half[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        books.append(centres)
    return books


def cells_of(vectors: np.ndarray, books: list[np.ndarray]) -> np.ndarray:
    """The cell of each unit vector."""
    left, right = np.split(vectors, [vectors.shape[1] // 2], axis=1)
    return _distances(left, books[0]).argmin(1) * len(books[1]) + _distances(right, books[1]).argmin(1)


def nearest_cells(query: np.ndarray, books: list[np.ndarray], sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by summed distance of their two centroids, until they hold ``wanted`` vectors."""
    half = len(query) // 2
    left, right = _distances(query[None, :half], books[0])[0], _distances(query[None, half:], books[1])[0]
    by_left, by_right = left.argsort(), right.argsort()
    heap, chosen, held = [(left[by_left[0]] + right[by_right[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i] * len(right) + by_right[j])
        if sizes[cell]:
            chosen.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(right):
            heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
    return chosen


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``k`` nearest other vectors of each query by cosine: ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    rows = vectors.filter(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    sample = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()["v"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(sample.map(len).mode()[0])
    books = train_codebooks(_unit(np.stack([v for v in sample if len(v) == length])))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.stack(batch["v"].to_list()).astype(np.float64)
                yield pd.DataFrame({"id": batch["id"], "asks": batch["asks"], "cell": cells_of(_unit(own), books), "v": [x.tobytes() for x in own]})

    entries = rows.filter(F.size("v") == length).dropDuplicates(["id"]).mapInPandas(assign, "id long, asks boolean, cell int, v binary")
    entries = staged(entries, "vector-cells")
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for cell, n in entries.groupBy("cell").count().collect():  # one row per cell
        sizes[cell] = n
    asked = entries.filter("asks").count()
    wanted = max(int(np.ceil(sizes.sum() * share)), 50 * (k + 1))
    slices, teams = np.maximum(-(-sizes // BLOCK), 1), max(1, -(-asked // BLOCK))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = [nearest_cells(q, books, sizes, wanted) for q in _unit(_matrix(batch["v"]))]
                yield pd.DataFrame({"id": batch["id"], "v": batch["v"], "cells": found})

    # Large cells and many queries are cut into blocks, and each block of vectors meets each block of queries.
    parts = F.element_at(F.array(*(F.lit(int(n)) for n in slices)), F.col("cell") + 1)
    team = F.pmod(F.xxhash64("id"), F.lit(teams)).cast("int")
    queries = entries.filter("asks").select("id", "v").mapInPandas(visit, "id long, v binary, cells array<int>")
    queries = queries.select("id", "v", team.alias("team"), F.explode("cells").alias("cell"))
    queries = queries.select("id", "v", "team", "cell", F.explode(F.sequence(F.lit(0), parts - 1)).alias("slice"))
    targets = entries.select("id", "v", "cell", F.pmod(F.xxhash64("id", F.lit(1)), parts).cast("int").alias("slice"))
    targets = targets.withColumn("team", F.explode(F.sequence(F.lit(0), F.lit(teams - 1))))

    def compare(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(there):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        there = there.sort_values("id")
        ids, own = there["id"].to_numpy(), asking["id"].to_numpy()
        # einsum adds in the same order for every pair, so equal vectors tie exactly; a matrix product need not.
        scores = np.clip(np.einsum("qd,nd->qn", _unit(_matrix(asking["v"])), _unit(_matrix(there["v"]))), -1, 1)
        scores[own[:, None] == ids] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        out = pd.DataFrame({"query_id": np.repeat(own, best.shape[1]), "vec_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel()})
        return out[np.isfinite(out["score"])]

    keys = ["cell", "slice", "team"]
    near = queries.groupBy(keys).cogroup(targets.groupBy(keys)).applyInPandas(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
