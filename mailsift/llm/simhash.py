"""Near-duplicate documents by SimHash and a self-join of binary tries.

The fingerprint of a document has 64 bits, each the majority among the hashes of its four-word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form a component.

Equal fingerprints are one entry. The join places all of them into binary tries and walks down pairs of nodes together. A
pair carries the bits in which its two prefixes differ, and is dropped as soon as they exceed the error
budget. To spread the walk over a cluster, the bits are cut into blocks, a few more than there are errors
allowed. Some blocks of two linked fingerprints must then be equal, so there is one trie for each choice of equal blocks, which stand
first: below that prefix, subtrees are independent and are dealt to tasks by it.

A first walk with a budget of one bit joins dense clusters. The walk with the whole budget then skips pairs of nodes whose fingerprints are
all in the same component already, so thousands of copies with small edits don't meet each other one by one. Each task
returns at most one link for each fingerprint. A subtree with very many fingerprints is cut into slices, and each pair of slices is a task.

Null texts and texts without words have the fingerprint zero and are linked like any other. Texts of fewer than four
words form one shingle. A null key gets the component of its fingerprint, named by the smallest key that isn't null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.components import connected_components
from mailsift.llm.staging import staged

SHINGLE, SEED, ERRORS = 4, 42, 4
#: Blocks that the 64 bits are cut into. With two more than errors, linked fingerprints have 21 bits in common in one of 15 tries,
#: and even of a billion fingerprints only some 500 share them by chance.
BLOCKS = 6
#: Shingles whose bits are counted at once.
PART = 1 << 16
#: Fingerprints that a task gets on average, and at most from one of its two slices.
DEALT, SLICE = 1 << 15, 1 << 17
#: Node pairs walked at once.
PAIRS = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text: words are split at ASCII white space, without regard to the case of ASCII letters."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    data, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle + 1, 1)
    stops = ends[min(shingle, len(words)) - 1 :]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, PART):
        spans = zip(starts[at : min(at + PART, n)].tolist(), stops[at : at + PART].tolist())
        hashes = np.array([digest(data[a:b], SEED) for a, b in spans], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


@F.pandas_udf(T.LongType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprints as signed integers with the same bits."""
    for texts in batches:
        yield pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))


def tries(blocks: int = BLOCKS, errors: int = ERRORS) -> list[int]:
    """One mask for each choice of the blocks that two linked fingerprints have in common."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - errors)]


def _bits_first(values: np.ndarray, mask: int) -> np.ndarray:
    """The same bits in another order, with those of the mask on top."""
    out = np.zeros(len(values), np.uint64)
    for wanted in (1, 0):
        for bit in reversed(range(64)):
            if mask >> bit & 1 == wanted:
                out = (out << np.uint64(1)) | (values >> np.uint64(bit) & np.uint64(1))
    return out


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each component after some links between entries."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _uniform_ends(root: np.ndarray) -> np.ndarray:
    """For each entry, where the stretch of entries of the same component ends."""
    ends = np.append(np.flatnonzero(np.diff(root)) + 1, len(root))
    return ends[np.searchsorted(ends, np.arange(len(root)), side="right")]


def _walk(values: np.ndarray, nodes: np.ndarray, depth: int, errors: int, root: np.ndarray) -> np.ndarray:
    """Join the components of all entries that differ in at most ``errors`` bits, below some trie nodes.

    ``values`` are sorted, and ``nodes`` are the edges of the stretches that agree in their first ``depth`` bits.
    """
    uniform = _uniform_ends(root)
    # Columns: first and last entry of either node, and the bits in which they differ so far.
    waiting = [(np.stack([nodes[:-1], nodes[1:], nodes[:-1], nodes[1:], np.zeros(len(nodes) - 1, np.int64)]), depth)]
    while waiting:
        pairs, depth = waiting.pop()
        if pairs.shape[1] > PAIRS:
            waiting += [(part, depth) for part in np.array_split(pairs, pairs.shape[1] // PAIRS + 1, axis=1)]
            continue
        a, a_end, b, b_end, _ = pairs
        joined = (root[a] == root[b]) & (uniform[a] >= a_end) & (uniform[b] >= b_end)
        pairs = pairs[:, ~joined]
        a, a_end, b, b_end, _ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= errors
        if near.any():
            root = _merged(root, x[near], y[near])
            uniform = _uniform_ends(root)
        pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        bit = np.uint64(63 - depth)
        halves = []
        for start, end in (pairs[0:2], pairs[2:4]):
            one = (values[start] >> bit | np.uint64(1)) << bit
            halves.append((start, np.clip(np.searchsorted(values, one), start, end), end))
        (a, a_cut, a_end), (b, b_cut, b_end) = halves
        differ, same = pairs[4], a == b
        below = [
            np.stack([a, a_cut, b, b_cut, differ]),
            np.stack([a_cut, a_end, b_cut, b_end, differ]),
            np.stack([a, a_cut, b_cut, b_end, differ + 1]),
            np.stack([a_cut, a_end, b, b_cut, differ + 1])[:, ~same],
        ]
        below = np.concatenate(below, axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= errors)]
        waiting.append((below, depth + 1))
    return root


def trie_links(entries: np.ndarray, mask: int, errors: int = ERRORS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all entries which agree under the mask and differ in few other bits: an entry and its smallest relative."""
    values = _bits_first(entries, mask)
    order = np.argsort(values)
    values, entries = values[order], entries[order]
    depth = mask.bit_count()
    prefix = values >> np.uint64(64 - depth)
    nodes = np.concatenate([[0], np.flatnonzero(np.diff(prefix)) + 1, [len(values)]])
    root = np.arange(len(values))
    for budget in (1, errors):
        root = _walk(values, nodes, depth, budget, root)
    linked = root != np.arange(len(root))
    return entries[linked], entries[root[linked]]


def fingerprint_links(entries: DataFrame, errors: int = ERRORS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``-``b`` that join all distinct fingerprints ``print`` within ``errors`` bits of each other.

    ``blocks`` must exceed ``errors``; any number finds the same links.
    """
    n = entries.count()
    masks = tries(blocks, errors)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    prefixes = F.transform(F.array(*map(F.lit, signed)), lambda m: F.col("print").bitwiseAND(m))
    dealt = entries.select("print", F.posexplode(prefixes).alias("trie", "prefix"))
    part = F.pmod(F.xxhash64("prefix"), F.lit(n // DEALT + 1))
    dealt = dealt.select("trie", part.alias("part"), "print")
    # A part that is far too large is cut into slices; every two slices meet in one task.
    large = dealt.groupBy("trie", "part").agg(F.ceil(F.count(F.lit(1)) / SLICE).alias("slices")).filter("slices > 1")
    dealt = dealt.join(large, ["trie", "part"], "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("print", "trie"), "slices")
    other = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    dealt = dealt.select("trie", "part", "print", own.alias("own"), other.alias("other"))
    dealt = dealt.select("trie", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = trie_links(rows["print"].to_numpy(np.int64).view(np.uint64), masks[rows["trie"].iloc[0]], errors)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("trie", "part", "low", "high").applyInPandas(joined, "a long, b long")


def simhash_components(docs: DataFrame, key: str = "doc_id", text: str = "text", errors: int = ERRORS) -> DataFrame:
    """One row per document: its key, its ``fingerprint`` in hexadecimal and ``component_id``, the smallest key it is linked to."""
    printed = staged(docs.select(F.col(key).alias("key"), fingerprints(F.col(text)).alias("print")), "fingerprints")
    entries = staged(printed.groupBy("print").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = staged(fingerprint_links(entries.select("print"), errors), "fingerprint-links")
    named = entries
    if not links.isEmpty():
        roots = connected_components(links).toDF("print", "root")
        placed = entries.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
        smallest = placed.groupBy("root").agg(F.min("first").alias("first"))
        named = placed.select("print", "root").join(smallest, "root").select("print", "first")
    shown = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return printed.join(named, "print").select(F.col("key").alias(key), shown.alias("fingerprint"), F.col("first").alias("component_id"))
