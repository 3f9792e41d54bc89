"""Near-duplicate documents by dart-throwing weighted MinHash.

A document is a bag of five-word shingles. Each shingle owns a strip as wide as its count, and darts
land on the strip at hashed heights, the same ones in every document. A document collects
the darts below a height that shrinks with its length, about the same number for any document, and
keeps the lowest one for each coordinate of the signature. Two documents agree in a coordinate
with a probability equal to their weighted Jaccard similarity.

Documents that agree in a whole band of coordinates are candidates. Exact copies are set aside
first. In each band, every member is compared with one centre on its full shingles; where classes still meet in a band,
their members are compared with a few other centres, drawn anew, until a round finds nothing. So the work
grows with the documents, not with the square of a group's size. What then still shares a band but no class, such as
texts around the same boilerplate, is settled exactly: two similar texts must share one of their rarest shingles,
and all that do are compared.

Null texts and texts without words have no shingles and are alone in their class. Texts of fewer than five
words form one shingle. Repeated rows are copies of each other. Classes are named by their smallest row key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.bitmaps import key_bitmap, maybe_present
from mailsift.llm.components import connected_components
from mailsift.llm.staging import staged
from mailsift.llm.words import STEP, hash_words, mix, windows

SHINGLE, SIMILARITY = 5, 0.8
#: With 30 bands of 5, a pair of similarity 0.8 misses every band once in 150,000 times.
BANDS, ROWS = 30, 5
#: Centres drawn in each band after the first round.
CENTRES = 8

SIGNED = T.StructType([T.StructField("copy", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the shingles of a text, repeated ones told apart by their number."""
    words = hash_words(text).hashes
    found = np.sort(windows(words, min(SHINGLE, max(len(words), 1))))
    if len(found) > 1:
        first = np.concatenate([[True], found[1:] != found[:-1]])
        start = np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))
        again = (np.arange(len(found)) - start).astype(np.uint64)
        found = np.where(again > 0, mix(found + again * STEP), found)
    return found


def dart_signature(elements: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The lowest dart of each coordinate among the unit-wide strips of some elements."""
    height = size * (np.log(size) + 3) / len(elements)
    while True:
        lowest, coordinates, darts = [], [], []
        strips, at, thrown = elements, np.zeros(len(elements)), 0
        together = int(np.clip(height, 1, 256))
        while len(strips):
            own = mix(strips[:, None] + (np.arange(thrown, thrown + together).astype(np.uint64) + np.uint64(1)) * STEP)
            # Heights of a Poisson process: sums of exponential gaps.
            up = at[:, None] + np.cumsum(-np.log(((own >> np.uint64(11)).astype(float) + 1) * 2.0**-53), axis=1)
            low = up < height
            lowest.append(up[low])
            darts.append(own[low])
            strips, at = strips[low[:, -1]], up[low[:, -1], -1]
            thrown += together
        up, own = np.concatenate(lowest), np.concatenate(darts)
        order = np.argsort(-up, kind="stable")
        coordinates = (mix(own[order] ^ STEP) % np.uint64(size)).astype(np.int64)
        signature = np.zeros(size, np.uint64)
        signature[coordinates] = own[order]  # the lowest dart is written last
        if np.count_nonzero(np.bincount(coordinates, minlength=size)) == size:
            return signature
        height *= 2


def _signed(text: str | None) -> tuple[int | None, np.ndarray | None]:
    elements = shingles(text)
    if not len(elements):
        return None, None
    rows = dart_signature(elements).reshape(BANDS, ROWS)
    bands = np.arange(1, BANDS + 1).astype(np.uint64)
    for i in range(ROWS):
        bands = mix(bands * STEP + rows[:, i])
    copy = mix(np.add.reduce(mix(elements), keepdims=True) + np.uint64(len(elements)))
    return int(copy.view(np.int64)[0]), bands.view(np.int64)


@F.pandas_udf(SIGNED)
def _signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = [_signed(t) for t in texts]
        yield pd.DataFrame({"copy": pd.array([r[0] for r in rows], dtype="Int64"), "bands": pd.Series([r[1] for r in rows], dtype=object)})


@F.pandas_udf(T.DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(both / (len(x) + len(y) - both))
    return pd.Series(out, dtype=float)


def _shingle_sets(docs: DataFrame, node: Column, text: str, wanted: np.ndarray) -> DataFrame:
    """Shingle hashes of the documents whose node may be wanted."""

    @F.pandas_udf("binary")
    def packed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for nodes, texts in batches:
            asked = maybe_present(wanted, mix(nodes.to_numpy(np.int64).view(np.uint64)).view(np.int64))
            yield pd.Series([np.unique((shingles(t) >> np.uint64(32)).astype(np.uint32)).tobytes() if yes else None for yes, t in zip(asked, texts)], dtype=object)

    return docs.select(node.alias("node"), packed(node, F.col(text)).alias("shingles")).filter("shingles is not null")


@F.pandas_udf(T.LongType())
def _mixed(nodes: pd.Series) -> pd.Series:
    return pd.Series(mix(nodes.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def _rarest_shared(sets: DataFrame) -> DataFrame:
    """Pairs of a ``node`` and a ``centre`` of different roots, among them all that are similar.

    Of two similar sets, the rarest shingles have one in common: of the larger set as many as it may have beyond the smaller
    one, of the smaller set as many as it may lack. Any order of the shingles will do, so rarity is counted in slots.
    """
    slots = 1 << 20

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch["shingles"]), np.uint32)
            total += np.bincount(found % slots, minlength=slots)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    counts = sets.select("shingles").mapInPandas(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(slots, np.int64)
    often[counts["slot"].to_numpy()] = counts["n"].to_numpy()

    @F.pandas_udf("array<long>")
    def rarest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for packed in batch:
                own = np.frombuffer(packed, np.uint32)
                order = np.lexsort((own, often[own % slots]))
                out.append(own[order[: len(own) - int(np.ceil(SIMILARITY * len(own) - 1e-6)) + 1]].astype(np.int64))
            yield pd.Series(out, dtype=object)

    size = (F.length("shingles") / 4).cast("int").alias("size")
    rare = staged(sets.select("node", "root", size, F.posexplode(rarest("shingles")).alias("place", "shingle")), "rare-shingles")
    several = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("shingle")
    rare = rare.join(several, "shingle", "left_semi")
    lacking = F.col("size") - F.ceil(F.col("size") * (2 * SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    small = rare.filter(F.col("place") <= lacking).select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size")))
    fits = (F.col("other_size") <= F.col("size")) & (F.col("other_size") >= F.col("size") * SIMILARITY - 1e-6)
    met = rare.join(small, "shingle").filter(fits & (F.col("root") != F.col("other_root")))
    return met.select("node", "root", F.struct(F.col("other_node").alias("node"), F.col("other_root").alias("root")).alias("centre"))


def _draws(turn: int) -> list[Column]:
    """Centres of a band: the smallest member at first, later some members drawn at random."""
    member = F.struct("node", "root")
    if not turn:
        return [F.min(member)]
    places = [F.lit(turn * CENTRES + i) for i in range(CENTRES)]
    return [F.min_by(member, F.xxhash64("node", "band", p)) for p in places]


def _moved(roots: DataFrame, merged: DataFrame) -> DataFrame:
    """The roots of all nodes after some of the classes they name have merged."""
    moves = merged.toDF("root", "to")
    kept = roots.join(moves, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return kept.union(merged.join(roots, "node", "left_anti").select("node", "root"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``class_id`` and ``exact_copy_of``.

    ``key`` must be an integer that tells documents apart; both other columns name the smallest key, of the class
    and of the documents with the same shingles.
    """
    signed = docs.select(F.col(key).cast("long").alias("node"), _signatures(F.col(text)).alias("s")).select("node", "s.*")
    signed = staged(signed, "signatures")
    copies = signed.filter("copy is not null").groupBy("copy").agg(F.min("node").alias("first"))
    copies = staged(copies, "first-copies")
    firsts = signed.join(copies, (signed["copy"] == copies["copy"]) & (signed["node"] == copies["first"]), "left_semi").distinct()
    members = firsts.select("node", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high").select("band")
    members = staged(members.join(crowded, "band", "left_semi"), "band-members")

    wanted = key_bitmap(members.select("node").distinct().select(_mixed("node").alias("k")), F.col("k"))
    sets = staged(_shingle_sets(docs, F.col(key).cast("long"), text, wanted).dropDuplicates(["node"]), "shingle-sets")

    tested = docs.sparkSession.createDataFrame([], "a long, b long")
    roots = None
    turn, last = 0, False
    while True:
        placed = members.withColumn("root", F.col("node"))
        if roots is not None:
            placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        centres = placed.groupBy("band").agg(F.array(*_draws(turn)).alias("centres"), F.min("root").alias("low"), F.max("root").alias("high"))
        centres = centres.filter("low < high").select("band", F.explode(F.array_distinct("centres")).alias("centre"))
        if last:
            apart = placed.join(centres.select("band").distinct(), "band", "left_semi").select("node", "root").distinct()
            pairs = _rarest_shared(staged(sets.join(apart, "node"), "sets-apart"))
        else:
            pairs = placed.join(centres, "band").filter("root <> centre.root")
        left_first = F.col("node") > F.col("centre.node")
        pairs = pairs.select(
            F.greatest("node", "centre.node").alias("a"),
            F.least("node", "centre.node").alias("b"),
            F.when(left_first, F.col("root")).otherwise(F.col("centre.root")).alias("root_a"),
            F.when(left_first, F.col("centre.root")).otherwise(F.col("root")).alias("root_b"),
        ).distinct()
        pairs = pairs.join(tested, ["a", "b"], "left_anti")
        left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
        near = (_similarity("left", "right") >= SIMILARITY).alias("near")
        judged = staged(pairs.join(left, "a").join(right, "b").select("a", "b", "root_a", "root_b", near), "judged-pairs")
        found = judged.filter("near").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        tested = tested.union(judged.select("a", "b"))
        turn += 1
        if not found.isEmpty():
            merged = connected_components(found)
            roots = merged if roots is None else staged(_moved(roots, merged), "roots")
        elif not last:
            last = True
            continue
        if last:
            break

    named = signed.join(copies, "copy", "left").select("node", F.coalesce("first", "node").alias("exact_copy_of"))
    if roots is not None:
        named = named.join(roots.toDF("exact_copy_of", "root"), "exact_copy_of", "left")
    else:
        named = named.withColumn("root", F.lit(None).cast("long"))
    return named.select(F.col("node").alias(key), F.coalesce("root", "exact_copy_of").alias("class_id"), "exact_copy_of")


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all columns: the one with the smallest key.

    Rows are told apart by a number of their own, so keys may be null or repeated.
    """
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
    classes = near_duplicate_classes(rows, "__row", text).select("__row", "class_id")
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("__row").alias("row"))
    kept = rows.select("__row", key).join(classes, "__row").groupBy("class_id").agg(F.min(order)["row"].alias("__row"))
    return rows.join(kept, "__row", "left_semi").drop("__row")
