"""Removal of long byte strings that occur more than once, by a difference cover of suffixes.

A full suffix array of a corpus would hold many times its size. Only prefixes of a fixed length matter
here, so the distributed difference-cover construction is cut off at that depth:

1. Sample the suffixes whose positions, modulo 273, lie in a difference cover of 17 residues. Any two
   equal strings of the full length then hold sampled positions at the same offset, with at least 128
   bytes of the string after them.
2. Name the sampled suffixes by those bytes and sort the names. A sampled suffix with a name of its
   own is finished; only repeated names are followed further.
3. Merge in the remaining suffixes near repeated names: name each by its full-length prefix, sort, and compare neighbours. Equal
   neighbours are repeated strings.

Names are sorted as packed arrays. A worker sends each name of a stretch of text at most once, so a passage
that a third of all documents share costs one entry per stretch and not one per document. The places of
repeated names return to their stretch as one row per range, and only there are they dealt to the texts.

Null texts count as empty. Texts shorter than the length keep every byte. Repeated rows are repeated text like any other.
Rows are told apart by a 64-bit hash of key and text, so keys may be null or repeated and of any type. Rows that agree in
both get the same result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.bitmaps import key_bitmap, maybe_present
from mailsift.llm.staging import staged
from mailsift.llm.words import STEP, mix

LENGTH = 400
#: A perfect difference set modulo 273: every other remainder is the difference of one pair.
PERIOD = 273
COVER = (0, 1, 3, 7, 15, 31, 63, 90, 116, 127, 136, 181, 194, 204, 233, 238, 255)
#: Bytes hashed at once, and names sorted together by a worker.
PART, STRETCH = 1 << 18, 1 << 19
#: Corpus bytes behind each range of names that one task sorts: of sampled suffixes, and of all near repeats.
SAMPLED_RANGE, FULL_RANGE = 1 << 25, 1 << 23

_sampled = np.isin(np.arange(PERIOD), COVER)
_bases = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
_tables = []

NAMES = "stretch long, part int, nodes array<long>, ends array<int>, names binary, found binary, lone binary"
FOUND = "stretch long, nodes array<long>, ends array<int>, found binary"
PLACES = "node long, places binary"


def _powers() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per base, a value for each byte and the powers of the base and of its inverse."""
    if not _tables:
        for base in _bases:
            values = mix(np.arange(1, 257).astype(np.uint64) * STEP + np.uint64(base))
            up, down = np.full(PART + LENGTH, base, np.uint64), np.full(PART + LENGTH, pow(base, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            _tables.append((values, np.cumprod(up), np.cumprod(down)))
    return _tables


def string_names(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """64-bit names of the ``size`` bytes after each of some sorted starts."""
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(data), PART):
        low, high = np.searchsorted(starts, (at, at + PART))
        if low == high:
            continue
        own, local = data[at : at + PART + size - 1], starts[low:high] - at
        name = np.zeros(high - low, np.uint64)
        for values, up, down in _powers():
            sums = np.zeros(len(own) + 1, np.uint64)
            np.cumsum(values[own] * down[: len(own)], out=sums[1:])
            name = mix(name * STEP + (sums[local + size] - sums[local]) * up[local])
        out[low:high] = name
    return out


def sampled_starts(size: int, length: int, period: int = PERIOD) -> np.ndarray:
    """Positions of a text in the difference cover that have enough bytes after them."""
    starts = np.arange(max(0, size - (length - period + 1) + 1))
    return starts[_sampled[starts % period]]


def nearby_starts(size: int, places: np.ndarray, length: int, period: int = PERIOD) -> np.ndarray:
    """Starts of full-length strings whose sampled position may be one of ``places``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, np.maximum(places - period + 1, 0), 1)
    np.add.at(change, places + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: max(0, size - length + 1)])


def _packed(values: np.ndarray, width: int) -> bytes:
    """The low bytes of some 64-bit integers."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def _listed(places: np.ndarray) -> bytes:
    """Places as compressed gaps; runs of neighbours take next to nothing."""
    return zlib.compress(_packed(np.diff(places.astype(np.int64), prepend=0), 5), 1)


def _places(data: bytes) -> np.ndarray:
    return (np.cumsum(_unpacked(zlib.decompress(data), 5)) & np.uint64((1 << 40) - 1)).astype(np.int64)


def _dealt(nodes: list[int], places: list[np.ndarray], names: list[np.ndarray], parts: int, width: int) -> Iterator[dict]:
    """Names of a stretch of texts, dealt by range; those repeated within the stretch are known at once."""
    ends = np.cumsum([len(p) for p in places])
    name, place = np.concatenate(names), np.concatenate(places)
    order = np.argsort(name, kind="stable")
    name = name[order]
    fresh = np.concatenate([[True], name[1:] != name[:-1]])
    lone = fresh & np.concatenate([fresh[1:], [True]])
    again = np.sort(order[~lone])
    if len(again):
        whose, count = np.unique(np.searchsorted(ends, again, side="right"), return_counts=True)
        yield {"part": nodes[0] % parts, "nodes": [nodes[i] for i in whose], "ends": np.cumsum(count).astype(np.int32), "found": _listed(place[again])}
    # Names that are unique in the stretch come with their places, repeated ones without.
    part = (name >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[p], cuts[p + 1])
        single, several = lone[own], fresh[own] & ~lone[own]
        by_place = np.argsort(order[own][single])
        at = order[own][single][by_place]
        whose, count = np.unique(np.searchsorted(ends, at, side="right"), return_counts=True)
        yield {
            "part": int(p),
            "nodes": [nodes[i] for i in whose],
            "ends": np.cumsum(count).astype(np.int32),
            "names": _packed(name[own][single][by_place], width),
            "found": _listed(place[at]),
            "lone": _packed(name[own][several], width),
        }


def _frame(stretch: int, rows: Iterator[dict]) -> pd.DataFrame:
    rows = [{"stretch": stretch, **r} for r in rows]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object) for c in ("stretch", "part", "nodes", "ends", "names", "found", "lone")})


def _repeated(width: int):
    """For one range of names, the places of those that occur more than once, in one row per stretch."""

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        sent = rows[rows["names"].notna()]
        known = rows[rows["names"].isna()]
        out = list(known[["stretch", "nodes", "ends", "found"]].itertuples(index=False, name=None))
        if len(sent):
            single = [_unpacked(b, width) for b in sent["names"]]
            every = np.sort(np.concatenate([*single, *(np.repeat(_unpacked(b, width), 2) for b in sent["lone"])]))
            twice = np.unique(every[1:][every[1:] == every[:-1]])
            for names, stretch, nodes, ends, found in zip(single, sent["stretch"], sent["nodes"], sent["ends"], sent["found"]):
                if not len(names) or not len(twice):
                    continue
                at = np.minimum(np.searchsorted(twice, names), len(twice) - 1)
                hit = np.flatnonzero(twice[at] == names)
                if not len(hit):
                    continue
                count = np.diff(np.searchsorted(hit, ends), prepend=0)
                out.append((stretch, np.asarray(nodes)[count > 0], np.cumsum(count[count > 0]).astype(np.int32), _listed(_places(found)[hit])))
        return pd.DataFrame(out, columns=["stretch", "nodes", "ends", "found"])

    return repeated


def _by_text(rows: pd.DataFrame) -> pd.DataFrame:
    """The places found in one stretch, in one row per text."""
    nodes = np.concatenate([np.repeat(np.asarray(n, np.int64), np.diff(e, prepend=0)) for n, e in zip(rows["nodes"], rows["ends"])])
    places = np.concatenate([_places(f) for f in rows["found"]])
    order = np.lexsort((places, nodes))
    nodes, places = nodes[order], places[order]
    cuts = np.flatnonzero(np.diff(nodes)) + 1
    return pd.DataFrame({"node": nodes[np.concatenate([[0], cuts])], "places": [_listed(p) for p in np.split(places, cuts)]})


def _node(key: str, text: str) -> Column:
    """Number of a row, the same whenever the table is read."""
    return F.xxhash64(key, text)


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _named(rows: DataFrame, read, starts_of, size: int, parts: int, width: int) -> DataFrame:
    """Places of the strings that occur more than once, among the chosen starts of all texts.

    ``read`` gets the bytes of a row's text, ``starts_of`` the chosen starts by their number and the row.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, places, names, held = [], [], [], 0
        stretch = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in batch.itertuples(index=False):
                data = np.frombuffer(read(row), np.uint8)
                starts = starts_of(len(data), row)
                for at in range(0, len(starts), STRETCH):
                    own = starts[at : at + STRETCH]
                    nodes.append(row.node)
                    places.append(own)
                    names.append(string_names(data, own, size))
                    held += len(own)
                    if held >= STRETCH:
                        yield _frame(stretch, _dealt(nodes, places, names, parts, width))
                        nodes, places, names, held = [], [], [], 0
                        stretch += 1
        if nodes:
            yield _frame(stretch, _dealt(nodes, places, names, parts, width))

    found = rows.mapInPandas(deal, NAMES).groupBy("part").applyInPandas(_repeated(width), FOUND)
    return found.groupBy("stretch").applyInPandas(_by_text, PLACES)


def _gathered(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy("node").agg(F.collect_list("places").alias(name))


def _all_places(found) -> np.ndarray:
    if found is None or not len(found):
        return np.zeros(0, np.int64)
    return np.unique(np.concatenate([_places(f) for f in found]))


def repeated_starts(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """Compressed texts near repeated names (node, packed), and per node the starts of all strings that occur elsewhere."""
    rows = docs.select(_node(key, text).alias("node"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    short = length - PERIOD + 1
    sampled = _named(rows, lambda row: _encoded(row.text), lambda size, _: sampled_starts(size, length), short, total // SAMPLED_RANGE + 8, 4)
    sampled = staged(_gathered(sampled, "near"), "repeated-names")
    wanted = key_bitmap(sampled, F.xxhash64("node"))

    @F.pandas_udf("binary")
    def packed(keys: pd.Series, texts: pd.Series) -> pd.Series:
        pack = zstandard.ZstdCompressor().compress
        asked = maybe_present(wanted, keys.to_numpy(np.int64))
        return pd.Series([pack(_encoded(t)) if yes else None for yes, t in zip(asked, texts)], dtype=object)

    @F.pandas_udf("binary")
    def throughout(sizes: pd.Series) -> pd.Series:
        return pd.Series([_listed(np.arange(n - length + 1)) for n in sizes], dtype=object)

    # Whole copies are repeated throughout; only the first one is needed to match other texts.
    digests = rows.filter(F.octet_length("text") >= length).select("node", F.md5(F.col("text").cast("binary")).alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    copies = digests.join(groups, "digest").select("node", (F.col("node") > F.col("first")).alias("later")).distinct()
    near = rows.select("node", F.octet_length("text").alias("size"), packed(F.xxhash64("node"), "text").alias("packed")).filter("packed is not null")
    near = staged(near.join(sampled, "node").join(copies, "node", "left"), "texts-near-repeats")

    own = near.filter("later is null or not later")
    full = _named(own, _unpack, lambda size, row: nearby_starts(size, _all_places(row.near), length), length, total // FULL_RANGE + 8, 7)
    whole = near.filter("later is not null").select("node", throughout("size").alias("places"))
    return near.select("node", "packed"), _gathered(full.union(whole), "starts")


def _unpack(row) -> bytes:
    return zstandard.ZstdDecompressor().decompress(row.packed)


SUMMARY = T.StructType(
    [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
    ]
)


def covered_runs(starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Maximal runs of bytes (start, end) under strings of ``length`` bytes at sorted starts."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.concatenate([[0], breaks + 1])], starts[np.concatenate([breaks, [len(starts) - 1]])] + length], axis=1)


def kept_bytes(data: bytes, runs: np.ndarray) -> bytes:
    """What remains of a text without some runs of bytes."""
    edges = [0, *runs.ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def removal_report(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document, its bytes, how many are repeated text, in how many runs, and a digest of the rest."""
    near, starts = repeated_starts(docs, key, text, length)

    @F.pandas_udf(SUMMARY)
    def summed(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows, unpack = [], zstandard.ZstdDecompressor().decompress
        for t, f in zip(texts, found):
            data, runs = unpack(t), covered_runs(_all_places(f), length)
            kept = kept_bytes(data, runs)
            rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=SUMMARY.names)

    cut = near.join(starts, "node").select("node", summed("packed", "starts").alias("cut")).dropDuplicates(["node"])
    cut = staged(cut, "repeats-removed")
    filled = F.coalesce(F.col(text), F.lit(""))
    whole = F.struct(
        F.octet_length(filled).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.sha2(filled.cast("binary"), 256).alias("kept_sha256"),
    )
    # Only digests of the whole texts take part in this join.
    rows = docs.select(F.col(key).alias("key"), _node(key, text).alias("node"), whole.alias("whole"))
    return rows.join(cut, "node", "left").select(F.col("key").alias(key), F.coalesce("cut", "whole").alias("r")).select(key, "r.*")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without repeated strings, all columns kept; bytes left over from a cut character are dropped."""
    _, starts = repeated_starts(docs, key, text, length)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = [kept_bytes(_encoded(t), covered_runs(_all_places(f), length)).decode("utf-8", "ignore") for t, f in zip(texts, found)]
        return pd.Series(out, dtype=object)

    marked = docs.withColumn("__node", _node(key, text)).join(starts.toDF("__node", "__starts"), "__node", "left")
    short = F.when(F.col("__starts").isNull(), F.col(text)).otherwise(cut(F.coalesce(F.col(text), F.lit("")), F.coalesce("__starts", F.array().cast("array<binary>"))))
    return marked.withColumn(text, short).select(*docs.columns)
