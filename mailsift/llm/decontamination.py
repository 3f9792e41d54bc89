"""Finding benchmark items in documents, even with other numbers, names or units.

Texts are first turned into templates: numbers, capitalised words and units after a number
become typed placeholders. The first word of a sentence counts as a possible name, too. Where most words around
are capitalised, as in headings, capitals say nothing, and words stand for themselves. Short windows of neighbouring template words are hashed, and documents meet benchmark
items on equal hashes. They only serve to find candidates: there, the item is laid beside the document and the words that
align are counted, so a changed, added or missing word costs no more than itself. What stood in the placeholders is
compared, too: in a re-parameterised copy, each value of the item corresponds to the same value of the document. Words
that disagree don't count. Two numbers of an item may be equal by chance and differ in a copy, but a text that tells of
several people where the item names one is no copy.

``coverage`` is the share of an item's runs of eight words that would fit into the words found. A document is contaminated
from one half on. It is a candidate if it holds an eighth of an item's short windows, which is certain as long as no
more than about every fifth word was changed.

Items of five to seven words must be there word for word, with the same names, numbers and capitals. Still shorter ones
turn up in any text by chance and are not looked for. Null and empty texts hold nothing. Repeated rows
are reported for each row. Empty tables give empty results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.bitmaps import key_bitmap, maybe_present
from mailsift.llm.staging import staged
from mailsift.llm.words import hash_words, windows

#: Words that a copy must have at least, words of the shortest items, and the share of an item that makes a document contaminated.
LEAST, SHORTEST, COVERAGE = 8, 5, 0.5
#: Words of the windows that find candidates, and how far from such a window words are compared.
WINDOW, REACH = 4, 8
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))
#: Words that are units of measure when they follow a number.
UNITS = """mm cm m km in ft yd mi mile miles inch inches foot feet metre metres meter meters g kg mg lb lbs oz pound pounds
gram grams ton tons ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days
week weeks month months year years percent dollar dollars euro euros cent cents usd eur gbp kmh mph degrees"""
_units = np.unique(hash_words(UNITS).hashes)

HITS = T.StructType(
    [
        T.StructField("hashes", T.ArrayType(T.LongType())),
        T.StructField("codes", T.ArrayType(T.LongType())),
        T.StructField("slots", T.ArrayType(T.LongType())),
        T.StructField("names", T.ArrayType(T.LongType())),
    ]
)


def _headings(capital: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Words with at least six capitalised ones among their neighbours, which make up three quarters of these or more."""
    at = np.arange(len(capital))
    low, high = np.maximum(at - REACH, 0), np.minimum(at + REACH + 1, len(capital))
    capitals, words = (np.concatenate([[0], np.cumsum(x)]) for x in (capital, ~number))
    capitals, words = capitals[high] - capitals[low], words[high] - words[low]
    return (capitals >= 6) & (4 * capitals >= 3 * words)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the template words, for placeholders what they stand for (else 0), and the names inside sentences."""
    words = hash_words(text)
    codes = words.hashes.copy()
    if not len(words):
        return codes, codes, codes
    number = (words.first >= ord("0")) & (words.first <= ord("9"))
    unit = np.concatenate([[False], number[:-1]]) & np.isin(words.hashes, _units)
    name = (words.first >= ord("A")) & (words.first <= ord("Z"))
    name &= ~_headings(name, number)
    codes[name], codes[unit], codes[number] = NAME, UNIT, NUMBER
    slots = np.where(number | unit | name, words.hashes, np.uint64(0))
    # "John Smith" is one name, known by its last word, and "1,000" one number, known by its first.
    joined = np.concatenate([[False], codes[1:] == codes[:-1]]) & (codes <= UNIT) & ~(name & words.begins)
    keep = np.where(name, ~np.concatenate([joined[1:], [False]]), ~joined)
    return codes[keep], slots[keep], np.unique(words.hashes[name & ~words.begins])


def _found(text: str | None, bitmap: np.ndarray | None) -> dict[str, np.ndarray] | None:
    codes, slots, names = template(text)
    hashes = windows(codes, WINDOW).view(np.int64)
    if bitmap is None:
        if len(codes) < SHORTEST:
            return None
    else:
        places = np.flatnonzero(maybe_present(bitmap, hashes))
        close = np.diff(places) <= REACH
        places = places[np.concatenate([close, [False]]) | np.concatenate([[False], close])] if len(places) else places
        if not len(places):
            return None
        # Only the stretches around the windows are kept, with a code between them that no word has.
        edges = np.zeros(len(codes) + 1, np.int64)
        np.add.at(edges, np.maximum(places - REACH, 0), 1)
        np.add.at(edges, np.minimum(places + WINDOW + REACH, len(codes)), -1)
        near = np.cumsum(edges[:-1]) > 0
        kept = near | np.concatenate([[False], near[:-1]])
        codes, slots, hashes = np.where(near, codes, np.uint64(0))[kept], np.where(near, slots, np.uint64(0))[kept], hashes[places]
        names = names[:0]  # only those of items are asked for
    return {"hashes": np.unique(hashes), "codes": codes.view(np.int64), "slots": slots.view(np.int64), "names": names.view(np.int64)}


def template_windows(texts: DataFrame, text: str, name: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """Add a struct of window hashes, template words and slot values; null if no windows are (in the bitmap)."""

    @F.pandas_udf(HITS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_found(t, bitmap) or {} for t in batch]
            yield pd.DataFrame({n: pd.Series([r.get(n) for r in rows], dtype=object) for n in HITS.names})

    return texts.withColumn(name, found(F.col(text)))


def _meetings(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all equal windows of two templates."""
    ours, theirs = windows(left, WINDOW), windows(right, WINDOW)
    order = np.argsort(theirs, kind="stable")
    low, high = (np.searchsorted(theirs[order], ours, side) for side in ("left", "right"))
    i = np.repeat(np.arange(len(ours)), high - low)
    starts = np.cumsum(high - low) - (high - low)
    return i, order[np.arange(len(i)) - starts[i] + low[i]]


def _same(codes: np.ndarray, slots: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which words agree as template words, or as a name on one side that is an ordinary word on the other."""
    return (codes == wanted) | (slots == wanted) | ((codes == values) & (values != 0))


def _aligned(doc: tuple, item: tuple, shifts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each item word its place in one copy, or -1. The shifts with the most equal windows choose first.

    ``doc`` and ``item`` are template words and slot values.
    """
    (codes, slots), (wanted, values) = doc, item
    found = np.full(len(wanted), -1)
    steps, counts = np.unique(shifts, return_counts=True)
    for shift in steps[np.argsort(-counts, kind="stable")]:
        starts, edges = places[shifts == shift], np.zeros(len(wanted) + 1, np.int64)
        np.add.at(edges, np.maximum(starts - REACH, 0), 1)
        np.add.at(edges, np.minimum(starts + WINDOW + REACH, len(wanted)), -1)
        own = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (found < 0))
        own = own[(own + shift >= 0) & (own + shift < len(codes))]
        own = own[_same(codes[own + shift], slots[own + shift], wanted[own], values[own]) & ~np.isin(own + shift, found)]
        found[own] = own + shift
        if (found >= 0).all():
            break
    return found


def _consistent(found: np.ndarray, doc: dict, item: dict) -> np.ndarray:
    """Which item words a copy holds, without values that disagree; none if most repeated names become several."""
    held = found >= 0
    values, names = np.asarray(item["slots"]), set(item["names"])
    filled = np.flatnonzero(held & (values != 0))
    others = np.asarray(doc["slots"])[found[filled]]
    same = split = 0
    for value in np.unique(values[filled]):
        own = values[filled] == value
        counts = Counter(others[own].tolist())
        usual, n = (value, counts[value]) if value in counts else counts.most_common(1)[0]
        held[filled[own & (others != usual)]] = False
        if value in names and own.sum() > 1:
            agrees = usual == value or 2 * n > own.sum()
            same, split = same + agrees, split + (not agrees)
    return held & (split <= same)


def coverage(doc: dict, item: dict) -> float:
    """Share of an item that a document holds, in one or several pieces, with consistent slot values."""
    (codes, slots), (wanted, values) = ([np.asarray(x[c], np.int64).view(np.uint64) for c in ("codes", "slots")] for x in (doc, item))
    least = min(LEAST, len(wanted))
    i, places = _meetings(codes, wanted)
    order = np.argsort(i - places, kind="stable")
    shifts, places = (i - places)[order], places[order]
    held = np.zeros(len(wanted), bool)
    # Added and missing words move the rest of a copy a little; a larger step begins another copy.
    bounds = [0, *(np.flatnonzero(np.diff(shifts) > REACH) + 1), len(shifts)]
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            found = _aligned((codes, slots), (wanted, values), shifts[start:end], places[start:end])
            if len(wanted) < LEAST:
                found[(slots[found] != values) & (codes[found] != values) & (slots[found] != wanted)] = -1
            piece = _consistent(found, doc, item)
            if piece.sum() >= least:
                held |= piece
    return max(int(held.sum()) - least + 1, 0) / (len(wanted) - least + 1)


@F.pandas_udf(T.DoubleType())
def _coverage(docs: pd.DataFrame, items: pd.DataFrame) -> pd.Series:
    return pd.Series([coverage(d, i) for d, i in zip(docs.to_dict("records"), items.to_dict("records"))], dtype=float)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per contaminated document and benchmark item: key, item and ``coverage``."""
    items = benchmark.select(F.monotonically_increasing_id().alias("item_row"), F.col(item).alias("item"), F.col(item_text).alias("text"))
    items = staged(template_windows(items, "text", "item_windows").drop("text").filter("item_windows.hashes is not null"), "benchmark-windows")
    parts = items.select("item_row", F.size("item_windows.hashes").alias("n"), F.explode("item_windows.hashes").alias("hash"))
    bitmap = key_bitmap(parts, F.col("hash"))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    hits = staged(template_windows(rows, "text", "windows", bitmap).drop("text").filter("windows.hashes is not null"), "template-hits")

    met = hits.select("row", F.explode("windows.hashes").alias("hash")).join(parts, "hash").groupBy("row", "item_row")
    met = met.agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n")).filter("shared >= greatest(least(n, 2), n div 8)").select("row", "item_row")
    judged = met.join(hits, "row").join(items, "item_row").withColumn("coverage", _coverage("windows", "item_windows"))
    return judged.filter(F.col("coverage") >= COVERAGE).select(F.col("key").alias(key), F.col("item").alias(item), "coverage")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are told apart by a number of their own, so keys may be null or repeated.
    """
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "rows-to-decontaminate")
    bad = find_contamination(rows, benchmark, "__row", text).select("__row").distinct()
    return rows.join(bad, "__row", "left_anti").select(*docs.columns)
