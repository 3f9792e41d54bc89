"""Importance resampling of documents towards a target corpus, by hashed runs of words.

Documents that use the words of the target more than the corpus at large does should be drawn more often. A word
stands for the CRC of its bytes, and a run of words for the CRC of the joined run, which follows from
the CRCs and lengths of its words without touching the text again. Runs fall into buckets by their CRC.

Each block of texts gets an Aho-Corasick dictionary of its distinct words, bounded by delimiters on both sides, with
their CRC and length as payload. One scan of the block then yields the payloads in text order, and composing
neighbours yields the buckets. They are written once and read twice: to count the buckets of the corpus, and to add up
each document's gains. Only the counts, one number for each bucket, ever reach the driver.

Words are runs of ASCII letters and digits, without regard to case, and of characters beyond ASCII. Null and
empty texts have no words, a weight of zero and no rank. A null key draws its chance as an empty one. Repeated rows
are drawn on their own, and rows that tie in score and key get neighbouring ranks in any order.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.staging import staged
from mailsift.operators.ordering import global_rank

#: Bytes of text that share a dictionary, and the longest word that stands in it letter by letter.
BLOCK, LONGEST = 1 << 22, 64
_long_words = re.compile(rb"[^ ]{%d,}" % (LONGEST + 1))
_delimited = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    """What a zero byte does to the register of a reflected CRC-32."""
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return crc


class CrcShift:
    """Moves CRCs past any number of bytes: one linear map for each binary digit of the number."""

    def __init__(self):
        self.maps = []
        images = _zero_byte(np.uint32(1) << np.arange(32, dtype=np.uint32))
        for _ in range(40):
            tables = np.zeros((4, 256), np.uint32)
            for bit in range(8):
                having = (np.arange(256) >> bit & 1).astype(bool)
                tables[:, having] ^= images[bit::8, None]
            self.maps.append(tables)
            images = self._moved(tables, images)

    @staticmethod
    def _moved(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
        low, high = crc & np.uint32(0xFFFF), crc >> np.uint32(16)
        return tables[0][low & 255] ^ tables[1][low >> 8] ^ tables[2][high & 255] ^ tables[3][high >> 8]

    def joined(self, left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
        """CRCs of strings put together; ``size`` is the length of each right one."""
        left, digit = left.copy(), 0
        while (size >> digit).any():
            odd = (size >> digit & 1).astype(bool)
            left[odd] = self._moved(self.maps[digit], left[odd])
            digit += 1
        return left ^ right


_shift = CrcShift()


@dataclass
class Features:
    """Words per text of a block, and the text and bucket of each run of words."""

    words: np.ndarray
    text: np.ndarray
    bucket: np.ndarray


def _payloads(data: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word of a delimited text: its CRC, its CRC with a space before it, and its length."""
    distinct = list(dict.fromkeys(words))
    shown = distinct
    if max(map(len, distinct)) > LONGEST:
        # Very long words would make a deep dictionary; a control character and a number stand for each.
        codes = {w: b"\0%d" % i for i, w in enumerate(distinct) if len(w) > LONGEST}
        data = _long_words.sub(lambda found: codes[found[0]], data)
        shown = [codes.get(w, w) for w in distinct]
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, word in enumerate(shown):
        dictionary.add_word(f" {word.decode('latin-1')} ", i)
    dictionary.make_automaton()
    payload = np.array([(zlib.crc32(w), zlib.crc32(b" " + w), len(w)) for w in distinct], dtype=np.int64)
    found = np.fromiter((i for _, i in dictionary.iter(data.decode("latin-1"))), np.int64, len(words))
    crc, spaced, size = payload[found].T
    return crc.astype(np.uint32), spaced.astype(np.uint32), size


def block_features(texts: list[str | None], buckets: int, longest_run: int) -> Features:
    """All runs of one to ``longest_run`` neighbouring words of some texts."""
    cleaned = [(t or "").encode("utf-8", "replace").translate(_delimited) for t in texts]
    data = b" ".join([b"", *cleaned, b""])
    words = data.split()
    counts = np.array([len(t.split()) for t in cleaned], dtype=np.int64)
    if not words:
        return Features(counts, np.zeros(0, np.int64), np.zeros(0, np.int64))
    crc, spaced, size = _payloads(data, words)
    owner = np.repeat(np.arange(len(texts)), counts)
    run, text, bucket = crc, [owner], [crc % np.uint32(buckets)]
    for more in range(1, min(longest_run, len(words))):
        run = _shift.joined(run[:-1], spaced[more:], size[more:] + 1)
        whole = owner[more:] == owner[:-more]
        text.append(owner[more:][whole])
        bucket.append(run[whole] % np.uint32(buckets))
    return Features(counts, np.concatenate(text), np.concatenate(bucket).astype(np.int64))


def _blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """Neighbouring texts of about ``BLOCK`` characters together; a longer text is a block of its own."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text or "") > BLOCK:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text or "")
    if block:
        yield block


def hash_features(docs: DataFrame, text: str = "text", buckets: int = 10_000, longest_run: int = 1) -> DataFrame:
    """Add ``n_words`` and ``features``, the buckets of all runs of words of a text as packed 32-bit integers."""

    @F.pandas_udf("n_words long, features binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words, features = [], []
            for block in _blocks(texts):
                found = block_features(block, buckets, longest_run)
                order = np.argsort(found.text, kind="stable") if longest_run > 1 else slice(None)
                ends = np.cumsum(np.bincount(found.text, minlength=len(block)))[:-1]
                words.extend(found.words.tolist())
                features.extend(own.tobytes() for own in np.split(found.bucket[order].astype("<u4"), ends))
            yield pd.DataFrame({"n_words": pd.Series(words, dtype=np.int64), "features": pd.Series(features, dtype=object)})

    return docs.withColumn("__h", hashed(F.col(text))).select(*docs.columns, "__h.*")


def bucket_counts(hashed: DataFrame, buckets: int = 10_000) -> list[int]:
    """How many runs of words of a whole table fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch["features"]:
                total += np.bincount(np.frombuffer(packed, "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = hashed.select("features").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = [0] * buckets
    for bucket, n in rows.collect():  # at most one row for each bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket, a thousand times the logarithm of how much more of the target falls into it, rounded down."""
    size = len(corpus)
    all_corpus, all_target = sum(corpus) + size, sum(target) + size
    return [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def mean_gain(gains: list[int]) -> Column:
    """The mean gain of a document's ``features``, rounded down; zero without any."""
    table = np.array(gains, dtype=np.int64)

    @F.pandas_udf("long")
    def weight(features: pd.Series) -> pd.Series:
        own = (table[np.frombuffer(packed, "<u4")] for packed in features)
        return pd.Series([int(g.sum()) // max(len(g), 1) for g in own], dtype=np.int64)

    return weight("features")


def _chance(key: str, seed: int) -> Column:
    """Gumbel noise of a key in thousandths: the highest sums of weight and noise are a draw without replacement."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    least_words: int = 20,
    longest_run: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, those alike to the target more often.

    Returns every row's key with ``n_features``, ``weight``, ``score`` and ``rank``, which is null where a row isn't drawn.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hashed = staged(hash_features(rows, "text", buckets, longest_run).drop("text"), "hashed-features")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hash_features(target.select(text), text, buckets, longest_run), buckets))
    size = (F.octet_length("features") / 4).cast("long").alias("n_features")
    scored = hashed.select("key", size, mean_gain(gains).alias("weight"), (F.col("n_words") < least_words).alias("short"))
    scored = staged(scored.withColumn("score", F.col("weight") + _chance("key", seed)), "resampling-scores")
    drawn = percent * scored.filter("not short").count() // 100
    ordered = scored.withColumns({"falling": -F.col("score"), "row": F.monotonically_increasing_id()})
    ranked = global_rank(ordered, ("short", "falling", "key", "row"), "before")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
