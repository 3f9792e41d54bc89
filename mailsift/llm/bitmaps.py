"""Fixed-size bitmaps of hashed keys, small enough to send to every worker.

A bitmap says for sure that a key is absent, or that it may be present. Its size never grows
with the data; a full one merely lets more rows pass to the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def key_bitmap(keys: DataFrame, key: Column, bits: int = BITS) -> np.ndarray:
    """Bitmap of 2**bits places with those of all keys set, as 64-bit words (8 MB by default)."""
    place = F.shiftrightunsigned(key, 64 - bits)
    word = F.bit_or(F.expr("shiftleft(1L, int(place & 63))"))
    rows = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(word.alias("word")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["word"].to_numpy().view(np.uint64)
    return bitmap


def maybe_present(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys may be in the bitmap."""
    bits = int(len(bitmap)).bit_length() - 1 + 6
    place = keys.view(np.uint64) >> np.uint64(64 - bits)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
