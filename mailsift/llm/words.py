"""Hashes of the words of a text, computed for whole stretches of bytes at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes hashed at once; texts are cut at white space.
PART = 1_000_000

_codes = np.arange(256)
_letters = (_codes >= 128) | ((_codes | 32) >= ord("a")) & ((_codes | 32) <= ord("z")) & (_codes >= ord("A"))
_digits = (_codes >= ord("0")) & (_codes <= ord("9"))
_upper = (_codes >= ord("A")) & (_codes <= ord("Z"))
_lower = np.where(_upper, _codes + 32, _codes)
_inside = _letters | _digits
_stops = np.isin(_codes, list(b".!?\n"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


STEP = np.uint64(0x9E3779B97F4A7C15)
_values = mix(_lower.astype(np.uint64) + STEP)
_powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(255, 0xD6E8FEB86659FD93, np.uint64)]))


@dataclass
class Words:
    """Per word: a hash without regard to case, its first byte, and whether it begins a sentence."""

    hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)


def _part(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = _inside[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(0, bool)
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    hashes = mix(np.add.reduceat(_values[data[inside]] * _powers[place & 255], offsets) + lengths.astype(np.uint64))
    stops = np.concatenate([[0], np.cumsum(_stops[data])])
    begins = np.concatenate([[True], stops[starts[1:]] > stops[ends[:-1]]])
    return hashes, data[starts], begins


def hash_words(text: str | None) -> Words:
    """Words are runs of letters and digits; bytes beyond ASCII count as letters."""
    raw = (text or "").encode("utf-8", "replace")
    parts, at = [], 0
    while at < len(raw):
        cut = raw.find(b" ", at + PART)
        stop = len(raw) if cut < 0 else cut
        parts.append(_part(np.frombuffer(raw, np.uint8, stop - at, at)))
        at = stop
    if len(parts) == 1:
        return Words(*parts[0])
    if not parts:
        return Words(*_part(np.zeros(0, np.uint8)))
    return Words(*(np.concatenate(p) for p in zip(*parts)))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` neighbouring codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + codes[i : i + n]
    return mix(total)
