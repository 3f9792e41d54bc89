"""Immediate-repeat detection: does a text contain some unit of at least k characters
(without a line break) followed directly by itself?

A repeat with unit length p exists exactly when p consecutive positions i satisfy
``t[i] == t[i + p]`` and ``t[i]`` is not a line break. Among so many positions, windows of
half the length begin at every place of a coarse grid. So hashes of windows are compared
on that grid only: for short units at each distance, for long ones between equal windows of
a line. Each place found is then checked character by character, so the answer is exact, with no
limit on the unit length. Texts are joined by line breaks and searched together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

NEWLINE = 10
#: Characters searched together; a longer text is searched alone.
CHUNK = 1 << 18
#: Units from this length on are found by equal windows, shorter ones at each distance.
LONG = 80
_BASE, _LINE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class _Search:
    """Texts joined by line breaks, with hashes of all their windows."""

    def __init__(self, texts: list[str]):
        self.codes = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.breaks = self.codes == NEWLINE
        self.codes[self.breaks] = np.arange(1 << 32, (1 << 32) + np.count_nonzero(self.breaks), dtype=np.uint64)  # no two are equal
        self.starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        self.found = np.zeros(len(texts), bool)
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(self.codes), _BASE)]))
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * self.powers[:-1])])

    def windows(self, width: int) -> np.ndarray:
        sums = self.total[width:] - self.total[:-width]
        return sums * self.powers[::-1][: len(sums)]

    def check(self, at: np.ndarray, unit: np.ndarray) -> None:
        """Mark the texts where ``unit`` characters in a row, with the one at ``at`` among them, equal those ``unit`` later."""
        text = np.searchsorted(self.starts, at, "right") - 1
        for i, p, own in zip(at.tolist(), unit.tolist(), text.tolist()):
            if self.found[own]:
                continue
            low = max(i - p + 1, 0)
            before = self.codes[low:i] != self.codes[low + p : i + p]
            ahead = self.codes[i + p : i + 2 * p]
            after = self.codes[i : i + len(ahead)] != ahead
            run = int(before[::-1].argmax()) if before.any() else len(before)
            run += int(after.argmax()) if after.any() else len(after)
            self.found[own] = run >= p

    def short_units(self, least: int) -> None:
        while least < LONG:
            width = least // 2
            step = least - width + 1
            if len(self.codes) > least + width:
                hashes = self.windows(width)
                grid = hashes[::step]
                for p in range(least, min(2 * least, LONG)):
                    later = hashes[p::step]
                    at = np.flatnonzero(grid[: len(later)] == later) * step
                    self.check(at, np.full(len(at), p))
            least *= 2

    def _half_repeats(self, i: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Whether half a unit before or after ``i`` comes again ``p`` later, as it does in every repeat."""
        half, shift = p // 2, self.powers[p]
        part = lambda a, b: self.total[b] - self.total[a]
        end, low = np.minimum(i + half, len(self.codes) - p), np.maximum(i - half, 0)
        after = (end == i + half) & (part(i, end) * shift == part(i + p, end + p))
        return after | (low == i - half) & (part(low, i) * shift == part(low + p, i + p))

    def long_units(self, least: int) -> None:
        width = least // 2
        step = least - width + 1
        if len(self.codes) < 2 * least:
            return
        keys = self.windows(width)
        keys = keys + np.cumsum(self.breaks)[: len(keys)].astype(np.uint64) * _LINE
        slots = keys >> np.uint64(44)
        wanted = np.zeros(1 << 20, bool)
        wanted[slots[::step]] = True
        places = np.flatnonzero(wanted[slots])
        places = places[np.argsort(keys[places], kind="stable")]
        keys, first, ahead = keys[places], np.flatnonzero(places % step == 0), 1
        while len(first):
            first = first[: np.searchsorted(first, len(places) - ahead)]
            first = first[keys[first] == keys[first + ahead]]
            i = places[first]
            p = places[first + ahead] - i
            i, p = i[p >= least], p[p >= least]
            near = self._half_repeats(i, p)
            self.check(i[near], p[near])
            first = first[~self.found[np.searchsorted(self.starts, places[first], "right") - 1]]
            ahead += 1


def _flags(texts: list[str], min_unit: int) -> np.ndarray:
    search = _Search(texts)
    search.short_units(min_unit)
    search.long_units(max(min_unit, LONG))
    return search.found


def immediate_repeat_flags(texts: pd.Series, min_unit: int = 10) -> pd.Series:
    """0/1 flag per text of a pandas batch."""
    out, some, size = [], [], 0
    for text in texts:
        text = text or ""
        if some and size + len(text) > CHUNK:
            out.append(_flags(some, min_unit))
            some, size = [], 0
        some.append(text)
        size += len(text) + 1
    if some:
        out.append(_flags(some, min_unit))
    return pd.Series(np.concatenate(out) if out else [], index=texts.index, dtype="int32")


def has_immediate_repeat(text: str | None, min_unit: int = 10) -> bool:
    return bool(immediate_repeat_flags(pd.Series([text], dtype=object), min_unit).iloc[0])
