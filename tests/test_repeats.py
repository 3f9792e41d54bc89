"""The immediate-repeat flag agrees with the back-referencing regular expression it replaces."""

from __future__ import annotations

import random
import re
import tracemalloc

from pyspark.sql import functions as F

from mailsift.functions.repeats import has_immediate_repeat
from mailsift.operators import text

PATTERN = re.compile(r"(.{10,})\1")

CASES = [
    None,
    "",
    "abcdefghi" * 2,  # unit of 9: too short
    "abcdefghij" * 2,  # unit of exactly 10
    "x" * 25,
    "0123456789\n0123456789\n",  # unit holds a line break
    "start " + "a long unit of text without end " * 2 + "tail",  # unit longer than 30
    "é€😀" * 8,  # non-ASCII, unit of 12 code points after four copies
    "q" + "".join(chr(97 + (i * 7) % 26) for i in range(200)) * 2,  # unit of 200
]


def test_hand_cases_match_regex():
    for case in CASES:
        want = bool(case) and PATTERN.search(case) is not None
        assert has_immediate_repeat(case) == want, case


def test_random_texts_match_regex():
    rng = random.Random(7)
    for _ in range(400):
        alphabet = rng.choice(["ab", "abc", "ab\n", "abcdefgh"])
        body = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 80)))
        if rng.random() < 0.3:
            unit = "".join(rng.choice(alphabet) for _ in range(rng.randint(8, 20)))
            cut = rng.randint(0, len(body))
            body = body[:cut] + unit * 2 + body[cut:]
        assert has_immediate_repeat(body) == (PATTERN.search(body) is not None), repr(body)


def test_long_units_match_regex():
    rng = random.Random(11)
    for _ in range(150):
        alphabet = rng.choice(["abcdefghijklmnop", "ab", "abc\n"])
        body = "".join(rng.choice(alphabet) for _ in range(rng.randint(100, 400)))
        if rng.random() < 0.5:
            unit = "".join(rng.choice(alphabet) for _ in range(rng.randint(60, 150)))
            cut = rng.randint(0, len(body))
            body = body[:cut] + unit * 2 + body[cut:]
        assert has_immediate_repeat(body) == (PATTERN.search(body) is not None), repr(body)


def test_memory_grows_with_the_text_alone():
    phrase = "one and the same phrase comes again and again with another number behind it each time "
    body = "".join(f"{phrase}{i * i} " for i in range(2000))
    tracemalloc.start()
    assert not has_immediate_repeat(body)
    assert has_immediate_repeat(body + body[-100_000:])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * len(body)


def test_flag_column_in_pattern_signals(spark):
    rows = [(i, t) for i, t in enumerate(CASES)]
    m = spark.createDataFrame(rows, "email_id long, full_text string")
    got = {r["email_id"]: r["has_repetition"] for r in text.spam_pattern_signals(m).collect()}
    for i, t in rows:
        assert got[i] == int(bool(t) and PATTERN.search(t) is not None)
