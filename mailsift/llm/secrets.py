"""Secret scanning with corpus-wide ownership frequency.

A pattern alone cannot tell a live credential from the sample key that every
tutorial repeats. The scan therefore works in two steps. Workers find candidate
strings in whole texts and keep only a digest of each value. The digests are
then counted over the corpus by distinct owners and repositories: a value that
few owners hold looks like a live credential, one that many hold is a widely
copied example.

Kinds of spans, with offsets in code points of the whole text:

- ``assign``: a value of 12 or more characters given to a password, secret, token or key
- ``access``: an access key id, 18 or more characters
- ``hex``: 16 or more lower-case hexadecimal digits
- ``bare``: another random-looking string, reported only if its value looks live

Null and empty texts have no spans. A null owner or repository counts as one more
owner or repository. Rows are never merged, so repeated rows each keep their result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.llm.staging import staged

KINDS = ("assign", "access", "hex", "bare")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 12, 18

SPAN = T.StructType(
    [
        T.StructField("start", T.LongType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("end", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """All candidate spans of a text as (start, kind, end, digest of the value)."""
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in BARE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        mixed = any(c.isalpha() for c in m[0]) and len(set(m[0])) >= 10
        if mixed and (at == len(taken) or taken[at][0] >= m.end()):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted((s, k, e, hashlib.blake2b(v.encode(), digest_size=16).hexdigest()) for s, k, e, v in found)


@F.pandas_udf(T.ArrayType(SPAN))
def _candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[dict(zip(SPAN.names, s)) for s in find_candidates(t)] for t in texts], dtype=object)


def scan_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "source", few_owners: int = 2
) -> DataFrame:
    """One row per document: its key and ``found``, an array of spans in order of start and kind.

    Each span says whether it looks ``live``: at most ``few_owners`` owners, and as
    many repositories, hold its value anywhere in the corpus. Spans of the first three kinds
    are always reported, bare ones only if they look live.
    """
    rows = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
            _candidates(F.col(text)).alias("spans"),
        ),
        "secret-candidates",
    )
    spans = rows.select("row", "owner", "repository", F.explode("spans").alias("s")).select("row", "owner", "repository", "s.*")
    # Distinct (value, owner, repository) first: a value copied a million times shrinks before it is counted.
    held = spans.select("value", "owner", "repository").distinct()
    few = held.groupBy("value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    few = few.select("value", ((F.col("owners") <= few_owners) & (F.col("repositories") <= few_owners)).alias("live"))
    kept = spans.join(few, "value").filter((F.col("kind") < KINDS.index("bare")) | F.col("live"))
    found = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("found"))
    empty = F.array().cast(found.schema["found"].dataType)
    return rows.select("row", F.col("key").alias(key)).join(found, "row", "left").select(key, F.coalesce("found", empty).alias("found"))


def _listed(spans):
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, key: str = "doc_id", **columns: str) -> DataFrame:
    """Per document, counts of each kind, a digest of the pattern matches, all spans, and how many look live."""
    found = scan_secrets(docs, key, **columns)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    matched = F.filter("found", lambda s: s["kind"] < KINDS.index("bare"))
    return found.select(
        key,
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(matched), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"),
    )


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans):
        parts, at = [], 0
        for s in [] if found is None else found:
            if s["end"] > at:
                parts += [text[at : max(at, s["start"])], "[SECRET]" if s["start"] >= at else ""]
                at = s["end"]
        out.append(text if not parts else "".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


def redact_secrets(docs: DataFrame, text: str = "text", **columns: str) -> DataFrame:
    """The documents with every live-looking secret replaced by ``[SECRET]``; all rows and columns stay.

    Rows are told apart by a number of their own, so keys may be null or repeated. Widely copied examples stay.
    """
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id()), "rows-to-redact")
    found = scan_secrets(rows, "__row", text, **columns)
    live = found.select("__row", F.filter("found", lambda s: s["live"]).alias("__live")).filter(F.size("__live") > 0)
    masked = F.when(F.col("__live").isNull(), F.col(text)).otherwise(_masked(F.col(text), F.col("__live")))
    return rows.join(live, "__row", "left").withColumn(text, masked).select(*docs.columns)
