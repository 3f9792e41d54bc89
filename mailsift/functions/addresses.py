"""Column expressions for mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (``trim`` only strips spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_sender(col: Column) -> Column:
    """Trimmed, lower-cased address; ``Name <addr>`` becomes ``addr`` (last brackets win)."""
    s = F.lower(strip_ws(col))
    inner = F.regexp_extract(s, r".*<([^<>]*)>", 1)
    return F.when(s.rlike(r"<[^<>]*>"), strip_ws(inner)).otherwise(s)


def normalize_receiver(col: Column) -> Column:
    """Trimmed, lower-cased receiver field, kept whole even when it lists several addresses."""
    return F.lower(strip_ws(col))


def sender_domain(sender: Column) -> Column:
    """Lower-cased text after the last '@' without a trailing '>'; the whole value if no '@'."""
    dom = F.substring_index(sender, "@", -1)
    return F.lower(F.regexp_replace(dom, r">$", ""))
