"""Column expressions that parse mail ``Date`` headers.

Accepted forms, after trimming and collapsing runs of white space:

* ``[weekday,] day month year hh:mm[:ss] [zone] [(comment)]`` (RFC 5322 style)
* ``weekday month day hh:mm[:ss] year`` (asctime, no zone)

Months are English three-letter names in any case. One- and two-digit years
00-68 mean 2000-2068 and 69-99 mean 1969-1999. A numeric zone is kept as
written; the named zones below map to fixed offsets; ``-0000``, unknown names
and a missing zone give a null offset. Headers with impossible dates or
times, a zone of 24 hours or more, or a year outside 1677-2262 do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Named zones understood by the RFC 5322 parser and their offsets.
NAMED_ZONES = {
    "UT": "+0000",
    "UTC": "+0000",
    "GMT": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

_RFC = (
    r"^(?:[A-Za-z]+,\s?)?(\d{1,2}) ([A-Za-z]{3}) (\d{1,4}) (\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"(?: ([+-]\d{4}|[A-Za-z]+))?(?: \(.*\))?$"
)
_ASCTIME = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{1,2}):(\d{2})(?::(\d{2}))? (\d{1,4})$"


def normalize_header(col: Column) -> Column:
    """Trim and collapse white-space runs to single spaces."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def _month_number(name: Column) -> Column:
    low = F.lower(name)
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(low == m, F.lit(i)) if expr is None else expr.when(low == m, F.lit(i))
    return expr


def _year(text: Column) -> Column:
    value = text.try_cast("int")
    short = F.length(text) <= 2
    return (
        F.when(short & (value <= 68), value + 2000)
        .when(short, value + 1900)
        .otherwise(value)
    )


def _named_zone(name: Column) -> Column:
    up = F.upper(name)
    expr = None
    for k, v in NAMED_ZONES.items():
        expr = F.when(up == k, F.lit(v)) if expr is None else expr.when(up == k, F.lit(v))
    return expr


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn``, like a ``let`` binding.

    Optimizer rules may copy a projected expression into every place that uses
    it; binding through a one-element ``transform`` keeps a large expression
    (here, the header's regular expressions) from being copied.
    """
    return F.transform(F.array(value), fn)[0]


def _parse_parts(p: Column) -> Column:
    day, mon, year_txt, hh, mi, ss, zone = (p[i] for i in range(1, 8))
    year = _year(year_txt)
    sec = F.when(ss == "", F.lit(0)).otherwise(ss.try_cast("int"))
    ts = F.try_make_timestamp_ntz(
        year, _month_number(mon), day.try_cast("int"), hh.try_cast("int"), mi.try_cast("int"), sec
    )
    numeric_zone = zone.rlike(r"^[+-]\d{4}$")
    zone_minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 4, 2).try_cast("int")
    zone_ok = ~numeric_zone | (zone_minutes < 24 * 60)
    offset = (
        F.when(numeric_zone & (zone == "-0000"), F.lit(None).cast("string"))
        .when(numeric_zone, zone)
        .when(zone == "", F.lit(None).cast("string"))
        .otherwise(_named_zone(zone))
    )
    ok = F.coalesce(
        p[0].isin("R", "A") & ts.isNotNull() & (sec < 60) & zone_ok & year.between(1677, 2262), F.lit(False)
    )
    return F.struct(
        F.when(ok, ts).alias("local_date"),
        F.when(ok, offset).alias("timezone_offset"),
        ok.alias("ok"),
    )


def parse_date_header(col: Column) -> Column:
    """Struct ``(local_date TIMESTAMP_NTZ, timezone_offset STRING, ok BOOLEAN)``.

    ``ok`` is false when the header does not parse; then both fields are null.
    Both accepted forms are rewritten to one pipe-separated layout
    ``tag|day|month|year|hh|mm|ss|zone`` and split once.
    """
    h = normalize_header(col)
    layout = F.regexp_replace(
        F.regexp_replace(h, _RFC, "R|$1|$2|$3|$4|$5|$6|$7"), _ASCTIME, "A|$2|$1|$6|$3|$4|$5|"
    )
    parts = F.when(layout.rlike(r"^[RA]\|"), F.split(layout, r"\|"))
    return bind(parts, _parse_parts)


def with_parsed_date(df: DataFrame, src: str = "date", out: str = "_parsed") -> DataFrame:
    """Add the :func:`parse_date_header` struct of column ``src`` as ``out``."""
    return df.withColumn(out, parse_date_header(F.col(src)))


def offset_hours(offset: Column) -> Column:
    """``sign * (HH + MM/60)`` of a ``±HHMM`` string; null when null or malformed."""
    valid = offset.rlike(r"^[+-]\d{4}$")
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    hours = F.substring(offset, 2, 2).try_cast("double") + F.substring(offset, 4, 2).try_cast("double") / 60.0
    return F.when(valid, sign * hours)


def to_utc(local: Column, offset: Column, lo: float = -12.0, hi: float = 14.0) -> Column:
    """Local wall time minus the offset; no shift when the offset is null or outside [lo, hi] hours."""
    hours = offset_hours(offset)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int"))
    shift = F.when(hours.isNotNull() & hours.between(lo, hi), minutes).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -shift, local)
