"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls Python.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() understands it: Unicode White_Space plus
# the four information separators U+001C..U+001F.
_WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$"

# Line breaks as Python's str.splitlines() understands them.
LINE_BREAKS = r"\r\n|[\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029]"

MICROS_PER_DAY = 86_400_000_000


def lit_date(value: date) -> Column:
    return F.lit(value).cast("date")


def lit_instant(value: datetime) -> Column:
    """A timestamp literal for an instant; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, _STRIP, "")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def source_label(source: Column, medium: Column) -> Column:
    """``source / medium``; NULL when either part is NULL."""
    return F.concat(source, F.lit(" / "), medium)


def percent_change(now: Column, prev: Column) -> Column:
    """Percent change against a baseline, with a zero baseline counted as 1.

    Computed as ((now - prev) / d) * 100 and rounded to one decimal, half to
    even on the scaled value (x * 10), the way numpy rounds.  Adding 0.0 turns
    a negative zero into zero.
    """
    d = F.when(prev == 0, F.lit(1)).otherwise(prev).cast("double")
    x = ((now - prev).cast("double") / d) * F.lit(100.0)
    return F.rint(x * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


def url_key(url: Column) -> Column:
    """The URL up to, not including, the first '?'."""
    return F.substring_index(url, "?", 1)


def url_host(url: Column) -> Column:
    """Lower-cased text after '://' up to '/', '?', '#' or ':'; NULL without '://'."""
    return F.when(F.instr(url, "://") > 0,
                  F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1)))


def html_escape(c: Column) -> Column:
    """Escape & < > " ' like Python's html.escape; NULL becomes ''."""
    out = F.coalesce(c, F.lit(""))
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def is_not_relevant(reply: Column, exact: bool = False) -> Column:
    """Whether a model reply is a not-relevant verdict.

    Default: after stripping whitespace and any trailing run of full stops
    and whitespace, equal to 'not relevant' ignoring case.  ``exact``: only
    the stripped, lower-cased reply equal to 'not relevant' (no full stop).
    """
    cleaned = strip_ws(reply)
    if not exact:
        cleaned = F.regexp_replace(cleaned, rf"(?U)[.\s\x1c-\x1f]+$", "")
    return F.lower(cleaned) == F.lit("not relevant")


def normalise_title(title: Column) -> Column:
    """Title trimmed, inner whitespace runs made one blank, lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(title), rf"(?U){_WS_CLASS}+", " "))
