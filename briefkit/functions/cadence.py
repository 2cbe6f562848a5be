"""Report cadence: how a stored frequency is read and when a report is due."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from briefkit.functions.columns import lit_date, strip_ws

# First Monday of the fortnightly cycle.
FORTNIGHT_ANCHOR = date(2024, 5, 6)


def effective_frequency(stored: Column) -> Column:
    """Stored frequency stripped and upper-cased; NULL (never set) means DAILY.
    Empty and unknown values pass through and are never due."""
    return F.coalesce(F.upper(strip_ws(stored)), F.lit("DAILY"))


def is_due(effective: Column, day: Column, anchor: date = FORTNIGHT_ANCHOR) -> Column:
    """DAILY always; WEEKLY on Mondays; FORTNIGHTLY on Mondays an even number
    of weeks from the anchor (weeks counted with floor division)."""
    monday = F.dayofweek(day) == F.lit(2)
    weeks = F.floor(F.datediff(day, lit_date(anchor)) / F.lit(7))
    even_week = F.pmod(weeks, F.lit(2)) == F.lit(0)
    return (F.when(effective == "DAILY", F.lit(True))
            .when(effective == "WEEKLY", monday)
            .when(effective == "FORTNIGHTLY", monday & even_week)
            .otherwise(F.lit(False)))


def calendar(start: date, end: date) -> Column:
    """Array of every date from start to end (empty when start > end)."""
    return F.when(lit_date(start) <= lit_date(end),
                  F.sequence(lit_date(start), lit_date(end))).otherwise(
        F.array().cast("array<date>"))


def due_dates(effective: Column, start: date, end: date,
              anchor: date = FORTNIGHT_ANCHOR) -> Column:
    """Array of the dates in [start, end] on which ``effective`` is due."""
    return F.filter(calendar(start, end), lambda d: is_due(effective, d, anchor))
