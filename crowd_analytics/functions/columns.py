"""Small column expressions used across operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalised(c: Column | str) -> Column:
    """Trimmed, lower-case text for case- and padding-insensitive comparison."""
    return F.lower(strip_ws(c))


def ntz(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so the session time zone cannot move it."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def cutoff_instant(as_of: str | _dt.datetime | None, days: int) -> Column:
    """``as_of - days`` as a TIMESTAMP_NTZ column; ``as_of`` defaults to now."""
    base = F.localtimestamp() if as_of is None else ntz(as_of)
    return base - F.make_dt_interval(F.lit(days))


def parse_whole(c: Column) -> Column:
    """Text to BIGINT when it is a whole number (optional sign), else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))
