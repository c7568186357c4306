"""Repeatable pseudo-random draws as column expressions.

A draw is a 64-bit hash of (seed, column name, row id[, extra]), so it is the
same whatever the partitioning or the number of tasks, unlike ``rand(seed)``,
whose sequence depends on how rows are split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def bits(seed: int, name: str, row: Column, *extra: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(name), row, *extra)


def uniform_int(seed: int, name: str, row: Column, lo: int, hi: int, *extra: Column) -> Column:
    """Whole number drawn uniformly from ``lo..hi`` inclusive (BIGINT)."""
    return F.lit(lo).cast("bigint") + F.pmod(bits(seed, name, row, *extra), F.lit(hi - lo + 1).cast("bigint"))


def uniform01(seed: int, name: str, row: Column, *extra: Column) -> Column:
    """Double drawn uniformly from [0, 1)."""
    return F.pmod(bits(seed, name, row, *extra), F.lit(2 ** 53).cast("bigint")).cast("double") / F.lit(_TWO_53)


def pick(seed: int, name: str, row: Column, choices: list[str], *extra: Column) -> Column:
    """One of ``choices``, uniformly."""
    idx = uniform_int(seed, name, row, 1, len(choices), *extra).cast("int")
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx)
