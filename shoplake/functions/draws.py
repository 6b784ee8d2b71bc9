"""Seeded pseudo-random draws that depend only on a row's key.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on
another cluster size would draw differently.  These draws hash the seed, a
tag naming the draw and the row's key with xxHash64, so the same row always
draws the same value wherever it is processed.  Give every independent draw
its own tag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A double uniform in [0, 1), fixed by (seed, tag, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[_col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(lo: int | Column, hi: int | Column, seed: int, tag: str,
                *keys: Column | str) -> Column:
    """An integer uniform in [lo, hi] (inclusive), fixed by (seed, tag, keys)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    width = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, tag, *keys) * width)).cast("long")


def weighted_choice(choices: Sequence[tuple[str, float]], seed: int, tag: str,
                    *keys: Column | str) -> Column:
    """One of ``choices`` (value, weight) drawn by weight for each row."""
    total = float(sum(w for _, w in choices))
    u = uniform(seed, tag, *keys) * F.lit(total)
    expr = None
    bound = 0.0
    for i, (value, weight) in enumerate(choices):
        bound += weight
        if i == len(choices) - 1:
            expr = F.lit(value) if expr is None else expr.otherwise(F.lit(value))
        else:
            cond = u < F.lit(bound)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
