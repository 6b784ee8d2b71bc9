"""Running aggregates over a whole table, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values of the order column are cut into blocks of 2**21; three levels of them span every bigint.
BLOCK_BITS = 21


def fold_before(df: DataFrame, order: str, value: str, fold: Callable[[Column], Column], out: str,
                partition_by: Sequence[str] = (), levels: int = 2) -> DataFrame:
    """Add ``out``: ``value`` folded over all rows with a smaller ``order``, NULL for the first row.

    ``fold`` is ``F.min`` or ``F.max``.  ``order`` is a bigint, never NULL and
    unique in its group of ``partition_by``; the group's columns are never
    NULL.  Rows are folded within blocks of neighbouring values, then the
    blocks in the same way.  So no window holds more than 2**21 rows, dense or
    sparse.  ``df`` is read several times.
    """
    group = list(partition_by)
    earlier = lambda keys: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if not levels:
        return df.withColumn(out, fold(F.col(value)).over(earlier(group)))
    block = f"_block{levels}"
    blocked = df.withColumn(block, F.shiftright(order, BLOCK_BITS))
    totals = blocked.groupBy(*group, block).agg(fold(F.col(value)).alias("_fold"))
    before = fold_before(totals, block, "_fold", fold, f"_before{levels}", group, levels - 1).drop("_fold")
    inside = blocked.withColumn("_inside", fold(F.col(value)).over(earlier([*group, block])))
    pick = F.least if fold is F.min else F.greatest
    return inside.join(before, [*group, block]).withColumn(out, pick("_inside", f"_before{levels}")).select(*df.columns, out)
