"""Adding columns of a keyed table to rows that may lack a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sizing import broadcast_if_small


def look_up(rows: DataFrame, table: DataFrame, key: str, spread: str, bound: DataFrame | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table``, which holds one row per ``key``.

    A small table is sent to every task (``bound`` as in
    ``broadcast_if_small``).  A large one is shuffled by key; rows without a
    key, which match nothing, are then dealt out by ``spread``, a column of
    theirs, instead of meeting in one task.
    """
    names = [c for c in table.columns if c != key]
    dealt = rows.withColumn("_spread", F.when(F.col(key).isNull(), F.xxhash64(spread)).otherwise(F.lit(0).cast("bigint")))
    keyed = broadcast_if_small(table.withColumn("_spread", F.lit(0).cast("bigint")), bound)
    return dealt.join(keyed, [key, "_spread"], "left").select(*rows.columns, *names)
