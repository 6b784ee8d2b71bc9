"""Choosing one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_by_key(df: DataFrame, keys: Sequence[str], ordering: str | None = None,
                  tiebreak: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``ordering`` value.

    NULL orders lowest.  Ties go to the row greatest in ``tiebreak`` columns
    compared left to right (default: every remaining column in table order),
    NULL lowest; identical rows collapse to one.

    Spark plans ``row_number() == 1`` as a WindowGroupLimit on both sides of
    a single shuffle on the key: each map task keeps only its best row per
    key before the exchange, so a key that holds a third of the table ships
    one row per task, not a third of the table.
    """
    keys = list(keys)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c != ordering]
    order_cols = ([ordering] if ordering else []) + list(tiebreak)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_cols])
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (no ordering guarantee)."""
    return df.dropDuplicates(list(keys))
