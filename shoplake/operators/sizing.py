"""Broadcasting only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Pass the raw or staged table that a small side is derived from: counting
    a Parquet scan reads only file footers.
    """
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None,
                       max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast when its size is proven to be small.

    ``bound`` is a table at least as large as ``df`` (for example the raw
    table a curated dimension comes from); it defaults to ``df`` itself.  When
    the check fails the hint is left off and Spark keeps its shuffle join,
    which adaptive execution may still turn into a broadcast at runtime.
    """
    probe = df if bound is None else bound
    return F.broadcast(df) if fits_in_rows(probe, max_rows) else df
