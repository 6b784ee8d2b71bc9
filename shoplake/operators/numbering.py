"""Gapless numbering without funnelling the table through one task.

``row_number()`` over a window without ``partitionBy`` sorts the whole table
in a single task.  Here the ordering column is cut into value ranges
("buckets"); each bucket is counted, a running sum over the small table of
counts gives each bucket its offset, and rows are numbered inside their
bucket.  Buckets come from the values themselves, never from partition ids,
so the numbering is the same however the input is split and on every
re-execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import stage

# Rows that a value range should hold, so that tasks stay small however large the input.
ROWS_PER_BUCKET = 100_000
# Inputs proven to hold at most this many rows are numbered by a plain
# row_number() window: one small sort costs less than the two-level plan.
SMALL_INPUT_ROWS = 200_000


def number_rows(df: DataFrame, order_by: str, partition_by: Sequence[str] = (),
                tiebreak: Sequence[str] = (), out: str = "row_no",
                offset: Column | None = None, buckets: int | None = None,
                materialize: bool = False, size: int | None = None,
                few_groups: bool = False) -> DataFrame:
    """Add ``out`` = 1, 2, ... per group of ``partition_by``, in ``order_by`` order.

    ``order_by`` must be numeric; ``tiebreak`` columns complete the order
    when it has ties.  Rows sharing one ``order_by`` value are numbered in one
    task, so it should be close to unique (a line number, a key, a draw).
    ``offset`` (a column of ``df`` or an expression) is added to every number,
    e.g. the highest id already in use.  Rows whose group is NULL are a group
    like any other.  Each group is cut into as many ranges as its rows need,
    or into ``buckets``.

    The input is read three times (value range, bucket counts, numbering).
    Pass ``materialize`` when it is an expensive plan or itself the output of
    a numbering: it is then staged under ``spark.checkpoint.dir`` first,
    so the lineage runs once, every pass sees the same rows, and numberings
    that feed each other do not multiply the plan.  ``size``, when the
    caller has counted the input, lets a small input take a single sort.
    With ``few_groups`` (years, say) or without groups the numbers of each
    range are broadcast, so that whole rows are shuffled only once.
    """
    part = list(partition_by)
    o = F.col(order_by)
    if materialize:
        df = stage(df, "numbering-input")
        # Counting the staged Parquet reads only its footers.
        size = df.count()
    if size is not None and size <= SMALL_INPUT_ROWS:
        w = Window.partitionBy(*part).orderBy(
            o.asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])
        numbered = df.withColumn(out, F.row_number().over(w).cast("bigint"))
        return numbered.withColumn(out, F.col(out) + offset) if offset is not None else numbered
    ranges = (F.lit(buckets) if buckets else
              F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / ROWS_PER_BUCKET)))
    # There is one row per range, so these are few unless the groups are many.
    shipped = F.broadcast if few_groups or not part else lambda few: few
    bounds = df.groupBy(*part).agg(F.min(order_by).alias("__lo"), F.max(order_by).alias("__hi"),
                                   ranges.alias("__ranges"))
    # In double arithmetic: the range may span the whole long domain (hashes),
    # and a monotone map of the value is all the bucketing needs.
    lo, hi = F.col("__lo").cast("double"), F.col("__hi").cast("double")
    share = F.when(hi > lo, (o.cast("double") - lo) / (hi - lo)).when(o.isNotNull(), F.lit(0.0))
    bucket = F.least(F.floor(share * F.col("__ranges")), F.col("__ranges") - 1)
    # A row whose ordering value is NULL numbers after the rest of its group.
    bucket = F.coalesce(bucket, F.col("__ranges")).alias("__bucket")
    if part:
        tagged = _join_null_safe(df, shipped(bounds), part)
    else:
        whole = bounds.select(F.struct("__lo", "__hi", "__ranges")).scalar()
        tagged = df.withColumns({c: whole.getField(c) for c in ("__lo", "__hi", "__ranges")})
    tagged = tagged.withColumn("__bucket", bucket).drop("__lo", "__hi", "__ranges")
    counts = tagged.groupBy(*part, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_running = Window.partitionBy(*part).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*part, "__bucket",
                            (F.sum("__n").over(w_running) - F.col("__n")).alias("__before"))
    w_inside = Window.partitionBy(*part, "__bucket").orderBy(
        o.asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])
    numbered = (_join_null_safe(tagged, shipped(offsets), [*part, "__bucket"])
                .withColumn(out, F.col("__before") + F.row_number().over(w_inside)))
    if offset is not None:
        numbered = numbered.withColumn(out, F.col(out) + offset)
    return numbered.drop("__bucket", "__before")


def _join_null_safe(rows: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add the other columns of ``few`` to ``rows``; NULL keys match NULL keys."""
    named = few.withColumnsRenamed({c: f"__on_{c}" for c in on})
    same = [F.col(c).eqNullSafe(F.col(f"__on_{c}")) for c in on]
    return rows.join(named, same).drop(*[f"__on_{c}" for c in on])
