"""Contiguous shards of nearly equal size in bytes.

Rows keep the order in which they are stored.  Each partition's bytes are
summed, running totals over the partitions give every row its place in the
whole, and the whole is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.session import stage

N_SHARDS = 24
ROW_OVERHEAD = 8


def shard_by_bytes(rows: DataFrame, size: Column, n_shards: int = N_SHARDS, **keep: Column) -> DataFrame:
    """Assign rows to shards 0 to ``n_shards`` - 1 with sizes near equal.

    Returns the ``keep`` columns with ``size``, ``shard`` and ``slot``, the
    gapless position in the shard.  A row belongs to the shard in which its
    middle byte falls, so a shard misses its target by half a row at each end
    at most; only a row larger than a whole target can leave a shard empty.
    NULL sizes count as 0.  Only these narrow columns are stored and shuffled.
    """
    # Stored once, so that a repeated task can't number its rows anew.
    placed = stage(rows.select(*[c.alias(n) for n, c in keep.items()],
                               F.coalesce(size.cast("bigint"), F.lit(0).cast("bigint")).alias("size"),
                               F.monotonically_increasing_id().alias("_at")), "shard-rows")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    totals = placed.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    # One row per partition, however many rows the table has.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"))
    whole = totals.agg(F.sum("_bytes")).scalar()
    inside = Window.partitionBy("_part").orderBy("_at")
    running = placed.select("*", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
                            F.row_number().over(inside).alias("_nth"))
    middle = F.col("_bytes_before") + F.col("_end") - F.col("size") / 2
    shard = F.greatest(F.lit(0), F.least(F.lit(n_shards - 1), F.floor(F.try_divide(middle * n_shards, whole))))
    sharded = running.join(offsets, "_part").select(
        *keep, "size", F.coalesce(shard, F.lit(0)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_nth") - 1).alias("_row"))
    # At most one row per shard.
    first = sharded.groupBy("shard").agg(F.min("_row").alias("_first"))
    return sharded.join(F.broadcast(first), "shard").select(
        *keep, "size", "shard", (F.col("_row") - F.col("_first")).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, by the bytes of its text and a fixed overhead per row."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sharded = shard_by_bytes(docs, F.octet_length(text) + ROW_OVERHEAD, doc_id=F.col("doc_id"),
                             text_crc32=F.crc32(text))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
