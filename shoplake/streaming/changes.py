"""Keeping the current order table up to date from arriving change files.

Each batch appends its changes, deletes included, to a history.  At the end of
a run the new batches are applied to the stored order table.  For every order
that ever changed the number of its last change is kept, so late, repeated and
replayed changes do no harm and a deleted order stays deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.changes import apply_changes, newer_changes
from shoplake.operators.curate import upsert
from shoplake.session import stage
from shoplake.streaming.history import last_state, published, store_state, take_new_files

KEY = ["order_id"]


def run_change_stream(spark: SparkSession, base: DataFrame, changes: str, state_dir: str,
                      max_files_per_batch: int | None = None, register_as: str | None = None) -> DataFrame:
    """Take every change file not yet seen, then store and return the current order table.

    ``base`` is the order table that the first changes apply to; later runs
    go on from the table that the run before stored.  ``changes`` is the folder
    in which change files arrive.
    """
    history = take_new_files(spark, "order_changes", changes, state_dir, max_files_per_batch)
    done, folder = last_state(spark, state_dir)
    fresh = history.where(F.col("batch") > done)
    newest = fresh.agg(F.max("batch")).first()[0]
    if folder is None or newest is not None:
        orders, applied = base, spark.createDataFrame([], "order_id bigint, change_seq bigint")
        if folder is not None:
            orders, applied = (spark.read.parquet(f"{folder}/{n}") for n in ("orders", "applied"))
        decided = stage(newer_changes(fresh, applied, KEY), "new-changes")
        folder = store_state(spark, state_dir, done if newest is None else newest, {
            "orders": apply_changes(orders, decided, KEY),
            "applied": upsert(applied, decided.select(*applied.columns), KEY)}, KEY)
    return published(spark, f"{folder}/orders", register_as)
