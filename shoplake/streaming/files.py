"""Curating raw files as they arrive.

Each batch appends its raw rows to a history.  At the end of a run the best raw
row of each key in the new batches is compared with the one stored for it, and
the filters come after, so the result equals curating all rows at once, however
they were split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CURATION_SPECS, raw_columns
from shoplake.operators.curate import upsert
from shoplake.operators.keys import latest_by_key
from shoplake.session import stage
from shoplake.streaming.history import last_state, published, store_state, take_new_files


def best_rows(rows: DataFrame, table: str) -> DataFrame:
    """The row of each key that curation would choose, among raw rows that carry their own ``etl_timestamp``."""
    spec = CURATION_SPECS[table]
    keys = list(spec.key)
    tiebreak = [c for c in raw_columns(table) if c not in keys and c != spec.ordering]
    return latest_by_key(rows.dropna(subset=keys), keys, spec.ordering, tiebreak=tiebreak)


def run_file_curation_stream(spark: SparkSession, table: str, arriving: str, state_dir: str,
                             max_files_per_batch: int | None = None, register_as: str | None = None) -> DataFrame:
    """Take every raw file of ``table`` not yet seen, upsert its rows, then store and return the curated table."""
    history = take_new_files(spark, table, arriving, state_dir, max_files_per_batch)
    done, folder = last_state(spark, state_dir)
    fresh = history.where(F.col("batch") > done)
    newest = fresh.agg(F.max("batch")).first()[0]
    if folder is None or newest is not None:
        spec = CURATION_SPECS[table]
        keys, best = list(spec.key), stage(best_rows(fresh.drop("batch"), table), "new-rows")
        if folder is not None:
            stored = spark.read.parquet(f"{folder}/best")
            rivals = stored.join(best.select(*keys), keys, "left_semi")
            best = upsert(stored, stage(best_rows(best.unionByName(rivals), table), "new-rows"), keys)
        folder = store_state(spark, state_dir, done if newest is None else newest, {
            "best": best, "curated": best.filter(spec.keep()).withColumns(spec.partitions())}, keys)
    return published(spark, f"{folder}/curated", register_as)
