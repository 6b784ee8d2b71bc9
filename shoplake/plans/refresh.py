"""Loading raw tables in batches, each into the stored curated tables of the batches before."""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CURATION_SPECS, SOURCE_TABLES
from shoplake.operators.curate import curate
from shoplake.plans.lake import DEFAULT_RUN_TS, SalesLake, curated_schema
from shoplake.session import run_concurrently
from shoplake.sources.stored import Merged, create_stored_table, merge_rows


@dataclass(frozen=True)
class BatchLoad:
    """``batch`` is the year that the rows belong to; NULL for rows without one."""

    table_name: str
    batch: int | None
    rows_read: int
    rows_kept: int
    inserted: int
    replaced: int
    table_rows: int


def load_batch(spark: SparkSession, table: str, raw: DataFrame, name: str | None = None,
               run_ts: dt.datetime | str | None = DEFAULT_RUN_TS) -> Merged:
    """Curate raw rows of ``table`` and upsert them into its stored table, registered as ``name``.

    Stored rows are only ever replaced: a key whose new row fails the filters keeps the row it has.
    """
    spec = CURATION_SPECS[table]
    return merge_rows(spark, name or table, curate(raw, spec, run_ts), spec.key, spec.partition_by)


def yearly_batches(raw: DataFrame, ordering: str | None) -> list[tuple[int | None, Column, int]]:
    """Year, condition and number of rows of each batch by the ordering column: rows without a time first, then oldest first."""
    if ordering is None:
        n = raw.count()
        return [(None, F.lit(True), n)] if n else []
    counts = raw.groupBy(F.year(ordering).alias("batch")).agg(F.count(F.lit(1)).alias("n")).collect()
    # As a range of times, so that files and row groups of other years are skipped.
    first_day = lambda year: F.lit(f"{year:04}-01-01").cast(raw.schema[ordering].dataType)
    within = lambda year: (F.col(ordering) >= first_day(year)) & (F.col(ordering) < first_day(year + 1))
    return [(r["batch"], F.col(ordering).isNull() if r["batch"] is None else within(r["batch"]), r["n"])
            for r in sorted(counts, key=lambda r: (r["batch"] is not None, r["batch"]))]


def refresh_table(spark: SparkSession, table: str, raw: DataFrame, run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                  name: str | None = None) -> list[BatchLoad]:
    """Store ``raw`` as a new curated table, one year after the other."""
    name, spec, loads = name or table, CURATION_SPECS[table], []
    create_stored_table(spark, name, curated_schema(spark, table), spec.partition_by)
    stored = 0
    for year, condition, n_read in yearly_batches(raw, spec.ordering):
        done = load_batch(spark, table, raw.where(condition), name, run_ts)
        stored += done.inserted
        loads.append(BatchLoad(table, year, n_read, done.inserted + done.replaced, done.inserted, done.replaced, stored))
    return loads


def refresh_lake(spark: SparkSession, source_dir: str, run_ts: dt.datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Load all seven tables in yearly batches; one row of counts per table and batch.

    The tables are registered under their own names and hold the keys of all
    batches.  Tables don't depend on each other and are loaded at the same time.
    """
    lake = SalesLake(spark, source_dir)
    loads = run_concurrently({t: (lambda t=t: refresh_table(spark, t, lake.raw(t), run_ts)) for t in SOURCE_TABLES})
    return spark.createDataFrame(
        [astuple(load) for t in SOURCE_TABLES for load in loads[t]],
        "table_name string, batch int, rows_read bigint, rows_kept bigint, inserted bigint, replaced bigint, table_rows bigint")
