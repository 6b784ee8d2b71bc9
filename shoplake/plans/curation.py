"""Whole curation jobs: raw snapshot folder to curated, registered table.

Each job reads the raw folder with its explicit schema, chooses one row per
key, filters, stamps the load time, upserts into the stored curated table
when there is one, writes the result partitioned to a new folder and
registers it by name.  Rows read, kept and written are observed during that
single write, not counted by extra scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CURATION_SPECS, SOURCE_TABLES
from shoplake.operators.curate import curate, upsert
from shoplake.plans.lake import DEFAULT_RUN_TS, read_curated
from shoplake.session import new_run_dir, run_concurrently
from shoplake.sources.snapshots import raw_path, read_parquet
from shoplake.sources.tables import register_table, write_table

# DuckDB definition of the seven curated tables (first load) over the raw
# tables, used by the tests as an independent statement of curation.
CURATED_TABLES_SQL = Path(__file__).with_name("curated.sql").read_text()


def curated_table_sql(table: str) -> str:
    """DuckDB query returning the curated ``table`` in its column order."""
    return CURATED_TABLES_SQL + f"SELECT * FROM c_{table}"


@dataclass(frozen=True)
class CurationRun:
    table: str
    path: str
    rows_read: int
    rows_kept: int
    rows_written: int


def run_curation(spark: SparkSession, table: str, source_path: str, out_path: str,
                 run_ts: dt.datetime | str | None = None, stored_path: str | None = None,
                 register_as: str | None = None) -> CurationRun:
    """Curate the raw folder ``source_path`` of ``table`` into ``out_path``.

    ``stored_path`` is the current curated table, if any: batch rows replace
    its rows of the same key and the rest stay.  ``out_path`` must be a new
    folder, never the one being read.
    """
    if stored_path is not None and stored_path.rstrip("/") == out_path.rstrip("/"):
        raise ValueError("a curated table is never written over the folder it is read from")
    spec = CURATION_SPECS[table]
    read_obs, kept_obs, written_obs = Observation(), Observation(), Observation()
    raw = read_parquet(spark, source_path, table).observe(
        read_obs, F.count(F.lit(1)).alias("rows"))
    batch = curate(raw, spec, run_ts, kept=kept_obs)
    result = batch
    if stored_path is not None:
        result = upsert(read_curated(spark, table, stored_path), batch, spec.key)
    result = result.observe(written_obs, F.count(F.lit(1)).alias("rows"))
    write_table(result, out_path, spec.partition_by, sort_by=spec.key, spread=stored_path is None)
    if register_as:
        register_table(spark, register_as, out_path, spec.partition_by)
    return CurationRun(table, out_path, read_obs.get["rows"], kept_obs.get["rows"],
                       written_obs.get["rows"])


def _curate_job(spark: SparkSession, source_dir: str, table: str,
                run_ts: dt.datetime | str | None, stored_path: str | None) -> DataFrame:
    """Curate the raw table, on top of the curated table at ``stored_path`` if there is one."""
    out = new_run_dir(spark, f"curated-{table}")
    run = run_curation(spark, table, raw_path(source_dir, table), out, run_ts, stored_path,
                       register_as=table)
    return read_curated(spark, table, run.path)


def curate_sales_order(spark: SparkSession, source_dir: str,
                       run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                       stored_path: str | None = None) -> DataFrame:
    """Curated order headers: latest version per order_id, total > 0, dated,
    partitioned by order year and month."""
    return _curate_job(spark, source_dir, "sales_order", run_ts, stored_path)


def curate_customers(spark: SparkSession, source_dir: str,
                     run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                     stored_path: str | None = None) -> DataFrame:
    """Curated customers: latest per customer_id, named and with an email,
    partitioned by state (UNKNOWN when NULL)."""
    return _curate_job(spark, source_dir, "customers", run_ts, stored_path)


def curate_auto_parts(spark: SparkSession, source_dir: str,
                      run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                      stored_path: str | None = None) -> DataFrame:
    """Curated part catalog: latest restock per sku with a positive price,
    partitioned by vendor as stored."""
    return _curate_job(spark, source_dir, "auto_parts", run_ts, stored_path)


def curate_service(spark: SparkSession, source_dir: str,
                   run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                   stored_path: str | None = None) -> DataFrame:
    """Curated service catalog: labor cost typed from currency text, one row
    per serviceid with a non-negative cost, partitioned by category."""
    return _curate_job(spark, source_dir, "service", run_ts, stored_path)


def curate_service_parts(spark: SparkSession, source_dir: str,
                         run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                         stored_path: str | None = None) -> DataFrame:
    """Curated bill of materials: one row per service_part_id with a service,
    a sku and a positive quantity."""
    return _curate_job(spark, source_dir, "service_parts", run_ts, stored_path)


def curate_order_parts(spark: SparkSession, source_dir: str,
                       run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                       stored_path: str | None = None) -> DataFrame:
    """Curated parts lines: one row per line_item_id with an order, a
    positive quantity and a positive total."""
    return _curate_job(spark, source_dir, "sales_order_parts", run_ts, stored_path)


def curate_order_services(spark: SparkSession, source_dir: str,
                          run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
                          stored_path: str | None = None) -> DataFrame:
    """Curated service lines: one row per line_item_id with an order, a
    service, a positive quantity and a positive total."""
    return _curate_job(spark, source_dir, "sales_order_services", run_ts, stored_path)


def curate_all(spark: SparkSession, source_dir: str, out_root: str,
               run_ts: dt.datetime | str | None = DEFAULT_RUN_TS,
               register: bool = True) -> list[CurationRun]:
    """Run the seven curation jobs as first loads into ``out_root/<table>``.

    The jobs are independent and are submitted together; the tables are
    registered once all are written.
    """
    runs = run_concurrently({t: (lambda t=t: run_curation(spark, t, raw_path(source_dir, t),
                                                          f"{out_root}/{t}", run_ts))
                             for t in SOURCE_TABLES})
    if register:
        for t in SOURCE_TABLES:
            register_table(spark, t, runs[t].path, CURATION_SPECS[t].partition_by)
    return [runs[t] for t in SOURCE_TABLES]


def load_counts(spark: SparkSession, source_dir: str,
                run_ts: dt.datetime | str | None = DEFAULT_RUN_TS) -> DataFrame:
    """Rows read, kept and written by each of the seven curation jobs.

    The counts are observed while each job writes its table.
    """
    runs = curate_all(spark, source_dir, new_run_dir(spark, "curated"), run_ts,
                      register=False)
    return spark.createDataFrame(
        [(r.table, r.rows_read, r.rows_kept, r.rows_written) for r in runs],
        "table_name string, rows_read bigint, rows_kept bigint, rows_written bigint")
