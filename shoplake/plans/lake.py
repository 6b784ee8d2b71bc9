"""Access to the raw and curated tables of one source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CURATION_SPECS, raw_schema
from shoplake.operators.curate import curate
from shoplake.sources.snapshots import read_raw

# Load time stamped on curated rows by the repeatable report entry points;
# jobs scheduled for real pass their own run time.
DEFAULT_RUN_TS = "2025-01-01 00:00:00"


def curated_schema(spark: SparkSession, table: str):
    """Schema of the curated ``table``: raw columns, load time, partitions."""
    empty = spark.createDataFrame([], raw_schema(table))
    return curate(empty, CURATION_SPECS[table], DEFAULT_RUN_TS).schema


def read_curated(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a curated table folder back with its columns in table order.

    Folder names can't hold empty text and store it as NULL.  Text partition
    columns are never NULL themselves, so NULL there means empty text.
    """
    schema = curated_schema(spark, table)
    texts = [c for c in CURATION_SPECS[table].partition_by if schema[c].dataType.simpleString() == "string"]
    stored = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return stored.withColumns({c: F.coalesce(c, F.lit("")) for c in texts}) if texts else stored


class SalesLake:
    """Raw tables of a source folder and their curated tables.

    Without ``curated_dir`` a curated table is the first load computed from
    the raw table; choosing the row per key compares every column, so that
    plan reads them all.  With ``curated_dir`` (a folder holding the tables
    written by the curation jobs, one sub-folder per table) reports read the
    stored tables, and Catalyst prunes columns and year/month partitions
    down to the scan.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 run_ts: dt.datetime | str | None = DEFAULT_RUN_TS, curated_dir: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.run_ts = run_ts
        self.curated_dir = curated_dir

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, table)

    def curated(self, table: str) -> DataFrame:
        spec = CURATION_SPECS[table]
        if self.curated_dir is None:
            return curate(self.raw(table), spec, self.run_ts)
        return read_curated(self.spark, table, f"{self.curated_dir.rstrip('/')}/{table}")
