"""Raw Parquet snapshots and feeds.

A source folder holds one Parquet file or folder per raw table, named
``<table>.parquet``.  Tables are always read with their explicit schema so a
projection or filter downstream is pushed into the scan.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from shoplake.model import raw_schema


def raw_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Scan one raw table of the sales model with its declared schema."""
    return read_parquet(spark, raw_path(source_dir, table), table)


def read_parquet(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Scan Parquet at ``path``, with the raw schema of ``table`` when given."""
    if table is None:
        return spark.read.parquet(path)
    check_columns(spark.sparkContext.applicationId, path, table)
    return spark.read.schema(raw_schema(table)).parquet(path)


@lru_cache(10_000)
def check_columns(application: str, path: str, table: str) -> None:
    """Refuse a folder that lacks columns of ``table``, which Spark would read as NULL without a word.

    Looking up the columns costs a job, so each folder is checked once in an application.
    """
    stored = SparkSession.active().read.parquet(path).columns
    absent = [c for c in raw_schema(table).fieldNames() if c not in stored]
    if absent:
        raise ValueError(f"{path} lacks columns of {table}: {', '.join(absent)}")
