"""Curated tables: partitioned Parquet folders registered in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "errorifexists", spread: bool = False) -> None:
    """Write a curated table as Parquet, optionally in ``col=value`` folders.

    Rows are rebalanced on the partition columns first, so each folder gets
    a few well-sized files instead of one file per task and folder, and
    sorted within files by partition columns and key so Parquet statistics
    can skip row groups.  Rows that a shuffle by key has ``spread`` evenly
    aren't shuffled again unless there are partition columns.  A table is never written over the folder it is
    read from: callers pass a fresh ``path``.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    elif not spread:
        df = df.hint("rebalance")
    order = list(partition_by) + list(sort_by)
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def drop_entry(spark: SparkSession, name: str) -> None:
    """Free a table name for another table; its files stay.

    A managed table is refused, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")


def register_table(spark: SparkSession, name: str, path: str,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Register the Parquet table at ``path`` under ``name`` for SQL.

    The catalog entry points at the folder (an external table); partition
    folders are discovered.  An existing external entry of that name is replaced.
    """
    drop_entry(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
