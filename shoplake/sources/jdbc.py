"""Reading and writing database tables over JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    columns: Sequence[str] | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a whole table, or chosen columns, from a database.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries that run in parallel instead of one
    connection streaming the whole table; the chosen columns are pushed
    into the generated SELECT.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions or 1,
                             properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*columns) if columns else df


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 1000) -> None:
    """Append rows to a database table, ``batch_size`` rows per round trip."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)
