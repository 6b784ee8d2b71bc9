"""Taking arriving files into a history table, each once, and storing what follows from them.

Every attempt at a batch writes a folder of its own and is then listed as
finished.  Readers take the last finished attempt of each batch, so a batch that
runs twice leaves its rows once and nothing has to be deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from shoplake.model import raw_schema
from shoplake.session import new_run_dir, run_concurrently
from shoplake.sources.tables import register_table, write_table

ATTEMPTS = "batch bigint, attempt bigint"
STATES = "batch bigint, stored_at bigint, folder string"


def _log(spark: SparkSession, path: str, schema: str, *row: object) -> None:
    spark.createDataFrame([row] if row else [], schema).coalesce(1).write.mode("append").parquet(path)


def take_new_files(spark: SparkSession, table: str, arriving: str, state_dir: str,
                   max_files_per_batch: int | None = None) -> DataFrame:
    """Append the rows of all files not yet seen to the history and return the history.

    ``arriving`` is a folder of Parquet files or a single file.  Progress is
    kept in ``state_dir/checkpoint``, so a run resumes after the last batch.
    Rows carry ``etl_timestamp``, the time at which they were taken, and the
    number of their ``batch``.
    """
    history, attempts = f"{state_dir}/history", f"{state_dir}/attempts"
    stamped = lambda rows: rows.withColumn("etl_timestamp", F.localtimestamp())
    empty = stamped(spark.createDataFrame([], raw_schema(table)))
    # The folders then exist, and any error on reading them is a real one.
    empty.write.mode("ignore").parquet(f"{history}/batch=-1/attempt=0")
    _log(spark, attempts, ATTEMPTS)

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        stamped(batch).write.parquet(f"{history}/batch={batch_id}/attempt={attempt}")
        _log(spark, attempts, ATTEMPTS, batch_id, attempt)

    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Spark takes a plain path for a folder; a pattern may also name one file.
    place = arriving.rstrip("/")
    query = (reader.parquet(f"{place[:-1]}[{place[-1]}]").writeStream.foreachBatch(take_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_history(spark, table, state_dir)


def read_history(spark: SparkSession, table: str, state_dir: str) -> DataFrame:
    """All rows taken so far, each batch as its last finished attempt left it."""
    schema = raw_schema(table).add("etl_timestamp", TimestampNTZType()).add("batch", LongType()).add("attempt", LongType())
    finished = spark.read.schema(ATTEMPTS).parquet(f"{state_dir}/attempts").groupBy("batch").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.schema(schema).parquet(f"{state_dir}/history")
    return rows.join(finished, ["batch", "attempt"], "left_semi").drop("attempt").select(*schema.fieldNames()[:-2], "batch")


def last_state(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """The last batch that is part of the stored tables, and their folder; -1 and None before the first run."""
    _log(spark, f"{state_dir}/states", STATES)
    found = spark.read.schema(STATES).parquet(f"{state_dir}/states").orderBy(F.desc("stored_at")).first()
    return (found["batch"], found["folder"]) if found else (-1, None)


def store_state(spark: SparkSession, state_dir: str, batch: int, tables: dict[str, DataFrame], key: list[str]) -> str:
    """Store tables in a new folder as the state after ``batch`` and return the folder.

    It counts only once all tables are written, so a run that stops half-way leaves the state before it.
    """
    folder = new_run_dir(spark, "stream-state")
    run_concurrently({n: (lambda n=n: write_table(tables[n], f"{folder}/{n}", sort_by=key)) for n in tables})
    _log(spark, f"{state_dir}/states", STATES, batch, time.time_ns(), folder)
    return folder


def published(spark: SparkSession, path: str, register_as: str | None) -> DataFrame:
    """The stored table at ``path``, under its name if it has one."""
    return register_table(spark, register_as, path) if register_as else spark.read.parquet(path)
