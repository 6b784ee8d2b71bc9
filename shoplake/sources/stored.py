"""Stored tables that batches update partition by partition.

A table is a catalog entry whose partitions may lie in different folders.  An
update writes the partitions it touches to a new folder and then points their
entries at it.  Nothing is overwritten or deleted, so an update that fails
half-way leaves the table as it was, and files that no entry names any more
can be expired like other staged files.  One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import new_run_dir, stage
from shoplake.sources.tables import drop_entry, write_table

# The name that Spark gives to the folder of NULL and empty text.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

Place = tuple[str, ...]


@dataclass(frozen=True)
class Merged:
    """What an update did: counts of rows, and the partitions it touched."""

    inserted: int
    replaced: int
    removed: int
    touched: list[Place]


def create_stored_table(spark: SparkSession, name: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Make an empty table; an external table of that name gives up the name but keeps its files."""
    drop_entry(spark, name)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    place = new_run_dir(spark, f"stored-{name}")
    # The folder must exist before an unpartitioned table can be read.
    spark.createDataFrame([], schema).write.parquet(f"{place}/empty")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{place}/empty'")


def places_of(partition_by: Sequence[str]) -> Column:
    """The partition of each row as texts, as folders name it."""
    return F.array(*[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(NO_VALUE)) for c in partition_by])


def in_places(partition_by: Sequence[str], touched: Sequence[Place]) -> Column:
    """A condition on partition columns alone, so that Spark reads no other folders."""
    return places_of(partition_by).isin([F.array(*map(F.lit, place)) for place in touched])


def _listed(spark: SparkSession, name: str) -> dict[Place, str]:
    """The partitions of a table with the folder names that Spark makes from them."""
    names = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    return {tuple(unquote(part.split("=", 1)[1]) for part in folder.split("/")): folder for folder in names}


def replace_partitions(spark: SparkSession, name: str, rows: DataFrame, partition_by: Sequence[str],
                       touched: Sequence[Place], sort_by: Sequence[str] = ()) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions; other partitions stay as they are.

    Every row must belong to a touched partition.  A table without partitions
    is replaced whole.  Empty text in a partition column is read back as NULL.
    """
    texts = [c for c, t in spark.table(name).dtypes if c in partition_by and t == "string"]
    rows = rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    out = new_run_dir(spark, f"stored-{name}")
    write_table(rows.select(*spark.table(name).columns), out, partition_by, sort_by)
    if not partition_by:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{out}'")
        return
    # The catalog itself tells which folders were written and how it spells them.
    fresh = f"{name}_{out.rsplit('-', 1)[1]}"
    columns = ", ".join(f"`{c}` {t}" for c, t in spark.table(name).dtypes)
    spark.sql(f"CREATE TABLE {fresh} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{out}'")
    spark.catalog.recoverPartitions(fresh)
    written, known = _listed(spark, fresh), _listed(spark, name)
    spark.sql(f"DROP TABLE {fresh}")
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spec = lambda place: "PARTITION (" + ", ".join(f"{c} = {quoted(v)}" for c, v in zip(partition_by, place, strict=True)) + ")"
    added = " ".join(f"{spec(p)} LOCATION {quoted(f'{out}/{folder}')}" for p, folder in written.items() if p not in known)
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {added}")
    for place in known:
        if place in written:
            spark.sql(f"ALTER TABLE {name} {spec(place)} SET LOCATION {quoted(f'{out}/{written[place]}')}")
        elif place in touched:
            spark.sql(f"ALTER TABLE {name} DROP {spec(place)}")


def merge_rows(spark: SparkSession, name: str, rows: DataFrame, key: Sequence[str], partition_by: Sequence[str] = (),
               gone: DataFrame | None = None) -> Merged:
    """Put ``rows`` into a stored table: they replace stored rows of the same key, wherever those lie.

    ``rows`` holds one row per key.  Keys in ``gone`` lose their stored row
    unless ``rows`` has them too.  Only partitions that hold such rows before
    or after are written again; to find them, only keys are read.
    """
    key, stored = list(key), spark.table(name)
    rows = stage(rows, "merged-rows")
    keys = rows.select(*key, F.lit(True).alias("_new"))
    if gone is not None:
        keys = keys.unionByName(gone.select(*key).distinct().join(rows, key, "left_anti").withColumn("_new", F.lit(False)))
        keys = stage(keys, "merged-keys")
    place = places_of(partition_by)
    hits = stored.select(*key, *partition_by).join(keys, key).groupBy(place.alias("place")).agg(
        F.count_if("_new").alias("replaced"), F.count_if(~F.col("_new")).alias("removed")).collect()
    arriving = {tuple(r["place"]): r["count"] for r in rows.groupBy(place.alias("place")).count().collect()}
    touched = {tuple(r["place"]) for r in hits}
    if partition_by:
        touched |= arriving.keys()
    replaced, removed, n_rows = sum(r["replaced"] for r in hits), sum(r["removed"] for r in hits), sum(arriving.values())
    if n_rows or removed:
        kept = stored.where(in_places(partition_by, sorted(touched))) if partition_by else stored
        if hits:
            kept = kept.join(keys, key, "left_anti")
        replace_partitions(spark, name, kept.unionByName(rows.select(*stored.columns)),
                           partition_by, sorted(touched), key)
    return Merged(n_rows - replaced, replaced, removed, sorted(touched))
