"""Keeping the order table current from its captured change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CHANGE_IMAGE_COLUMNS
from shoplake.operators import changes as ch
from shoplake.operators.curate import upsert, upsert_newest_wins
from shoplake.plans.lake import SalesLake
from shoplake.plans.reports import latest_versions
from shoplake.session import new_run_dir, run_concurrently, stage
from shoplake.sources.tables import register_table, write_table

KEY = ["order_id"]
DEFAULT_SINCE = "2023-01-01 00:00:00"
DEFAULT_AS_OF = "2023-01-01 00:00:00"


def _ts(value: dt.datetime | str):
    return F.lit(str(value)).cast("timestamp_ntz")


def order_base(lake: SalesLake) -> DataFrame:
    """Current version of every order, reduced to the columns a change carries."""
    return latest_versions(lake.raw("sales_order")).select(*CHANGE_IMAGE_COLUMNS)


def _store(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back as the stored table."""
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed upsert of the latest change images into the current orders.

    The current table is stored first; the upsert reads it and stores its
    result as a new table in another folder, never over the one it reads.
    """
    lake = SalesLake(spark, source_dir)
    stored = _store(spark, order_base(lake), "orders-current")
    batch = ch.latest_images(lake.raw("order_changes"), KEY).select(*CHANGE_IMAGE_COLUMNS)
    return _store(spark, upsert(stored, batch, KEY), "orders-upserted")


def upsert_orders_newest_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed upsert in which a stored order stays only if it is strictly newer."""
    lake = SalesLake(spark, source_dir)
    stored = _store(spark, order_base(lake), "orders-current")
    batch = stage(ch.latest_images(lake.raw("order_changes"), KEY).select(*CHANGE_IMAGE_COLUMNS), "order-images")
    return _store(spark, upsert_newest_wins(stored, batch, KEY, "updated_at"), "orders-upserted")


def apply_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current order table: the snapshot with every captured change applied."""
    lake = SalesLake(spark, source_dir)
    return ch.apply_changes(order_base(lake), lake.raw("order_changes"), KEY)


def changes_since(spark: SparkSession, source_dir: str,
                  since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """Current orders whose deciding change landed after ``since``."""
    lake = SalesLake(spark, source_dir)
    decided = ch.changes_after(lake.raw("order_changes"), _ts(since), KEY)
    return decided.select(*CHANGE_IMAGE_COLUMNS, "change_seq", "commit_ts")


def snapshot_as_of(spark: SparkSession, source_dir: str,
                   as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The order table as it stood at ``as_of``."""
    lake = SalesLake(spark, source_dir)
    return ch.state_as_of(order_base(lake), lake.raw("order_changes"), _ts(as_of), KEY)


def cascade_deletes(orders: DataFrame, parts: DataFrame, services: DataFrame,
                    deleted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers, parts lines and service lines without the deleted orders."""
    return (ch.remove_keys(orders, deleted, KEY), ch.remove_keys(parts, deleted, KEY),
            ch.remove_keys(services, deleted, KEY))


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts lines left after removing every line of the deleted orders.

    The service lines and headers of deleted orders are removed the same way.
    All three tables are stored in new folders and registered as
    ``sales_order_left``, ``sales_order_parts_left`` and ``sales_order_services_left``.
    """
    lake = SalesLake(spark, source_dir)
    deleted = ch.deleted_keys(lake.raw("order_changes"), KEY)
    names = ("sales_order", "sales_order_parts", "sales_order_services")
    left = dict(zip(names, cascade_deletes(*map(lake.raw, names), deleted), strict=True))
    out = new_run_dir(spark, "cascade-delete")
    run_concurrently({n: (lambda n=n: write_table(left[n], f"{out}/{n}")) for n in names})
    stored = {n: register_table(spark, f"{n}_left", f"{out}/{n}") for n in names}
    return stored["sales_order_parts"]


HISTORY_COLUMNS = ["order_id", "version", "valid_from", "valid_to",
                   *[c for c in CHANGE_IMAGE_COLUMNS if c not in ("order_id", "updated_at")]]


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order with the time span in which it was valid.

    The versions of the snapshot come first, by their update time, and then
    the captured changes in the order of the source.
    """
    lake = SalesLake(spark, source_dir)
    stored = lake.raw("sales_order")
    tiebreak = [c for c in stored.columns if c not in ("order_id", "updated_at")]
    # Changes all have a number, so the snapshot's rows without one sort first.
    changed = lake.raw("order_changes").withColumn("_stored_at", F.lit(None).cast("timestamp_ntz"))
    versions = stored.withColumns({"op": F.lit("I"), "_stored_at": F.col("updated_at")}).unionByName(
        changed, allowMissingColumns=True)
    return ch.version_spans(versions, KEY, ["change_seq", "_stored_at"], "updated_at", tiebreak).select(*HISTORY_COLUMNS)


def net_changes(before: DataFrame, after: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """The fewest inserts, updates and deletes that turn ``before`` into ``after``.

    Adds ``op`` (I, U or D) and, for updates, ``changed``: the sorted names of
    the columns that differ, without those to ``ignore``.  The other columns
    are those of ``after``.
    """
    compared = sorted(c for c in after.columns if c not in (*keys, *ignore))
    old = before.select(*keys, F.struct(*compared).alias("_old"))
    both = old.join(after.select(*keys, F.struct(*[c for c in after.columns if c not in keys]).alias("_new")), keys, "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in compared]))
    op = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").when(F.size(changed) > 0, "U")
    return both.withColumn("op", op).where(F.col("op").isNotNull()).select(
        *keys, "op", F.when(F.col("op") == "U", changed).alias("changed"), "_new.*")


def net_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the captured changes come to: the rows that a copy of the snapshot must insert, update or delete.

    Also stored and registered as ``order_change_set``.
    """
    lake = SalesLake(spark, source_dir)
    # Orders without changes can't differ, and for the others the deciding change is all there is.
    decided = stage(ch.deciding_changes(lake.raw("order_changes"), KEY), "deciding-changes")
    before = order_base(lake).join(decided.select(*KEY), KEY, "left_semi")
    after = decided.where(F.col("op") != ch.DELETE).select(*CHANGE_IMAGE_COLUMNS)
    rows = net_changes(before, after, KEY, ignore=("updated_at",))
    path = new_run_dir(spark, "order-change-set")
    write_table(rows, path, sort_by=KEY)
    return register_table(spark, "order_change_set", path)


_IMAGE = ", ".join(CHANGE_IMAGE_COLUMNS)
_BASE_CTE = f"""
WITH base AS (
  SELECT {_IMAGE} FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, invoice_number DESC NULLS LAST,
    payment_method DESC NULLS LAST, subtotal DESC NULLS LAST, tax DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_type DESC NULLS LAST, status DESC NULLS LAST,
    notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
batch AS (
  SELECT {_IMAGE} FROM order_changes WHERE op <> 'D'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1),
decided AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1)
"""

UPSERT_ORDERS_SQL = _BASE_CTE + """
SELECT * FROM base WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL SELECT * FROM batch
"""

UPSERT_ORDERS_NEWEST_WINS_SQL = _BASE_CTE + """
SELECT b.* FROM base b LEFT JOIN batch n USING (order_id)
WHERE n.order_id IS NULL OR coalesce(b.updated_at > n.updated_at, false)
UNION ALL
SELECT n.* FROM batch n LEFT JOIN base b USING (order_id)
WHERE b.order_id IS NULL OR NOT coalesce(b.updated_at > n.updated_at, false)
"""

APPLY_CHANGES_SQL = _BASE_CTE + f"""
SELECT * FROM base WHERE order_id NOT IN (SELECT order_id FROM decided)
UNION ALL SELECT {_IMAGE} FROM decided WHERE op <> 'D'
"""

CHANGES_SINCE_SQL = _BASE_CTE + f"""
SELECT {_IMAGE}, change_seq, commit_ts FROM decided
WHERE op <> 'D' AND commit_ts > TIMESTAMP '{DEFAULT_SINCE}'
"""

SNAPSHOT_AS_OF_SQL = _BASE_CTE + f""",
landed AS (
  SELECT * FROM order_changes WHERE commit_ts <= TIMESTAMP '{DEFAULT_AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1)
SELECT * FROM base WHERE order_id NOT IN (SELECT order_id FROM landed)
UNION ALL SELECT {_IMAGE} FROM landed WHERE op <> 'D'
"""

CASCADE_DELETE_SQL = _BASE_CTE + """
SELECT p.* FROM sales_order_parts p
WHERE p.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM decided WHERE op = 'D')
"""

ORDER_HISTORY_SQL = f"""
WITH stored AS (
  SELECT {_IMAGE}, 'I' AS op, CAST(NULL AS BIGINT) AS change_seq FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, invoice_number DESC NULLS LAST,
    payment_method DESC NULLS LAST, subtotal DESC NULLS LAST, tax DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_type DESC NULLS LAST, status DESC NULLS LAST,
    notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
versions AS (
  SELECT *, row_number() OVER w AS place, lead(updated_at) OVER w AS valid_to
  FROM (SELECT * FROM stored UNION ALL SELECT DISTINCT {_IMAGE}, op, change_seq FROM order_changes)
  WINDOW w AS (PARTITION BY order_id ORDER BY change_seq NULLS FIRST, updated_at NULLS FIRST))
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY place) AS INTEGER) AS version,
       updated_at AS valid_from, valid_to, {", ".join(HISTORY_COLUMNS[4:])}
FROM versions WHERE op <> 'D'
"""

_COMPARED = sorted(HISTORY_COLUMNS[4:])
NET_ORDER_CHANGES_SQL = _BASE_CTE + f""",
applied AS (
  SELECT * FROM base WHERE order_id NOT IN (SELECT order_id FROM decided)
  UNION ALL SELECT {_IMAGE} FROM decided WHERE op <> 'D'),
both_sides AS (
  SELECT coalesce(b.order_id, a.order_id) AS order_id, b.order_id AS old_id, a.order_id AS new_id,
    list_filter([{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _COMPARED)}],
                lambda x: x IS NOT NULL) AS differing,
    {", ".join(f"a.{c}" for c in CHANGE_IMAGE_COLUMNS[1:])}
  FROM base b FULL JOIN applied a ON b.order_id = a.order_id)
SELECT order_id, CASE WHEN old_id IS NULL THEN 'I' WHEN new_id IS NULL THEN 'D' ELSE 'U' END AS op,
       CASE WHEN old_id IS NOT NULL AND new_id IS NOT NULL THEN differing END AS changed,
       {", ".join(CHANGE_IMAGE_COLUMNS[1:])}
FROM both_sides WHERE old_id IS NULL OR new_id IS NULL OR len(differing) > 0
"""
