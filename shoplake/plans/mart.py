"""Monthly sales by customer state, stored for reports and kept current from captured changes.

The mart is computed from a stored table of current orders in which each order
carries the sums of its lines.  A batch of changes rewrites the months of that
table which hold changed orders, before or after, and then the same months of
the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CHANGE_IMAGE_COLUMNS
from shoplake.operators import changes as ch
from shoplake.operators.lookup import look_up
from shoplake.operators.sizing import DEFAULT_BROADCAST_ROWS, fits_in_rows
from shoplake.plans.changes import order_base
from shoplake.plans.curation import CURATED_TABLES_SQL
from shoplake.plans.lake import SalesLake
from shoplake.session import run_concurrently, stage
from shoplake.sources.stored import create_stored_table, in_places, merge_rows, replace_partitions

KEY = ["order_id"]
MONTH = ["year", "month"]
MART = "sales_mart"
ORDERS, PARTS, SERVICES, CUSTOMERS = "mart_orders", "mart_order_parts", "mart_order_services", "mart_customers"
# The last change taken for each changed order, deleted ones included.
APPLIED = "mart_applied_changes"

_money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")


def with_line_sums(orders: DataFrame, parts: DataFrame, services: DataFrame) -> DataFrame:
    """Orders with a total and date, their year and month, and the revenue of their lines of each kind."""
    kept = orders.where((F.col("total_amount") > 0) & F.col("order_date").isNotNull())
    lines = parts.select("order_id", F.col("line_total").alias("part")).unionByName(
        services.select("order_id", F.col("line_total").alias("service")), allowMissingColumns=True)
    sums = lines.groupBy("order_id").agg(_money("part").alias("parts_revenue"), _money("service").alias("service_revenue"))
    return kept.join(sums, "order_id", "left").fillna(0, ["parts_revenue", "service_revenue"]).withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")})


def sales_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per month and state of the customer.

    Customers that are too many to be sent to every task are shuffled to
    their orders.  These are added up per customer first, so a customer with
    very many orders is one row by then.
    """
    add_up = lambda rows, *by: rows.groupBy(*MONTH, *by).agg(
        F.sum("orders").alias("orders"), *[_money(c).alias(c) for c in ("revenue", "parts_revenue", "service_revenue")])
    rows = orders.select(*MONTH, "customer_id", F.lit(1).cast("bigint").alias("orders"),
                         F.col("total_amount").alias("revenue"), "parts_revenue", "service_revenue")
    if not fits_in_rows(customers, DEFAULT_BROADCAST_ROWS):
        rows = add_up(rows, "customer_id")
    placed = look_up(rows, customers.select("customer_id", "state_partition"), "customer_id", spread="year")
    return add_up(placed, F.coalesce("state_partition", F.lit("UNKNOWN")).alias("state"))


def build_mart(spark: SparkSession, base: DataFrame, changes: DataFrame, parts: DataFrame, services: DataFrame,
               customers: DataFrame) -> None:
    """Store current orders, their lines, the customers' states and the mart as new tables."""
    decided = stage(ch.deciding_changes(changes, KEY), "deciding-changes")
    deleted = decided.where(F.col("op") == ch.DELETE).select(*KEY)
    orders = ch.apply_changes(base, decided, KEY)
    by_time = lambda lines: lines.withColumns({c: F.coalesce(f("created_at"), F.lit(0)) for c, f in (
        ("year", F.year), ("month", F.month))})
    content = {
        PARTS: (by_time(ch.remove_keys(parts, deleted, KEY)), MONTH),
        SERVICES: (by_time(ch.remove_keys(services, deleted, KEY)), MONTH),
        CUSTOMERS: (customers.select("customer_id", "state_partition"), []),
        APPLIED: (decided.select("order_id", "change_seq"), []),
    }

    def store(name: str, rows: DataFrame, partition_by: list[str]) -> None:
        create_stored_table(spark, name, rows.schema, partition_by)
        replace_partitions(spark, name, rows, partition_by, [])

    run_concurrently({n: (lambda n=n: store(n, *content[n])) for n in content})
    store(ORDERS, with_line_sums(orders, spark.table(PARTS), spark.table(SERVICES)), MONTH)
    store(MART, sales_by_state(spark.table(ORDERS), spark.table(CUSTOMERS)), MONTH)


def update_mart(spark: SparkSession, changes: DataFrame) -> list[tuple[str, ...]]:
    """Take further changes and recompute the months they touch, which are returned.

    Only changes with a higher sequence number than the last one taken for
    their order count, so late and replayed changes do no harm.
    """
    fresh = stage(ch.newer_changes(changes, spark.table(APPLIED), KEY), "fresh-changes")
    deleted = fresh.where(F.col("op") == ch.DELETE).select(*KEY)
    for name in (PARTS, SERVICES):
        merge_rows(spark, name, spark.table(name).limit(0), KEY, MONTH, gone=deleted)
    lines = [spark.table(name).join(fresh.select(*KEY), KEY, "left_semi") for name in (PARTS, SERVICES)]
    images = with_line_sums(fresh.where(F.col("op") != ch.DELETE).select(*CHANGE_IMAGE_COLUMNS), *lines)
    touched = merge_rows(spark, ORDERS, images, KEY, MONTH, gone=fresh).touched
    if touched:
        orders = spark.table(ORDERS).where(in_places(MONTH, touched))
        replace_partitions(spark, MART, sales_by_state(orders, spark.table(CUSTOMERS)), MONTH, touched)
    merge_rows(spark, APPLIED, fresh.select("order_id", "change_seq"), KEY)
    return touched


def mart_months(spark: SparkSession, from_month: str | None = None, to_month: str | None = None) -> DataFrame:
    """The stored mart, or its months from ``from_month`` to ``to_month`` ('yyyy-MM', both included)."""
    rows = spark.table(MART)
    number = F.col("year") * 12 + F.col("month")
    of = lambda text: int(text[:4]) * 12 + int(text[5:7])
    if from_month:
        rows = rows.where(number >= of(from_month))
    if to_month:
        rows = rows.where(number <= of(to_month))
    return rows.select(*MONTH, "state", "orders", "revenue", "parts_revenue", "service_revenue")


def publish_sales_mart(spark: SparkSession, source_dir: str, from_month: str | None = None,
                       to_month: str | None = None) -> DataFrame:
    """Bring orders and lines up to date from the captured changes and publish monthly sales by state as ``sales_mart``."""
    lake = SalesLake(spark, source_dir)
    build_mart(spark, order_base(lake), lake.raw("order_changes"), lake.curated("sales_order_parts"),
               lake.curated("sales_order_services"), lake.curated("customers"))
    return mart_months(spark, from_month, to_month)


# Empty states are stored as NULL in tables partitioned by state, but not here.
PUBLISH_SALES_MART_SQL = CURATED_TABLES_SQL + """,
versions AS (
  SELECT * FROM sales_order
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, invoice_number DESC NULLS LAST,
    payment_method DESC NULLS LAST, subtotal DESC NULLS LAST, tax DESC NULLS LAST,
    total_amount DESC NULLS LAST, order_type DESC NULLS LAST, status DESC NULLS LAST,
    notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1),
decided AS (
  SELECT * FROM order_changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1),
orders AS (
  SELECT * FROM (
    SELECT order_id, customer_id, order_date, total_amount FROM versions WHERE order_id NOT IN (SELECT order_id FROM decided)
    UNION ALL SELECT order_id, customer_id, order_date, total_amount FROM decided WHERE op <> 'D')
  WHERE total_amount > 0 AND order_date IS NOT NULL),
parts AS (SELECT order_id, sum(line_total) AS total FROM c_sales_order_parts GROUP BY order_id),
services AS (SELECT order_id, sum(line_total) AS total FROM c_sales_order_services GROUP BY order_id)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       coalesce(c.state_partition, 'UNKNOWN') AS state, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(p.total), 0) AS DECIMAL(22,2)) AS parts_revenue,
       CAST(coalesce(sum(s.total), 0) AS DECIMAL(22,2)) AS service_revenue
FROM orders o LEFT JOIN c_customers c USING (customer_id)
LEFT JOIN parts p ON p.order_id = o.order_id LEFT JOIN services s ON s.order_id = o.order_id
GROUP BY ALL
"""
