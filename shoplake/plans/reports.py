"""Order, service and revenue reports over the curated sales tables.

Each report has a DataFrame-level function taking curated tables and a
``(spark, source_dir)`` entry point that curates the raw tables of a source
folder (first load) and runs it.  The ``*_SQL`` constants state the same
reports in DuckDB SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.money import parse_money
from shoplake.operators.keys import latest_by_key
from shoplake.operators.sizing import broadcast_if_small
from shoplake.plans.curation import CURATED_TABLES_SQL
from shoplake.plans.lake import SalesLake

TAX_RATE = Decimal("0.08")


def _money_sum(c: str) -> Column:
    """Exact sum of a decimal(12,2) column as decimal(22,2)."""
    return F.sum(F.col(c)).cast("decimal(22,2)")


# --------------------------------------------------------------------------
# Order summaries


def order_summary(orders: DataFrame, parts: DataFrame, services: DataFrame) -> DataFrame:
    """One row per order with its distinct parts and service line counts.

    The line tables are aggregated per order before the joins, so the join
    never multiplies parts by services.  Curated lines are unique per
    line_item_id, so counting lines counts distinct line ids.
    """
    p = parts.groupBy("order_id").agg(F.count("line_item_id").alias("parts_line_items"))
    s = services.groupBy("order_id").agg(F.count("line_item_id").alias("service_line_items"))
    return (orders.select("order_id", "invoice_number", "order_date", "customer_id",
                          "order_type", "subtotal", "tax", "total_amount",
                          "payment_method", "status")
            .join(p, "order_id", "left").join(s, "order_id", "left")
            .withColumns({"parts_line_items": F.coalesce("parts_line_items", F.lit(0)).cast("bigint"),
                          "service_line_items": F.coalesce("service_line_items", F.lit(0)).cast("bigint")}))


def sales_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per curated order with its number of parts and service lines."""
    lake = SalesLake(spark, source_dir)
    return order_summary(lake.curated("sales_order"), lake.curated("sales_order_parts"),
                         lake.curated("sales_order_services"))


SALES_ORDER_SUMMARY_SQL = CURATED_TABLES_SQL + """
SELECT o.order_id, o.invoice_number, o.order_date, o.customer_id, o.order_type, o.subtotal,
       o.tax, o.total_amount, o.payment_method, o.status,
       COUNT(DISTINCT p.line_item_id) AS parts_line_items,
       COUNT(DISTINCT s.line_item_id) AS service_line_items
FROM c_sales_order o
LEFT JOIN c_sales_order_parts p ON p.order_id = o.order_id
LEFT JOIN c_sales_order_services s ON s.order_id = o.order_id
GROUP BY ALL
"""


def order_line_totals(parts: DataFrame, services: DataFrame) -> DataFrame:
    """Subtotal, 8% tax (half up to cents) and total per order from its lines."""
    lines = parts.select("order_id", "line_total").unionByName(
        services.select("order_id", "line_total"))
    subtotal = F.col("subtotal")
    tax = F.round(subtotal * F.lit(TAX_RATE), 2).cast("decimal(22,2)")
    return (lines.groupBy("order_id").agg(_money_sum("line_total").alias("subtotal"))
            .withColumn("tax", tax)
            .withColumn("total_amount", (subtotal + F.col("tax")).cast("decimal(22,2)")))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed subtotal, tax and total of every order with curated lines."""
    lake = SalesLake(spark, source_dir)
    return order_line_totals(lake.curated("sales_order_parts"), lake.curated("sales_order_services"))


ORDER_TOTALS_SQL = CURATED_TABLES_SQL + """,
lines AS (SELECT order_id, line_total FROM c_sales_order_parts
          UNION ALL SELECT order_id, line_total FROM c_sales_order_services),
sums AS (SELECT order_id, CAST(SUM(line_total) AS DECIMAL(22,2)) AS subtotal FROM lines GROUP BY order_id)
SELECT order_id, subtotal, CAST(round(subtotal * 0.08, 2) AS DECIMAL(22,2)) AS tax,
       CAST(subtotal + CAST(round(subtotal * 0.08, 2) AS DECIMAL(22,2)) AS DECIMAL(22,2)) AS total_amount
FROM sums
"""


def total_mismatches(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Orders whose stored amounts differ from the recomputed ones."""
    t = totals.select("order_id", F.col("subtotal").alias("computed_subtotal"),
                      F.col("tax").alias("computed_tax"),
                      F.col("total_amount").alias("computed_total"))
    differs = lambda a, b: ~F.col(a).eqNullSafe(F.col(b))
    names = F.array_compact(F.array(
        F.when(differs("subtotal", "computed_subtotal"), F.lit("subtotal")),
        F.when(differs("tax", "computed_tax"), F.lit("tax")),
        F.when(differs("total_amount", "computed_total"), F.lit("total_amount"))))
    return (orders.select("order_id", "subtotal", "tax", "total_amount").join(t, "order_id")
            .withColumn("mismatched", names)
            .filter(F.size("mismatched") > 0))


def order_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated orders whose stored subtotal, tax or total disagree with their lines."""
    lake = SalesLake(spark, source_dir)
    totals = order_line_totals(lake.curated("sales_order_parts"), lake.curated("sales_order_services"))
    return total_mismatches(lake.curated("sales_order"), totals)


ORDER_TOTAL_MISMATCHES_SQL = CURATED_TABLES_SQL + """,
lines AS (SELECT order_id, line_total FROM c_sales_order_parts
          UNION ALL SELECT order_id, line_total FROM c_sales_order_services),
sums AS (SELECT order_id, CAST(SUM(line_total) AS DECIMAL(22,2)) AS subtotal FROM lines GROUP BY order_id),
totals AS (SELECT order_id, subtotal, CAST(round(subtotal * 0.08, 2) AS DECIMAL(22,2)) AS tax FROM sums)
SELECT * FROM (
  SELECT o.order_id, o.subtotal, o.tax, o.total_amount, t.subtotal AS computed_subtotal,
         t.tax AS computed_tax, CAST(t.subtotal + t.tax AS DECIMAL(22,2)) AS computed_total,
         list_filter([CASE WHEN o.subtotal IS DISTINCT FROM t.subtotal THEN 'subtotal' END,
                      CASE WHEN o.tax IS DISTINCT FROM t.tax THEN 'tax' END,
                      CASE WHEN o.total_amount IS DISTINCT FROM t.subtotal + t.tax THEN 'total_amount' END],
                     lambda x: x IS NOT NULL) AS mismatched
  FROM c_sales_order o JOIN totals t ON o.order_id = t.order_id
) WHERE len(mismatched) > 0
"""


def derive_order_types(orders: DataFrame, parts: DataFrame, services: DataFrame) -> DataFrame:
    """Order type from the kinds of line an order has, next to the stored one."""
    has_p = parts.select("order_id").distinct().withColumn("has_parts", F.lit(True))
    has_s = services.select("order_id").distinct().withColumn("has_services", F.lit(True))
    p = F.coalesce("has_parts", F.lit(False))
    s = F.coalesce("has_services", F.lit(False))
    derived = (F.when(p & s, "Mixed").when(p, "Parts").when(s, "Service"))
    return (orders.select("order_id", "order_type")
            .join(has_p, "order_id", "left").join(has_s, "order_id", "left")
            .select("order_id", "order_type", derived.alias("derived_type"))
            .withColumn("agrees", F.coalesce(F.col("derived_type") == F.col("order_type"),
                                             F.lit(False))))


def classify_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each curated order's type derived from its lines, compared with the stored type."""
    lake = SalesLake(spark, source_dir)
    return derive_order_types(lake.curated("sales_order"), lake.curated("sales_order_parts"),
                              lake.curated("sales_order_services"))


CLASSIFY_ORDERS_SQL = CURATED_TABLES_SQL + """
SELECT o.order_id, o.order_type, d.derived_type, coalesce(d.derived_type = o.order_type, false) AS agrees
FROM c_sales_order o, LATERAL (SELECT CASE
    WHEN EXISTS (SELECT 1 FROM c_sales_order_parts p WHERE p.order_id = o.order_id)
     AND EXISTS (SELECT 1 FROM c_sales_order_services s WHERE s.order_id = o.order_id) THEN 'Mixed'
    WHEN EXISTS (SELECT 1 FROM c_sales_order_parts p WHERE p.order_id = o.order_id) THEN 'Parts'
    WHEN EXISTS (SELECT 1 FROM c_sales_order_services s WHERE s.order_id = o.order_id) THEN 'Service'
  END AS derived_type) d
"""


# --------------------------------------------------------------------------
# Service catalog


def services_with_parts(service: DataFrame, service_parts: DataFrame) -> DataFrame:
    """Each service with the number of its parts and their total quantity."""
    agg = service_parts.groupBy("serviceid").agg(
        F.count(F.lit(1)).alias("parts_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_parts_quantity"))
    return (service.select("serviceid", "service", "category", "labor_minutes", "labor_cost")
            .join(agg, "serviceid", "left")
            .withColumn("parts_count", F.coalesce("parts_count", F.lit(0)).cast("bigint"))
            .select("serviceid", "service", "category", "labor_minutes", "labor_cost",
                    "parts_count", "total_parts_quantity"))


def service_with_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per curated service with its bill-of-materials size and quantity."""
    lake = SalesLake(spark, source_dir)
    return services_with_parts(lake.curated("service"), lake.curated("service_parts"))


SERVICE_WITH_PARTS_SQL = CURATED_TABLES_SQL + """
SELECT s.serviceid, s.service, s.category, s.labor_minutes, s.labor_cost,
       COUNT(sp.service_part_id) AS parts_count, CAST(SUM(sp.quantity) AS BIGINT) AS total_parts_quantity
FROM c_service s LEFT JOIN c_service_parts sp ON sp.serviceid = s.serviceid
GROUP BY ALL
"""


def bill_of_materials(service: DataFrame, service_parts: DataFrame,
                      catalog_bound: DataFrame | None = None) -> DataFrame:
    """Each service-to-part mapping joined to its service's labor figures.

    The service catalog is small and fixed; it is broadcast once its size, or
    that of ``catalog_bound``, is checked, so the mapping table is never shuffled.
    """
    svc = service.select("serviceid", "service", "category", "labor_cost")
    return (service_parts.join(broadcast_if_small(svc, catalog_bound), "serviceid")
            .select("service_part_id", "serviceid", "service", "category", "labor_cost",
                    "sku", "quantity"))


def service_bill_of_materials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every curated mapping of a known service to a part."""
    lake = SalesLake(spark, source_dir)
    return bill_of_materials(lake.curated("service"), lake.curated("service_parts"), lake.raw("service"))


SERVICE_BILL_OF_MATERIALS_SQL = CURATED_TABLES_SQL + """
SELECT sp.service_part_id, sp.serviceid, s.service, s.category, s.labor_cost, sp.sku, sp.quantity
FROM c_service_parts sp JOIN c_service s ON s.serviceid = sp.serviceid
"""

# A service with a long bill of materials, used when no id is given.
DEFAULT_LOOKUP_SERVICEID = "76205855"


def service_parts_lookup(spark: SparkSession, source_dir: str,
                         serviceid: str = DEFAULT_LOOKUP_SERVICEID) -> DataFrame:
    """The bill of materials of one service, matched as exact text."""
    lake = SalesLake(spark, source_dir)
    service = lake.curated("service").filter(F.col("serviceid") == F.lit(serviceid))
    parts = lake.curated("service_parts").filter(F.col("serviceid") == F.lit(serviceid))
    return bill_of_materials(service, parts, lake.raw("service"))


SERVICE_PARTS_LOOKUP_SQL = SERVICE_BILL_OF_MATERIALS_SQL + f"WHERE sp.serviceid = '{DEFAULT_LOOKUP_SERVICEID}'\n"


def top_services(with_parts: DataFrame, k: int = 1) -> DataFrame:
    """The k services with the most parts (ties by serviceid), ranked 1..k."""
    top = with_parts.orderBy(F.desc("parts_count"), F.asc("serviceid")).limit(k)
    w = Window.orderBy(F.desc("parts_count"), F.asc("serviceid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "serviceid", "service", "parts_count")


def top_services_by_parts(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    """The k services whose bill of materials lists the most parts."""
    lake = SalesLake(spark, source_dir)
    return top_services(services_with_parts(lake.curated("service"),
                                            lake.curated("service_parts")), k)


SERVICES_WITH_PARTS_CTE = """,
swp AS (
  SELECT s.serviceid, s.service, s.category, s.labor_minutes, s.labor_cost,
         COUNT(sp.service_part_id) AS parts_count, CAST(SUM(sp.quantity) AS BIGINT) AS total_parts_quantity
  FROM c_service s LEFT JOIN c_service_parts sp ON sp.serviceid = s.serviceid
  GROUP BY ALL)
"""

TOP_SERVICES_BY_PARTS_SQL = CURATED_TABLES_SQL + SERVICES_WITH_PARTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY parts_count DESC, serviceid) AS INTEGER) AS rank,
       serviceid, service, parts_count
FROM swp ORDER BY parts_count DESC, serviceid LIMIT 1
"""


def mapping_stats(with_parts: DataFrame) -> DataFrame:
    """Total mappings, services and mean parts per service."""
    return with_parts.agg(
        F.coalesce(F.sum("parts_count"), F.lit(0)).cast("bigint").alias("total_mappings"),
        F.count(F.lit(1)).alias("services")).withColumn(
        "avg_parts_per_service",
        F.when(F.col("services") > 0, F.col("total_mappings") / F.col("services")).cast("double"))


def parts_per_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total service-to-part mappings and the mean number per service."""
    lake = SalesLake(spark, source_dir)
    return mapping_stats(services_with_parts(lake.curated("service"), lake.curated("service_parts")))


PARTS_PER_SERVICE_SQL = CURATED_TABLES_SQL + SERVICES_WITH_PARTS_CTE + """
SELECT CAST(coalesce(SUM(parts_count), 0) AS BIGINT) AS total_mappings, COUNT(*) AS services,
       CAST(CASE WHEN COUNT(*) > 0 THEN coalesce(SUM(parts_count), 0) / COUNT(*) END AS DOUBLE) AS avg_parts_per_service
FROM swp
"""


def normalize_service_money(service: DataFrame) -> DataFrame:
    """The service catalog's currency text next to its exact amount."""
    return service.select("serviceid", F.col("labor_cost").alias("labor_cost_text"),
                          parse_money("labor_cost", 12, 2).alias("labor_cost"))


def normalize_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw service row with its labor cost read from currency text."""
    return normalize_service_money(SalesLake(spark, source_dir).raw("service"))


NORMALIZE_MONEY_SQL = """
SELECT serviceid, labor_cost AS labor_cost_text,
  CASE WHEN regexp_full_match(regexp_replace(replace(replace(labor_cost, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g'), '-?[0-9]+(\\.[0-9]+)?')
       THEN TRY_CAST(regexp_replace(replace(replace(labor_cost, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g') AS DECIMAL(12,2)) END AS labor_cost
FROM service
"""


# --------------------------------------------------------------------------
# Pricing


def price_parts(parts: DataFrame, catalog: DataFrame, catalog_bound: DataFrame | None = None) -> DataFrame:
    """Parts lines priced from the catalog: name, price and quantity x price.

    The catalog is a fixed-size dimension; it is broadcast after its size is
    checked, so the parts lines are not shuffled even when one sku holds a
    large share of them.
    """
    cat = catalog.select("sku", "name", F.col("price").alias("unit_price"))
    return (parts.select("line_item_id", "order_id", "sku", "quantity")
            .join(broadcast_if_small(cat, catalog_bound), "sku")
            .select("line_item_id", "order_id", "sku", "name", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)").alias("line_total")))


def price_part_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated parts lines priced from the curated part catalog."""
    lake = SalesLake(spark, source_dir)
    return price_parts(lake.curated("sales_order_parts"), lake.curated("auto_parts"),
                       lake.raw("auto_parts"))


PRICE_PART_LINES_SQL = CURATED_TABLES_SQL + """
SELECT p.line_item_id, p.order_id, p.sku, a.name, p.quantity, a.price AS unit_price,
       CAST(p.quantity * a.price AS DECIMAL(12,2)) AS line_total
FROM c_sales_order_parts p JOIN c_auto_parts a ON a.sku = p.sku
"""


def price_services(lines: DataFrame, catalog: DataFrame, factor: Decimal | str = Decimal("1.00"),
                   catalog_bound: DataFrame | None = None) -> DataFrame:
    """Service lines priced from the catalog.

    parts_cost = labor_cost x factor rounded half up to cents and
    line_total = labor_cost + parts_cost.  Quantity is not used.
    """
    cat = catalog.select("serviceid", "labor_minutes", "labor_cost")
    parts_cost = F.round(F.col("labor_cost") * F.lit(Decimal(str(factor))), 2).cast("decimal(10,2)")
    return (lines.select("line_item_id", "order_id", "serviceid")
            .join(broadcast_if_small(cat, catalog_bound), "serviceid")
            .withColumn("parts_cost", parts_cost)
            .select("line_item_id", "order_id", "serviceid", "labor_minutes", "labor_cost",
                    "parts_cost",
                    (F.col("labor_cost") + F.col("parts_cost")).cast("decimal(12,2)").alias("line_total")))


def price_service_lines(spark: SparkSession, source_dir: str,
                        factor: Decimal | str = Decimal("1.00")) -> DataFrame:
    """Curated service lines priced from the curated service catalog."""
    lake = SalesLake(spark, source_dir)
    return price_services(lake.curated("sales_order_services"), lake.curated("service"), factor,
                          lake.raw("service"))


PRICE_SERVICE_LINES_SQL = CURATED_TABLES_SQL + """
SELECT l.line_item_id, l.order_id, l.serviceid, s.labor_minutes, s.labor_cost,
       CAST(round(s.labor_cost * 1.00, 2) AS DECIMAL(10,2)) AS parts_cost,
       CAST(s.labor_cost + CAST(round(s.labor_cost * 1.00, 2) AS DECIMAL(10,2)) AS DECIMAL(12,2)) AS line_total
FROM c_sales_order_services l JOIN c_service s ON s.serviceid = l.serviceid
"""


# --------------------------------------------------------------------------
# Order header reports


def count_by_type(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("order_type").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.asc_nulls_first("order_type")))


def orders_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of curated orders per order type, NULL first."""
    return count_by_type(SalesLake(spark, source_dir).curated("sales_order"))


ORDERS_BY_TYPE_SQL = CURATED_TABLES_SQL + """
SELECT order_type, COUNT(*) AS order_count FROM c_sales_order GROUP BY order_type ORDER BY order_type NULLS FIRST
"""


def amount_stat_columns() -> list[Column]:
    """Aggregates of total_amount: sum, mean (half up to 6 decimals), min, max."""
    return [_money_sum("total_amount").alias("total_revenue"),
            F.avg("total_amount").cast("decimal(16,6)").alias("avg_order_value"),
            F.min("total_amount").alias("min_order"),
            F.max("total_amount").alias("max_order")]


def amount_stats(orders: DataFrame) -> DataFrame:
    """Sum, mean (half up to 6 decimals), min and max of total_amount."""
    return orders.agg(*amount_stat_columns())


def revenue_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, mean, smallest and largest order amount of the curated orders."""
    return amount_stats(SalesLake(spark, source_dir).curated("sales_order"))


REVENUE_STATS_SQL = CURATED_TABLES_SQL + """
SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(round(SUM(total_amount)::DECIMAL(38,6) / COUNT(total_amount), 6) AS DECIMAL(16,6)) AS avg_order_value,
       MIN(total_amount) AS min_order, MAX(total_amount) AS max_order
FROM c_sales_order
"""


def recent(orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Orders on or after midnight seven days before ``as_of``; no upper bound.

    A predicate on the year and month partition columns is added, so that a
    stored curated table only lists the partitions that can qualify.
    """
    start = dt.date.fromisoformat(str(as_of)[:10]) - dt.timedelta(days=7)
    cutoff = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    partition_ok = (F.col("year") * 100 + F.col("month")) >= F.lit(start.year * 100 + start.month)
    return (orders.filter(partition_ok & (F.col("order_date") >= cutoff))
            .select("order_id", "customer_id", "total_amount", "order_date"))


def recent_orders(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                  curated_dir: str | None = None) -> DataFrame:
    """Curated orders placed since midnight seven days before ``as_of`` (default today)."""
    return recent(SalesLake(spark, source_dir, curated_dir=curated_dir).curated("sales_order"), as_of or dt.date.today())


def monthly(orders: DataFrame, from_month: str | None = None, to_month: str | None = None) -> DataFrame:
    """Orders and revenue per year and month, optionally within a month window.

    The window is expressed on the year and month partition columns, so a
    stored table prunes partitions instead of scanning them.
    """
    ym = F.col("year") * 100 + F.col("month")
    if from_month:
        ym_from = int(from_month[:4]) * 100 + int(from_month[5:7])
        orders = orders.filter(ym >= F.lit(ym_from))
    if to_month:
        ym_to = int(to_month[:4]) * 100 + int(to_month[5:7])
        orders = orders.filter(ym <= F.lit(ym_to))
    return (orders.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue"))
            .orderBy("year", "month"))


def monthly_revenue(spark: SparkSession, source_dir: str, from_month: str | None = None,
                    to_month: str | None = None, curated_dir: str | None = None) -> DataFrame:
    """Orders and revenue per calendar month of the curated orders.

    With ``curated_dir``, the folder of stored curated tables, only the months asked for are read.
    """
    return monthly(SalesLake(spark, source_dir, curated_dir=curated_dir).curated("sales_order"), from_month, to_month)


MONTHLY_REVENUE_SQL = CURATED_TABLES_SQL + """
SELECT year, month, COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
FROM c_sales_order GROUP BY year, month ORDER BY year, month
"""


def per_customer(orders: DataFrame) -> DataFrame:
    """Orders, revenue and first and last order date per customer.

    Partial aggregation before the shuffle keeps the counter-sale account,
    which holds far more orders than anyone else, from landing in one task.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def customer_order_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and first and last order per customer."""
    return per_customer(SalesLake(spark, source_dir).curated("sales_order"))


CUSTOMER_ORDER_STATS_SQL = CURATED_TABLES_SQL + """
SELECT customer_id, COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM c_sales_order GROUP BY customer_id
"""


def latest_versions(orders: DataFrame) -> DataFrame:
    """The current version of each order by update time."""
    return latest_by_key(orders, ["order_id"], "updated_at")


def latest_order_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every order of the raw header snapshot."""
    return latest_versions(SalesLake(spark, source_dir).raw("sales_order"))


LATEST_ORDER_VERSION_SQL = """
SELECT * FROM sales_order
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
  customer_id DESC NULLS LAST, order_date DESC NULLS LAST, invoice_number DESC NULLS LAST,
  payment_method DESC NULLS LAST, subtotal DESC NULLS LAST, tax DESC NULLS LAST,
  total_amount DESC NULLS LAST, order_type DESC NULLS LAST, status DESC NULLS LAST,
  notes DESC NULLS LAST, created_at DESC NULLS LAST) = 1
"""


# --------------------------------------------------------------------------
# Customers and catalog spread


def preview(customers: DataFrame, n: int = 5) -> DataFrame:
    return (customers.select("customer_id", "first_name", "last_name", "email", "city", "state")
            .orderBy("customer_id").limit(n))


def preview_customers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The n curated customers with the smallest ids."""
    return preview(SalesLake(spark, source_dir).curated("customers"), n)


PREVIEW_CUSTOMERS_SQL = CURATED_TABLES_SQL + """
SELECT customer_id, first_name, last_name, email, city, state FROM c_customers ORDER BY customer_id LIMIT 5
"""


def spread(customers: DataFrame, service: DataFrame) -> DataFrame:
    categories = service.agg(F.count_distinct("category")).scalar()
    return customers.agg(F.count_distinct("state").alias("distinct_states"),
                         categories.alias("distinct_categories"))


def distinct_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer states and service categories, as exact text."""
    lake = SalesLake(spark, source_dir)
    return spread(lake.curated("customers"), lake.curated("service"))


DISTINCT_SPREAD_SQL = CURATED_TABLES_SQL + """
SELECT (SELECT COUNT(DISTINCT state) FROM c_customers) AS distinct_states,
       (SELECT COUNT(DISTINCT category) FROM c_service) AS distinct_categories
"""


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the catalog, customer and bill-of-materials tables as given, sorted by name."""
    lake = SalesLake(spark, source_dir)
    counts = None
    for t in sorted(["auto_parts", "customers", "service", "service_parts"]):
        one = lake.raw(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts.orderBy("table_name")


TABLE_ROW_COUNTS_SQL = """
SELECT 'auto_parts' AS table_name, COUNT(*) AS row_count FROM auto_parts
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'service', COUNT(*) FROM service
UNION ALL SELECT 'service_parts', COUNT(*) FROM service_parts
ORDER BY table_name
"""


# --------------------------------------------------------------------------
# Line-level sales


def sales_by_sku(parts: DataFrame) -> DataFrame:
    """Lines, units, distinct orders and revenue per sku.

    The distinct count first aggregates on (sku, order_id) and then on sku,
    so the one dominant sku is spread over many tasks before its final row.
    """
    return parts.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count_distinct("order_id").alias("orders"), _money_sum("line_total").alias("revenue"))


def part_sales_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, orders and revenue per part sku of the curated parts lines."""
    return sales_by_sku(SalesLake(spark, source_dir).curated("sales_order_parts"))


PART_SALES_BY_SKU_SQL = CURATED_TABLES_SQL + """
SELECT sku, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue
FROM c_sales_order_parts GROUP BY sku
"""


def sales_by_vendor(parts: DataFrame, catalog: DataFrame, catalog_bound: DataFrame | None = None) -> DataFrame:
    """Lines, units and revenue per catalog vendor (vendor as stored)."""
    cat = catalog.select("sku", "vendor")
    return (parts.select("sku", "quantity", "line_total")
            .join(broadcast_if_small(cat, catalog_bound), "sku")
            .groupBy("vendor").agg(F.count(F.lit(1)).alias("lines"),
                                   F.sum(F.col("quantity").cast("bigint")).alias("units"),
                                   _money_sum("line_total").alias("revenue")))


def vendor_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue of parts sold per catalog vendor."""
    lake = SalesLake(spark, source_dir)
    return sales_by_vendor(lake.curated("sales_order_parts"), lake.curated("auto_parts"),
                           lake.raw("auto_parts"))


VENDOR_SALES_SQL = CURATED_TABLES_SQL + """
SELECT a.vendor, COUNT(*) AS lines, CAST(SUM(p.quantity) AS BIGINT) AS units,
       CAST(SUM(p.line_total) AS DECIMAL(22,2)) AS revenue
FROM c_sales_order_parts p JOIN c_auto_parts a ON a.sku = p.sku GROUP BY a.vendor
"""


def revenue_by_category(lines: DataFrame, service: DataFrame, catalog_bound: DataFrame | None = None) -> DataFrame:
    cat = service.select("serviceid", "category")
    return (lines.select("serviceid", "labor_minutes", "line_total")
            .join(broadcast_if_small(cat, catalog_bound), "serviceid")
            .groupBy("category").agg(F.count(F.lit(1)).alias("lines"),
                                     F.sum(F.col("labor_minutes").cast("bigint")).alias("labor_minutes"),
                                     _money_sum("line_total").alias("revenue")))


def revenue_by_service_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service lines, labor minutes and revenue per service category."""
    lake = SalesLake(spark, source_dir)
    return revenue_by_category(lake.curated("sales_order_services"), lake.curated("service"),
                               lake.raw("service"))


REVENUE_BY_SERVICE_CATEGORY_SQL = CURATED_TABLES_SQL + """
SELECT s.category, COUNT(*) AS lines, CAST(SUM(l.labor_minutes) AS BIGINT) AS labor_minutes,
       CAST(SUM(l.line_total) AS DECIMAL(22,2)) AS revenue
FROM c_sales_order_services l JOIN c_service s ON s.serviceid = l.serviceid GROUP BY s.category
"""


def workload(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, labor minutes and revenue per technician."""
    return lines.groupBy("technician_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("labor_minutes").cast("bigint")).alias("labor_minutes"),
        _money_sum("line_total").alias("revenue"))


def technician_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service lines, orders, labor minutes and revenue per technician."""
    return workload(SalesLake(spark, source_dir).curated("sales_order_services"))


TECHNICIAN_WORKLOAD_SQL = CURATED_TABLES_SQL + """
SELECT technician_id, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(labor_minutes) AS BIGINT) AS labor_minutes, CAST(SUM(line_total) AS DECIMAL(22,2)) AS revenue
FROM c_sales_order_services GROUP BY technician_id
"""
