"""Tables for planning and analysis: demand, baskets, returning customers, workshop revenue, sold lines, replication.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.lookup import look_up
from shoplake.operators.running import fold_before
from shoplake.plans.curation import CURATED_TABLES_SQL
from shoplake.plans.lake import SalesLake
from shoplake.session import stage

MONTH = ["year", "month"]


def _total(c: str | Column) -> Column:
    return F.sum(F.col(c) if isinstance(c, str) else c)


def demand_by_month(orders: DataFrame, parts: DataFrame, services: DataFrame, bill_of_materials: DataFrame) -> DataFrame:
    """Units of each part sold, and used by services, per month of the order.

    Services are added up per month, and the bill of materials per part,
    before the two meet, so the join sees neither single lines nor repeated
    mappings.
    """
    months = orders.select("order_id", *MONTH)
    units = lambda lines, key: lines.join(months, "order_id").groupBy(*MONTH, key).agg(_total("quantity").alias("units"))
    needed = bill_of_materials.groupBy("serviceid", "sku").agg(_total("quantity").alias("per_service"))
    used = units(services, "serviceid").join(needed, "serviceid").select(
        *MONTH, "sku", F.lit(0).cast("bigint").alias("sold"), (F.col("units") * F.col("per_service")).alias("used"))
    sold = units(parts, "sku").select(*MONTH, "sku", F.col("units").alias("sold"), F.lit(0).cast("bigint").alias("used"))
    return sold.unionByName(used).groupBy(*MONTH, "sku").agg(_total("sold").alias("sold"), _total("used").alias("used")).withColumn(
        "units", F.col("sold") + F.col("used"))


def parts_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts needed per month: units sold plus units that the performed services use."""
    lake = SalesLake(spark, source_dir)
    return demand_by_month(*map(lake.curated, ("sales_order", "sales_order_parts", "sales_order_services", "service_parts")))


PARTS_DEMAND_SQL = CURATED_TABLES_SQL + """,
uses AS (
  SELECT o.year, o.month, p.sku, p.quantity AS sold, 0 AS used
  FROM c_sales_order_parts p JOIN c_sales_order o USING (order_id)
  UNION ALL
  SELECT o.year, o.month, b.sku, 0, s.quantity * b.quantity
  FROM c_sales_order_services s JOIN c_sales_order o USING (order_id) JOIN c_service_parts b USING (serviceid))
SELECT year, month, sku, CAST(sum(sold) AS BIGINT) AS sold, CAST(sum(used) AS BIGINT) AS used,
       CAST(sum(sold) + sum(used) AS BIGINT) AS units
FROM uses GROUP BY year, month, sku
"""


def returning_customers(orders: DataFrame) -> DataFrame:
    """Customers with orders in a year and the year before, with their revenue in both and overall.

    A customer is one row per year before the windows, however many orders
    there are.  The frame spans the year before by value, so a gap gives none.
    """
    yearly = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "year").agg(
        F.count(F.lit(1)).alias("orders"), _total("total_amount").cast("decimal(22,2)").alias("revenue"))
    own = Window.partitionBy("customer_id")
    exact = lambda window: _total("revenue").over(window).cast("decimal(22,2)")
    return yearly.select(
        "*", exact(own.orderBy("year").rangeBetween(-1, -1)).alias("previous_revenue"), exact(own).alias("total_revenue")).where(
        F.col("previous_revenue").isNotNull())


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with orders in consecutive years and their revenue in both."""
    return returning_customers(SalesLake(spark, source_dir).curated("sales_order"))


CUSTOMER_RETENTION_SQL = CURATED_TABLES_SQL + """,
yearly AS (
  SELECT customer_id, year, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM c_sales_order WHERE customer_id IS NOT NULL GROUP BY customer_id, year)
SELECT y.*, p.revenue AS previous_revenue,
       (SELECT CAST(sum(revenue) AS DECIMAL(22,2)) FROM yearly t WHERE t.customer_id = y.customer_id) AS total_revenue
FROM yearly y JOIN yearly p ON p.customer_id = y.customer_id AND p.year = y.year - 1
"""


def workshop_revenue(orders: DataFrame, services: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, labor minutes and revenue of services per month of the order and category of the service."""
    sums = lambda lines: [lines.alias("lines"), _total("labor_minutes").alias("labor_minutes"),
                          _total("revenue").cast("decimal(22,2)").alias("revenue")]
    by_service = services.join(orders.select("order_id", *MONTH), "order_id").withColumnRenamed("line_total", "revenue").groupBy(
        *MONTH, "serviceid").agg(*sums(F.count(F.lit(1))))
    return by_service.join(catalog.select("serviceid", "category"), "serviceid").groupBy(*MONTH, "category").agg(
        *sums(_total("lines")))


def service_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service-line revenue and labor minutes per order month and service category."""
    return workshop_revenue(*map(SalesLake(spark, source_dir).curated, ("sales_order", "sales_order_services", "service")))


SERVICE_REVENUE_BY_MONTH_SQL = CURATED_TABLES_SQL + """
SELECT o.year, o.month, c.category, count(*) AS lines, CAST(sum(s.labor_minutes) AS BIGINT) AS labor_minutes,
       CAST(sum(s.line_total) AS DECIMAL(22,2)) AS revenue
FROM c_sales_order_services s JOIN c_sales_order o USING (order_id) JOIN c_service c USING (serviceid)
GROUP BY o.year, o.month, c.category
"""


def sold_lines(orders: DataFrame, customers: DataFrame, parts: DataFrame, services: DataFrame, part_catalog: DataFrame,
               service_catalog: DataFrame, bounds: Sequence[DataFrame | None] = (None,) * 3) -> DataFrame:
    """One row per parts and service line with attributes of its order, customer and catalog entry.

    Missing customers and catalog entries leave their columns empty and never
    drop a line.  ``bounds`` are tables at least as large as those of
    customers, parts and services, for a cheap check of their sizes.
    """
    lines = lambda rows, kind, item: rows.select(
        F.lit(kind).alias("kind"), "line_item_id", "order_id", F.col(item).alias("item"), "quantity", "line_total")
    catalog = lambda rows, key, name, group: rows.select(
        F.col(key).alias("item"), F.col(name).alias("item_name"), F.col(group).alias("item_group"))
    named = look_up(lines(parts, "part", "sku"), catalog(part_catalog, "sku", "name", "vendor_partition"), "item",
                    "line_item_id", bounds[1]).unionByName(
        look_up(lines(services, "service", "serviceid"),
                catalog(service_catalog, "serviceid", "service", "category_partition"), "item", "line_item_id",
                bounds[2]))
    # States are looked up once per order, not once per line.
    placed = look_up(orders.select("order_id", "order_date", "order_type", "status", "customer_id"),
                     customers.select("customer_id", F.col("state_partition").alias("state")), "customer_id", "order_id",
                     bounds[0])
    return named.join(placed.withColumn("state", F.coalesce("state", F.lit("UNKNOWN"))), "order_id").select(
        "kind", "line_item_id", "order_id", "order_date", "order_type", "status", "customer_id", "state", "item",
        "item_name", "item_group", "quantity", "line_total")


def sales_line_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per sold part or service, for BI tools."""
    lake = SalesLake(spark, source_dir)
    return sold_lines(*map(lake.curated, ("sales_order", "customers", "sales_order_parts", "sales_order_services",
                                          "auto_parts", "service")),
                      bounds=[lake.raw(t) for t in ("customers", "auto_parts", "service")])


SALES_LINE_FACTS_SQL = CURATED_TABLES_SQL + """,
named AS (
  SELECT 'part' AS kind, line_item_id, order_id, l.sku AS item, c.name AS item_name, c.vendor_partition AS item_group,
         quantity, line_total
  FROM c_sales_order_parts l LEFT JOIN c_auto_parts c ON c.sku = l.sku
  UNION ALL
  SELECT 'service', line_item_id, order_id, l.serviceid, c.service, c.category_partition, quantity, line_total
  FROM c_sales_order_services l LEFT JOIN c_service c ON c.serviceid = l.serviceid)
SELECT kind, line_item_id, order_id, order_date, order_type, status, o.customer_id,
       coalesce(c.state_partition, 'UNKNOWN') AS state, item, item_name, item_group, quantity, line_total
FROM named JOIN c_sales_order o USING (order_id) LEFT JOIN c_customers c ON c.customer_id = o.customer_id
"""


def baskets(parts: DataFrame) -> DataFrame:
    """Pairs of parts that orders hold together, with the orders of the pair and of each part.

    Each order counts once per part, whatever its lines.  The self-join is by
    order, so it grows with the square of the different parts of one order,
    not with the lines; pairs are counted before they are shuffled.
    """
    held = stage(parts.where(F.col("sku").isNotNull()).select("order_id", "sku").distinct(), "order-skus")
    of = lambda name: held.groupBy(F.col("sku").alias(f"sku_{name}")).agg(F.count(F.lit(1)).alias(f"orders_{name}"))
    pairs = held.withColumnRenamed("sku", "sku_a").join(held.withColumnRenamed("sku", "sku_b"), "order_id").where(
        "sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    return pairs.join(of("a"), "sku_a").join(of("b"), "sku_b").select("sku_a", "sku_b", "orders", "orders_a", "orders_b")


def parts_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of parts sold on the same order and how often, for recommendations and shelf planning."""
    return baskets(SalesLake(spark, source_dir).curated("sales_order_parts"))


PARTS_BOUGHT_TOGETHER_SQL = CURATED_TABLES_SQL + """,
held AS (SELECT DISTINCT order_id, sku FROM c_sales_order_parts WHERE sku IS NOT NULL),
per_sku AS (SELECT sku, count(*) AS orders FROM held GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders, any_value(pa.orders) AS orders_a, any_value(pb.orders) AS orders_b
FROM held a JOIN held b ON b.order_id = a.order_id AND a.sku < b.sku
JOIN per_sku pa ON pa.sku = a.sku JOIN per_sku pb ON pb.sku = b.sku
GROUP BY a.sku, b.sku
"""


def smallest_covering(lags: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Per ``day``, the smallest ``lag`` that the given percentage of its rows don't exceed.

    ``percents`` names the result columns.  Rows are first counted per whole
    second, which finds the second that holds each result, and then per lag
    within that second, so that a day with many rows never meets in one task.
    """
    counts = lags.groupBy("day", F.floor("lag").alias("second"), "lag").agg(F.count(F.lit(1)).alias("n"))
    seconds = counts.groupBy("day", "second").agg(_total("n").alias("n"))
    so_far = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, 0)
    running = seconds.withColumns({"upto": _total("n").over(so_far("day", "second")),
                                   "all": _total("n").over(Window.partitionBy("day"))})
    # Numbers of rows are compared as integers, since shares in floating point may miss by one.
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    reached = lambda upto: 100 * upto >= F.col("all") * F.col("want.percent")
    holding = running.select("*", wanted.alias("want")).where(
        reached(F.col("upto")) & ~reached(F.col("upto") - F.col("n"))).select(
        "day", "second", "all", "want", (F.col("upto") - F.col("n")).alias("before"))
    exact = counts.join(holding, ["day", "second"]).withColumn(
        "upto", F.col("before") + _total("n").over(so_far("day", "want.name", "lag"))).where(reached(F.col("upto")))
    return exact.groupBy("day").agg(*[F.min(F.when(F.col("want.name") == name, F.col("lag"))).alias(name) for name in percents])


def landing_lags(changes: DataFrame, target_seconds: int = 300) -> DataFrame:
    """How long changes took to land, per day of landing, and how many a later change overtook.

    ``changes`` holds ``change_seq``, ``updated_at`` and ``commit_ts``; rows
    with one ``change_seq`` are replays and count once.
    """
    lag = (F.col("commit_ts") - F.col("updated_at")).cast("interval second").cast("decimal(20,6)")
    once = stage(changes.select("change_seq", "commit_ts", lag.alias("lag"), F.to_date("commit_ts").alias("day"),
                                (-F.col("change_seq")).alias("latest_first")).dropDuplicates(["change_seq"]), "landed-changes")
    # The earliest landing among all changes with a greater number.
    followed = fold_before(once, "latest_first", "commit_ts", F.min, "earliest_later")
    daily = followed.groupBy("day").agg(
        F.count(F.lit(1)).alias("changes"), F.max("lag").alias("max_lag"), F.count_if(F.col("lag") >= target_seconds).alias("over_target"),
        F.count_if(F.col("earliest_later") < F.col("commit_ts")).alias("overtaken"))
    seconds = lambda c: F.col(c).cast("double").alias(c)
    return daily.join(smallest_covering(once, {"median_lag": 50, "p95_lag": 95}), "day").select(
        "day", "changes", seconds("median_lag"), seconds("p95_lag"), seconds("max_lag"), "over_target", "overtaken")


def replication_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing times of the captured order changes per day, against a target of five minutes."""
    return landing_lags(SalesLake(spark, source_dir).raw("order_changes"))


REPLICATION_LAG_SQL = """
WITH once AS (SELECT DISTINCT change_seq, commit_ts, updated_at FROM order_changes),
followed AS (
  SELECT CAST(commit_ts AS DATE) AS day, (epoch_us(commit_ts) - epoch_us(updated_at)) / 1000000.0 AS lag, commit_ts,
         min(commit_ts) OVER (ORDER BY change_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS earliest_later
  FROM once),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY lag) AS place, count(*) OVER (PARTITION BY day) AS n FROM followed)
SELECT day, count(*) AS changes, CAST(min(lag) FILTER (100 * place >= 50 * n) AS DOUBLE) AS median_lag,
       CAST(min(lag) FILTER (100 * place >= 95 * n) AS DOUBLE) AS p95_lag, CAST(max(lag) AS DOUBLE) AS max_lag,
       count(*) FILTER (lag >= 300) AS over_target, count(*) FILTER (earliest_later < commit_ts) AS overtaken
FROM ranked GROUP BY day
"""
