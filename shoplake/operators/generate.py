"""Distributed generation of priced test orders.

Every draw is a seeded hash of the row's key (see ``functions.draws``), so a
generated table is the same on any cluster size and the jobs scale with
``spark.range``: no row is built on the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.draws import uniform, uniform_int, weighted_choice
from shoplake.operators.numbering import SMALL_INPUT_ROWS, number_rows
from shoplake.session import run_concurrently, stage
from shoplake.operators.sizing import DEFAULT_BROADCAST_ROWS

# Payment methods and their weights in generated orders.
PAYMENT_WEIGHTS = [("Credit Card", 0.5), ("Cash", 0.2), ("Debit Card", 0.2), ("Bank Transfer", 0.1)]
# Shares of order types in the CSV feed preset and the database preset.
FEED_TYPE_SHARES = {"Parts": Decimal("0.82"), "Service": Decimal("0.09"), "Mixed": Decimal("0.09")}
DATABASE_TYPE_SHARES = {"Parts": Decimal("0.45"), "Service": Decimal("0.15"), "Mixed": Decimal("0.40")}


@dataclass(frozen=True)
class OrderSettings:
    """Settings of a generated batch of orders."""

    start: dt.date = dt.date(2021, 6, 7)
    end: dt.date = dt.date(2024, 12, 31)
    tax_rate: Decimal = Decimal("0.08")
    seed: int = 42
    type_shares: dict[str, Decimal] = field(default_factory=lambda: dict(FEED_TYPE_SHARES))


def order_ids(spark: SparkSession, n: int, first_id: int = 1) -> DataFrame:
    """``n`` consecutive order ids starting at ``first_id``."""
    return spark.range(first_id, first_id + n).withColumnRenamed("id", "order_id")


def assign_types_by_quota(orders: DataFrame, n: int, shares: dict[str, Decimal], seed: int) -> DataFrame:
    """Exact type counts: int(n x share) for every type but the last, which
    takes the remainder; which order gets which type is a seeded shuffle.
    A single type needs none."""
    if len(shares) == 1:
        return orders.withColumn("order_type", F.lit(*shares))
    ranked = number_rows(orders.withColumn("__u", uniform(seed, "order_type", "order_id")),
                         "__u", tiebreak=["order_id"], out="__rank", size=n)
    types = list(shares)
    bound = 0
    expr = None
    for t in types[:-1]:
        bound += int(Decimal(n) * shares[t])
        cond = F.col("__rank") <= bound
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    expr = F.lit(types[-1]) if expr is None else expr.otherwise(F.lit(types[-1]))
    return ranked.withColumn("order_type", expr).drop("__u", "__rank")


def assign_payment_methods(orders: DataFrame, seed: int, key: str = "order_id") -> DataFrame:
    """A payment method per order, drawn independently by fixed weights."""
    return orders.withColumn("payment_method", weighted_choice(PAYMENT_WEIGHTS, seed, "payment", key))


def assign_order_dates(orders: DataFrame, seed: int, start: dt.date = OrderSettings.start,
                       end: dt.date = OrderSettings.end, key: str = "order_id") -> DataFrame:
    """A uniform day in [start, end] at midnight plus a uniform second of that day."""
    days = (end - start).days + 1
    day = uniform_int(0, days - 1, seed, "order_day", key)
    second = uniform_int(0, 86399, seed, "order_second", key)
    base = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    return orders.withColumn(
        "order_date", base + F.make_dt_interval(day.cast("int"), F.lit(0), F.lit(0), second.cast("decimal(18,6)")))


@dataclass
class NumberedCatalog:
    """A dimension numbered 1..size on ``__idx``, materialized once."""

    rows: DataFrame
    size: int

    def joinable(self) -> DataFrame:
        # The size is known exactly, so the broadcast decision needs no guess.
        return F.broadcast(self.rows) if self.size <= DEFAULT_BROADCAST_ROWS else self.rows


def numbered_catalog(dim: DataFrame, key: str, columns: list[str] | tuple = ()) -> NumberedCatalog:
    """Number the rows of a dimension with unique ``key`` values 1..m.

    Rows with a NULL key are left out; if a key repeats, one row is kept.
    """
    values = stage(dim.select(key, *columns).filter(F.col(key).isNotNull()).dropDuplicates([key]),
                   "catalog")
    size = values.count()
    if dict(values.dtypes)[key] in ("bigint", "int", "smallint", "tinyint"):
        rows = number_rows(values, key, out="__idx", size=size)
    else:
        rows = number_rows(values.withColumn("__h", F.xxhash64(key)), "__h", tiebreak=[key],
                           out="__idx", size=size).drop("__h")
    # Numbering a small staged catalog is cheap to repeat; a large one is stored.
    if size > SMALL_INPUT_ROWS:
        rows = stage(rows, "numbered-catalog")
    return NumberedCatalog(rows, size)


def draw_from(orders: DataFrame, catalog: NumberedCatalog, seed: int, tag: str,
              row_key: str = "order_id") -> DataFrame:
    """Each row joined to one catalog row drawn uniformly (equi-join on the draw)."""
    drawn = orders.withColumn(
        "__idx", F.lit(1) + F.floor(uniform(seed, tag, row_key) * F.lit(float(catalog.size))).cast("bigint"))
    return drawn.join(catalog.joinable(), "__idx").drop("__idx")


def assign_uniform_key(orders: DataFrame, dim: DataFrame, key: str, seed: int, tag: str,
                       row_key: str = "order_id") -> DataFrame:
    """Give each row a ``key`` drawn uniformly from the distinct values of ``dim``.

    The dimension is numbered 1..m and each row draws a number; the match is
    an equi-join on that number, never a cross product.
    """
    return draw_from(orders, numbered_catalog(dim, key), seed, tag, row_key)


def floyd_sample(m: Column, k: Column, seed: int, tag: str, row_key: str) -> Column:
    """k distinct numbers from 1..m, every k-subset equally likely.

    Floyd's algorithm (Bentley and Floyd, "A Sample of Brilliance", 1987): for
    j = m-k+1..m draw t in 1..j; keep t unless already chosen, else keep j.
    It needs k draws and no shuffle of 1..m, so it runs inside one row.
    """
    def step(acc: Column, j: Column) -> Column:
        t = F.lit(1) + F.floor(uniform(seed, tag, row_key, j) * j.cast("double")).cast("bigint")
        return F.when(F.array_contains(acc, t), F.array_append(acc, j)).otherwise(F.array_append(acc, t))

    empty = F.array().cast("array<bigint>")
    return F.when(k <= 0, empty).otherwise(
        F.aggregate(F.sequence((m - k + 1).cast("bigint"), m.cast("bigint")), empty, step))


def pick_lines(orders: DataFrame, catalog: NumberedCatalog, lo: int, hi: int, seed: int, tag: str,
               row_key: str = "order_id") -> DataFrame:
    """k = min(uniform lo..hi, m) distinct catalog rows per order, with position 1..k."""
    m = F.lit(catalog.size)
    k = F.least(uniform_int(lo, hi, seed, tag + ":count", row_key), m)
    picks = orders.select(row_key, F.posexplode(floyd_sample(m, k, seed, tag, row_key)).alias("__pos", "__idx"))
    return (picks.join(catalog.joinable(), "__idx")
            .withColumn("position", (F.col("__pos") + 1).cast("int")).drop("__pos", "__idx"))


def sample_catalog_lines(orders: DataFrame, catalog: DataFrame, key: str, lo: int, hi: int,
                         seed: int, tag: str, row_key: str = "order_id") -> DataFrame:
    """For each row, k = min(uniform lo..hi, m) distinct catalog keys.

    Returns (row_key, position 1..k, key).
    """
    return pick_lines(orders.select(row_key), numbered_catalog(catalog, key), lo, hi, seed, tag,
                      row_key).select(row_key, "position", key)


def order_totals_columns(subtotal: Column, tax_rate: Decimal) -> dict[str, Column]:
    tax = F.round(subtotal * F.lit(tax_rate), 2).cast("decimal(12,2)")
    return {"subtotal": subtotal.cast("decimal(12,2)"), "tax": tax,
            "total_amount": (subtotal + tax).cast("decimal(12,2)")}


def generate_orders(spark: SparkSession, n: int, customers: DataFrame, parts: DataFrame,
                    services: DataFrame, settings: OrderSettings = OrderSettings(),
                    first_order_id: int = 1, first_line_id: int = 1,
                    used_invoices: DataFrame | None = None,
                    types: dict[str, tuple] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Generate ``n`` priced orders: (headers, parts lines, service lines).

    ``customers`` needs ``customer_id``; ``parts`` the catalog columns
    ``sku``, ``name``, ``price``; ``services`` ``serviceid``, ``service``,
    ``labor_minutes``, ``labor_cost``.  Parts orders hold 1-5 distinct parts
    of quantity 1-5, service orders 1-3 services, mixed orders 1-3 parts of
    quantity 1-3 and 1-2 services.  Invoice numbers continue per order year
    after ``used_invoices`` (``max_invoice_by_year`` rows) in order-id order.
    """
    from shoplake.operators.invoices import assign_invoices

    seed = settings.seed
    types = types or {"Parts": ((1, 5), (1, 5), None), "Service": (None, None, (1, 3)),
                      "Mixed": ((1, 3), (1, 3), (1, 2))}
    types = {t: ranges for t, ranges in types.items() if settings.type_shares.get(t)}
    ids = order_ids(spark, n, first_order_id)
    skeleton = assign_order_dates(assign_payment_methods(
        assign_types_by_quota(ids, n, settings.type_shares, seed), seed), seed, settings.start, settings.end)
    # The order skeleton and the catalogs that are drawn from are staged at the same time.
    staging = {
        "orders": lambda: stage(skeleton, "generated-orders"),
        "customers": lambda: numbered_catalog(customers, "customer_id"),
        "parts": lambda: numbered_catalog(
            parts.select("sku", F.col("name").alias("part_description"), F.col("price").alias("unit_price")),
            "sku", ["part_description", "unit_price"]),
        "services": lambda: numbered_catalog(
            services.select("serviceid", F.col("service").alias("service_description"), "labor_minutes",
                            "labor_cost"), "serviceid", ["service_description", "labor_minutes", "labor_cost"]),
    }
    if not any(count for count, _, _ in types.values()):
        del staging["parts"]
    if not any(count for _, _, count in types.values()):
        del staging["services"]
    staged = run_concurrently(staging)
    typed = staged["orders"]
    headers = draw_from(typed, staged["customers"], seed, "customer")
    part_catalog, service_catalog = staged.get("parts"), staged.get("services")

    part_lines = None
    service_lines = None
    for order_type, (count_range, qty_range, svc_range) in types.items():
        of_type = typed.filter(F.col("order_type") == order_type).select("order_id")
        if count_range:
            picked = pick_lines(of_type, part_catalog, *count_range, seed, f"parts:{order_type}")
            picked = picked.withColumn("quantity", uniform_int(*qty_range, seed, "quantity", "order_id",
                                                               "position").cast("int"))
            part_lines = picked if part_lines is None else part_lines.unionByName(picked)
        if svc_range:
            picked = pick_lines(of_type, service_catalog, *svc_range, seed, f"services:{order_type}")
            service_lines = picked if service_lines is None else service_lines.unionByName(picked)
    if part_lines is None:
        part_lines = spark.createDataFrame([], "order_id bigint, position int, sku string, part_description string, "
                                               "unit_price decimal(10,2), quantity int")
    if service_lines is None:
        service_lines = spark.createDataFrame([], "order_id bigint, position int, serviceid string, "
                                                  "service_description string, labor_minutes int, labor_cost decimal(10,2)")

    part_lines = part_lines.withColumn(
        "line_total", (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)"))
    factor = (F.lit(50) + uniform_int(0, 100, seed, "factor", "order_id", "position")).cast(
        "decimal(5,0)") / F.lit(Decimal("100"))
    service_lines = (service_lines
                     .withColumn("quantity", F.lit(1))
                     .withColumn("parts_cost", F.round(F.col("labor_cost") * factor, 2).cast("decimal(10,2)"))
                     .withColumn("line_total", (F.col("labor_cost") + F.col("parts_cost")).cast("decimal(12,2)"))
                     .withColumn("vehicle_id", uniform_int(10000, 99999, seed, "vehicle", "order_id",
                                                           "position").cast("int"))
                     .withColumn("technician_id", uniform_int(1, 50, seed, "technician", "order_id",
                                                              "position").cast("int"))
                     .withColumn("service_status", F.lit("Completed")))

    # Each line table is computed once; totals and line ids read the stored rows.
    staged_lines = run_concurrently({"parts": lambda: stage(part_lines, "generated-part-lines"),
                                     "services": lambda: stage(service_lines, "generated-service-lines")})
    part_lines, service_lines = staged_lines["parts"], staged_lines["services"]
    lines = part_lines.select("order_id", "line_total").unionByName(service_lines.select("order_id", "line_total"))
    sums = lines.groupBy("order_id").agg(F.sum("line_total").alias("__sub"))
    used = used_invoices if used_invoices is not None else spark.createDataFrame(
        [], "year int, max_seq bigint")
    headers = (assign_invoices(headers.join(sums, "order_id", "left"), used, order="order_id")
               .withColumns(order_totals_columns(F.coalesce("__sub", F.lit(Decimal("0.00"))),
                                                 settings.tax_rate))
               .withColumn("status", F.lit("Completed"))
               .withColumn("notes", F.lit(None).cast("string"))
               .withColumn("created_at", F.col("order_date"))
               .withColumn("updated_at", F.col("order_date"))
               .select("order_id", "customer_id", "order_date", "invoice_number", "payment_method",
                       "subtotal", "tax", "total_amount", "order_type", "status", "notes",
                       "created_at", "updated_at"))
    # Lines are dated by the same draws as their orders, which needs no join.
    dated = lambda lines: assign_order_dates(lines, seed, settings.start, settings.end)
    part_lines = (dated(number_rows(part_lines, "order_id", tiebreak=["position"], out="line_item_id",
                                    offset=F.lit(first_line_id - 1), size=part_lines.count()))
                  .select("line_item_id", "order_id", F.lit(None).cast("int").alias("part_id"), "sku",
                          "part_description", "quantity", "unit_price", "line_total",
                          F.col("order_date").alias("created_at")))
    service_lines = (dated(number_rows(service_lines, "order_id", tiebreak=["position"], out="line_item_id",
                                       offset=F.lit(first_line_id - 1), size=service_lines.count()))
                     .select("line_item_id", "order_id", "serviceid", "service_description", "quantity",
                             "labor_minutes", "labor_cost", "parts_cost", "line_total", "vehicle_id",
                             "technician_id", "service_status", F.col("order_date").alias("created_at")))
    return headers, part_lines, service_lines


def generate_catalogs(spark: SparkSession, customers: int = 1149, parts: int = 400, services: int = 110,
                      seed: int = 42) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Invented catalogs for load tests without a source database.

    Customer ids 1..customers; parts ``PART-0001``, ``Auto Part 1``, ... priced
    5.00 to 500.00; services ``SVC-001``, ``Service 1``, ... of 30 to 480
    labor minutes costing 50.00 to 500.00.  Prices are whole cents drawn
    uniformly per row from the seed.
    """
    cust = spark.range(1, customers + 1).select(F.col("id").alias("customer_id"))
    part_rows = spark.range(1, parts + 1).select(
        F.format_string("PART-%04d", "id").alias("sku"),
        F.format_string("Auto Part %d", "id").alias("name"),
        (uniform_int(500, 50000, seed, "part_price", "id").cast("decimal(12,0)") / F.lit(Decimal(100)))
        .cast("decimal(10,2)").alias("price"))
    service_rows = spark.range(1, services + 1).select(
        F.format_string("SVC-%03d", "id").alias("serviceid"),
        F.format_string("Service %d", "id").alias("service"),
        uniform_int(30, 480, seed, "labor_minutes", "id").cast("int").alias("labor_minutes"),
        (uniform_int(5000, 50000, seed, "labor_cost", "id").cast("decimal(12,0)") / F.lit(Decimal(100)))
        .cast("decimal(10,2)").alias("labor_cost"))
    return cust, part_rows, service_rows
