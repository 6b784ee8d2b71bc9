"""Generating load-test orders and dirty feeds from the shop's catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.model import ORDER_FEED_COLUMNS
from shoplake.operators import faults as fx
from shoplake.operators import generate as gen
from shoplake.operators.invoices import max_invoice_by_year
from shoplake.operators.numbering import number_rows
from shoplake.plans.documents import nest_orders
from shoplake.plans.lake import SalesLake
from shoplake.plans.lakeops import orders_as_feed_text
from shoplake.plans.quality import DELIVERY_FOLDERS, manifest_row, write_manifest
from shoplake.session import new_run_dir, run_concurrently, stage
from shoplake.sources.jdbc import append_jdbc_table
from shoplake.sources.text import read_csv_text, write_csv_text

DEFAULT_SEED = 42

# Configured fault rates of the dirty feeds.
_MISSING = fx.DATA_QUALITY_RATES["missing_values"]
_INVALID = fx.DATA_QUALITY_RATES["invalid_data"]
_EDGE = fx.DATA_QUALITY_RATES["edge_cases"]
MISSING_RATES = {c: _MISSING[f"{c}_rate"] for c in
                 ["customer_id", "order_date", "tax", "invoice_number", "payment_method", "subtotal"]}
BAD_DATE_RATE = _INVALID["invalid_date_format_rate"]
PADDING_RATE = _INVALID["whitespace_customer_id_rate"]
COMMAS_RATE = _INVALID["formatted_number_rate"]
CURRENCY_RATE = _INVALID["currency_symbol_rate"]
NEGATIVE_RATE = _EDGE["negative_amount_rate"]
ZERO_QUANTITY_RATE = _EDGE["zero_quantity_rate"]
DUPLICATE_KEY_RATE = _EDGE["duplicate_order_id_rate"]
FUTURE_DATE_RATE = _EDGE["future_date_rate"]
PAST_DATE_RATE = _EDGE["past_date_rate"]
RANGE_START = "2021-06-07"
RANGE_END = "2024-12-31"

PART_FEED_COLUMNS = ["order_id", "sku", "part_description", "quantity", "unit_price", "line_total"]
SERVICE_FEED_COLUMNS = ["order_id", "serviceid", "service_description", "quantity", "labor_minutes",
                        "labor_cost", "parts_cost", "line_total", "vehicle_id", "technician_id",
                        "service_status"]


# --------------------------------------------------------------------------
# Single draws over the curated orders


def _curated_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return SalesLake(spark, source_dir).curated("sales_order").select("order_id")


def assign_payment_methods(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A payment method per curated order, drawn by fixed weights."""
    return gen.assign_payment_methods(_curated_order_ids(spark, source_dir), seed)


def assign_order_dates(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random timestamp per curated order: uniform day in range plus uniform second."""
    return gen.assign_order_dates(_curated_order_ids(spark, source_dir), seed)


def assign_customers(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A customer per curated order, drawn uniformly from the curated customers."""
    lake = SalesLake(spark, source_dir)
    return gen.assign_uniform_key(lake.curated("sales_order").select("order_id"),
                                  lake.curated("customers"), "customer_id", seed, "customer")


def sample_order_lines(spark: SparkSession, source_dir: str, lo: int = 1, hi: int = 5,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """lo..hi distinct curated catalog skus per curated order."""
    lake = SalesLake(spark, source_dir)
    return gen.sample_catalog_lines(lake.curated("sales_order").select("order_id"),
                                    lake.curated("auto_parts"), "sku", lo, hi, seed, "order_lines")


# --------------------------------------------------------------------------
# Whole orders


def _catalogs(lake: SalesLake) -> tuple[DataFrame, DataFrame, DataFrame]:
    return lake.curated("customers"), lake.curated("auto_parts"), lake.curated("service")


def _generate_of_type(spark: SparkSession, source_dir: str, order_type: str, seed: int) -> DataFrame:
    """Generated orders with their lines as the lists ``parts`` and ``services``."""
    lake = SalesLake(spark, source_dir)
    customers, parts, services = _catalogs(lake)
    n = lake.raw("customers").count()
    settings = gen.OrderSettings(seed=seed, type_shares={order_type: 1})
    orders = gen.generate_orders(spark, n, customers, parts, services, settings)
    fields = [[c for c in lines.columns if c != "order_id"] for lines in orders[1:]]
    return nest_orders(*orders, orders[0].columns, *fields)


def generate_parts_orders(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Parts-only orders (1-5 distinct parts, quantity 1-5), one per stored
    customer row, priced from the curated catalog with totals and invoices."""
    return _generate_of_type(spark, source_dir, "Parts", seed)


def generate_service_orders(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Service-only orders (1-3 services with labor, parts-cost factor,
    vehicle and technician), one per stored customer row."""
    return _generate_of_type(spark, source_dir, "Service", seed)


def generate_mixed_orders(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mixed orders (1-3 parts of quantity 1-3 and 1-2 services), one per
    stored customer row."""
    return _generate_of_type(spark, source_dir, "Mixed", seed)


def generate_orders(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED,
                    jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Generate as many new orders as the order table holds and store them.

    Order and line ids continue after the stored ones, invoice numbers
    resume per year after the highest stored sequence, and the database
    type mix is used.  Headers are written before their lines, to Parquet
    folders and, with ``jdbc_url``, appended to the database's three tables
    in batches.  Returns the stored headers.
    """
    lake = SalesLake(spark, source_dir)
    stored = lake.raw("sales_order")
    customers, parts, services = _catalogs(lake)
    tops = stored.agg(F.count(F.lit(1)), F.coalesce(F.max("order_id"), F.lit(0))).first()
    line_top = (lake.raw("sales_order_parts").select("line_item_id")
                .unionByName(lake.raw("sales_order_services").select("line_item_id"))
                .agg(F.coalesce(F.max("line_item_id"), F.lit(0))).first()[0])
    settings = gen.OrderSettings(seed=seed, type_shares=dict(gen.DATABASE_TYPE_SHARES))
    headers, part_lines, service_lines = gen.generate_orders(
        spark, tops[0], customers, parts, services, settings, first_order_id=tops[1] + 1,
        first_line_id=line_top + 1, used_invoices=max_invoice_by_year(stored))
    out = new_run_dir(spark, "generated-orders")
    headers.write.parquet(f"{out}/sales_order")
    part_lines.write.parquet(f"{out}/sales_order_parts")
    service_lines.write.parquet(f"{out}/sales_order_services")
    stored_headers = spark.read.schema(headers.schema).parquet(f"{out}/sales_order")
    if jdbc_url:
        # Parents first, so the lines' foreign keys always find their order.
        for table, rows in [("sales_order", stored_headers),
                            ("sales_order_parts", spark.read.parquet(f"{out}/sales_order_parts")),
                            ("sales_order_services", spark.read.parquet(f"{out}/sales_order_services"))]:
            append_jdbc_table(rows, jdbc_url, table, jdbc_properties, batch_size=100)
    return stored_headers


# --------------------------------------------------------------------------
# Dirty feeds


def _money_chain(*names: str) -> list[fx.Fault]:
    steps = {"negative": fx.Fault("negative", NEGATIVE_RATE, fx.negative),
             "commas": fx.Fault("commas", COMMAS_RATE, fx.with_commas),
             "currency": fx.Fault("currency", CURRENCY_RATE, fx.with_dollar)}
    return [steps[n] for n in names]


def dirty_header_feed(feed: DataFrame, seed: int) -> DataFrame:
    """Apply every header fault chain to a clean header feed (text columns)."""
    out = fx.reuse_earlier_ids(feed, DUPLICATE_KEY_RATE, seed).drop("altered", "original_order_id")
    nb = fx.not_blank
    out = fx.fault_chain(out, "customer_id", [
        fx.Fault("missing", MISSING_RATES["customer_id"], fx.blank),
        fx.Fault("padding", PADDING_RATE, fx.pad)], seed, eligible=nb("customer_id"))
    out = fx.fault_chain(out, "invoice_number", [
        fx.Fault("missing", MISSING_RATES["invoice_number"], fx.blank)], seed)
    out = fx.fault_chain(out, "payment_method", [
        fx.Fault("missing", MISSING_RATES["payment_method"], fx.blank)], seed)
    out = fx.fault_chain(out, "order_date", [
        fx.Fault("missing", MISSING_RATES["order_date"], fx.blank),
        fx.Fault("malformed", BAD_DATE_RATE, fx.bad_date),
        fx.Fault("future", FUTURE_DATE_RATE, fx.shifted_midnight(RANGE_END, 1)),
        fx.Fault("past", PAST_DATE_RATE, fx.shifted_midnight(RANGE_START, -1))], seed)
    out = fx.fault_chain(out, "subtotal", [fx.Fault("missing", MISSING_RATES["subtotal"], fx.blank)]
                         + _money_chain("negative", "commas", "currency"), seed, eligible=nb("subtotal"))
    out = fx.fault_chain(out, "tax", [fx.Fault("missing", MISSING_RATES["tax"], fx.blank)]
                         + _money_chain("commas", "currency"), seed, eligible=nb("tax"))
    out = fx.fault_chain(out, "total_amount", _money_chain("negative", "commas", "currency"), seed,
                         eligible=nb("total_amount"))
    return out.select(*ORDER_FEED_COLUMNS, "line_no")


def dirty_part_feed(feed: DataFrame, seed: int) -> DataFrame:
    out = fx.fault_chain(feed, "unit_price", _money_chain("negative", "commas", "currency"), seed)
    out = fx.fault_chain(out, "quantity", [fx.Fault("zero", ZERO_QUANTITY_RATE, fx.zero)], seed)
    return fx.fault_chain(out, "line_total", _money_chain("commas", "currency"), seed)


def dirty_service_feed(feed: DataFrame, seed: int) -> DataFrame:
    out = feed
    for c in ["labor_cost", "parts_cost", "line_total"]:
        out = fx.fault_chain(out, c, _money_chain("commas", "currency"), seed)
    return out


def lines_as_feed_text(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Stored order lines as feed text, numbered in (order, line) order."""
    numbered = number_rows(lines.select("line_item_id", *columns), "order_id", tiebreak=["line_item_id"],
                           out="line_no", size=lines.count())
    return numbered.select(*[F.col(c).cast("string").alias(c) for c in columns], "line_no")


def headers_as_feed_text(headers: DataFrame) -> DataFrame:
    """Stored order headers as feed text, numbered by their ids."""
    return number_rows(orders_as_feed_text(headers).withColumn(
        "__id", F.col("order_id").cast("bigint")), "__id", out="line_no", size=headers.count()).drop("__id")


def inject_faults(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The curated orders as a header feed dirtied by every fault chain.

    The dirty parts and service line feeds are written alongside.
    """
    lake = SalesLake(spark, source_dir)
    out = new_run_dir(spark, "dirty-feeds")
    run_concurrently({
        "parts": lambda: dirty_part_feed(lines_as_feed_text(
            stage(lake.curated("sales_order_parts"), "curated-lines"), PART_FEED_COLUMNS), seed).write.parquet(f"{out}/order_part_feed"),
        "services": lambda: dirty_service_feed(lines_as_feed_text(
            stage(lake.curated("sales_order_services"), "curated-lines"), SERVICE_FEED_COLUMNS), seed).write.parquet(
            f"{out}/order_service_feed")})
    return dirty_header_feed(headers_as_feed_text(stage(lake.curated("sales_order"), "curated-orders")), seed)


def generate_order_feed(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED,
                        delivery: str | None = None) -> DataFrame:
    """Generate as many orders as the order table holds, write them as three
    dirty CSV feeds and a manifest of the clean batch; returns the header
    feed read back from its CSV.

    ``delivery`` is a new folder for all of them, which ``profile_issues``,
    ``infer_column_types`` and ``reconcile_manifest`` can read.
    """
    lake = SalesLake(spark, source_dir)
    customers, parts, services = _catalogs(lake)
    n = lake.raw("sales_order").count()
    headers, part_lines, service_lines = gen.generate_orders(
        spark, n, customers, parts, services, gen.OrderSettings(seed=seed))
    out = delivery or new_run_dir(spark, "order-feed")
    folders = dict(zip(("orders", "parts", "services"), DELIVERY_FOLDERS.values()))
    # The clean batch is stored once; the manifest and the dirty feeds read it.
    generated = {"orders": headers, "parts": part_lines, "services": service_lines}
    run_concurrently({n: (lambda n=n: generated[n].write.parquet(f"{out}/clean/{n}")) for n in generated})
    clean = {n: spark.read.schema(df.schema).parquet(f"{out}/clean/{n}") for n, df in generated.items()}
    run_concurrently({
        "manifest": lambda: write_manifest(
            manifest_row(clean["orders"], clean["parts"], clean["services"]), f"{out}/manifest",
            files=folders),
        "orders": lambda: write_csv_text(dirty_header_feed(headers_as_feed_text(clean["orders"]), seed),
                                         f"{out}/{folders['orders']}"),
        "parts": lambda: write_csv_text(
            dirty_part_feed(lines_as_feed_text(clean["parts"], PART_FEED_COLUMNS), seed),
            f"{out}/{folders['parts']}"),
        "services": lambda: write_csv_text(
            dirty_service_feed(lines_as_feed_text(clean["services"], SERVICE_FEED_COLUMNS), seed),
            f"{out}/{folders['services']}"),
    })
    text = read_csv_text(spark, f"{out}/{folders['orders']}", ORDER_FEED_COLUMNS + ["line_no"])
    return text.withColumn("line_no", F.col("line_no").cast("bigint"))


# --------------------------------------------------------------------------
# Single fault kinds over the delivered order feed


def inject_missing(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Blank chosen order-feed columns at their configured rates."""
    out = SalesLake(spark, source_dir).raw("order_feed")
    for column, rate in MISSING_RATES.items():
        out = fx.fault_chain(out, column, [fx.Fault("missing", rate, fx.blank)], seed)
    return out


def inject_bad_dates(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace some non-blank order dates with malformed date text."""
    feed = SalesLake(spark, source_dir).raw("order_feed")
    out = fx.fault_chain(feed, "order_date", [fx.Fault("malformed", BAD_DATE_RATE, fx.bad_date)], seed,
                         eligible=fx.not_blank("order_date"), kind="__kind")
    return out.select("line_no", "order_date", F.col("__kind").isNotNull().alias("malformed"))


def inject_padding(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pad some non-blank customer ids with spaces."""
    feed = SalesLake(spark, source_dir).raw("order_feed")
    out = fx.fault_chain(feed, "customer_id", [fx.Fault("padding", PADDING_RATE, fx.pad)], seed,
                         eligible=fx.not_blank("customer_id"), kind="__kind")
    return out.select("line_no", "customer_id", F.col("__kind").isNotNull().alias("padded"))


def inject_amount_formats(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Negate some amounts and write others with commas or a dollar sign."""
    out = SalesLake(spark, source_dir).raw("order_feed")
    readable = lambda c: fx.amount_value(F.col(c)).isNotNull()
    out = fx.fault_chain(out, "subtotal", _money_chain("negative", "commas", "currency"), seed,
                         eligible=readable("subtotal"))
    out = fx.fault_chain(out, "tax", _money_chain("commas", "currency"), seed, eligible=readable("tax"))
    out = fx.fault_chain(out, "total_amount", _money_chain("negative", "commas", "currency"), seed,
                         eligible=readable("total_amount"))
    return out.select("line_no", "subtotal", "tax", "total_amount")


def inject_zero_quantity(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Zero some parts-line quantities, keeping their totals."""
    feed = SalesLake(spark, source_dir).raw("order_part_feed")
    out = fx.fault_chain(feed, "quantity", [fx.Fault("zero", ZERO_QUANTITY_RATE, fx.zero)], seed,
                         kind="__kind")
    return out.select("line_no", "quantity", "line_total", F.col("__kind").isNotNull().alias("zeroed"))


def inject_duplicate_keys(spark: SparkSession, source_dir: str, rate: float = DUPLICATE_KEY_RATE,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Make a few headers reuse the id of an earlier unaltered header."""
    feed = SalesLake(spark, source_dir).raw("order_feed")
    return fx.reuse_earlier_ids(feed, rate, seed).select(
        "line_no", "original_order_id", "order_id", "altered")


def inject_date_outliers(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Move some order dates to midnights up to a year outside the range."""
    feed = SalesLake(spark, source_dir).raw("order_feed")
    out = fx.fault_chain(feed, "order_date", [
        fx.Fault("future", FUTURE_DATE_RATE, fx.shifted_midnight(RANGE_END, 1)),
        fx.Fault("past", PAST_DATE_RATE, fx.shifted_midnight(RANGE_START, -1))], seed, kind="kind")
    return out.select("line_no", "order_date", "kind")
