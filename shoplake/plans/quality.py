"""Data-quality reports over the raw tables and the order feeds."""

from __future__ import annotations

import logging
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.dates import parse_timestamp_strict
from shoplake.functions.money import parse_integer, parse_money
from shoplake.functions.text import is_blank
from shoplake.model import raw_columns
from shoplake.operators import quality as q
from shoplake.operators.faults import DATA_QUALITY_RATES
from shoplake.plans.lake import SalesLake
from shoplake.plans.reports import amount_stat_columns
from shoplake.session import new_run_dir, stage
from shoplake.sources.snapshots import raw_path, read_parquet
from shoplake.sources.text import read_csv_text

log = logging.getLogger(__name__)

# --------------------------------------------------------------------------
# Row constraints of the source tables (a rule names what breaks it).

ORDER_RULES = {
    "customer_id_null": lambda: F.col("customer_id").isNull(),
    "order_date_null": lambda: F.col("order_date").isNull(),
    "invoice_number_null": lambda: F.col("invoice_number").isNull(),
    "total_amount_null": lambda: F.col("total_amount").isNull(),
    "order_type_invalid": lambda: ~F.col("order_type").isin("Parts", "Service", "Mixed"),
    "invoice_number_too_long": lambda: q.too_long("invoice_number", 50),
    "payment_method_too_long": lambda: q.too_long("payment_method", 50),
    "status_too_long": lambda: q.too_long("status", 50),
    "order_type_too_long": lambda: q.too_long("order_type", 20),
}

PART_LINE_RULES = {
    "order_id_null": lambda: F.col("order_id").isNull(),
    "quantity_null": lambda: F.col("quantity").isNull(),
    "unit_price_null": lambda: F.col("unit_price").isNull(),
    "line_total_null": lambda: F.col("line_total").isNull(),
    "quantity_not_positive": lambda: F.col("quantity") <= 0,
    "sku_too_long": lambda: q.too_long("sku", 50),
    "part_description_too_long": lambda: q.too_long("part_description", 200),
}

SERVICE_LINE_RULES = {
    "order_id_null": lambda: F.col("order_id").isNull(),
    "serviceid_null": lambda: F.col("serviceid").isNull(),
    "labor_minutes_null": lambda: F.col("labor_minutes").isNull(),
    "labor_cost_null": lambda: F.col("labor_cost").isNull(),
    "line_total_null": lambda: F.col("line_total").isNull(),
    "quantity_not_positive": lambda: F.col("quantity") <= 0,
    "serviceid_too_long": lambda: q.too_long("serviceid", 50),
    "service_status_too_long": lambda: q.too_long("service_status", 50),
    "service_description_too_long": lambda: q.too_long("service_description", 200),
}


def _rules(rules) -> dict:
    return {name: make() for name, make in rules.items()}


def quarantine(spark: SparkSession, failing: DataFrame, rules, label: str) -> dict[str, int]:
    """Write failing rows with their reasons to a new quarantine folder and
    return the number of failures per rule, counted over what was written."""
    path = new_run_dir(spark, label)
    failing.write.parquet(path)
    per_rule = q.failures_per_rule(spark.read.parquet(path), list(rules))
    return {r["rule"]: r["failures"] for r in per_rule.collect()}


def check_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order headers breaking the source's row constraints, with reasons."""
    raw = SalesLake(spark, source_dir).raw("sales_order")
    failing = q.failing_rows(raw, _rules(ORDER_RULES))
    log.info("order headers: %s", quarantine(spark, failing, ORDER_RULES, "order-quarantine"))
    return failing.select("order_id", "updated_at", "violations")


def check_line_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw parts and service lines breaking the source's row constraints."""
    lake = SalesLake(spark, source_dir)
    failing = []
    for table, rules in (("sales_order_parts", PART_LINE_RULES), ("sales_order_services", SERVICE_LINE_RULES)):
        # Whole rows are kept: line ids repeat, so an id alone doesn't lead back to the row.
        rows = q.failing_rows(lake.raw(table), _rules(rules))
        log.info("%s: %s", table, quarantine(spark, rows, rules, f"{table}-quarantine"))
        failing.append(rows.select(F.lit(table).alias("table_name"), "line_item_id", "violations"))
    return failing[0].unionByName(failing[1])


def rule_failure_counts(orders: DataFrame, parts: DataFrame, services: DataFrame) -> DataFrame:
    """(table_name, rule, failures) for every row rule of the three order tables.

    One aggregate per table counts all of its rules in a single pass; rules
    nobody breaks are listed with 0.
    """
    def per_table(df: DataFrame, table: str, rules) -> DataFrame:
        made = _rules(rules)
        agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in made.items()])
        stack = ", ".join(f"'{table}', '{name}', `{name}`" for name in made)
        return agg.selectExpr(f"stack({len(made)}, {stack}) AS (table_name, rule, failures)")
    return reduce(DataFrame.unionByName, [
        per_table(orders, "sales_order", ORDER_RULES),
        per_table(parts, "sales_order_parts", PART_LINE_RULES),
        per_table(services, "sales_order_services", SERVICE_LINE_RULES)])


def rule_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many raw order headers, parts lines and service lines break each row rule."""
    lake = SalesLake(spark, source_dir)
    return rule_failure_counts(lake.raw("sales_order"), lake.raw("sales_order_parts"),
                               lake.raw("sales_order_services"))


# Declared primary and unique keys of the source tables.
DECLARED_KEYS = [
    ("sales_order", ["order_id"]), ("sales_order", ["invoice_number"]),
    ("customers", ["customer_id"]), ("customers", ["email"]),
    ("auto_parts", ["sku"]), ("service", ["serviceid"]),
    ("service_parts", ["service_part_id"]), ("service_parts", ["serviceid", "sku"]),
    ("sales_order_parts", ["line_item_id"]), ("sales_order_services", ["line_item_id"]),
]


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of declared keys that more than one raw row holds."""
    lake = SalesLake(spark, source_dir)
    parts = [q.duplicate_keys(lake.raw(t), t, keys) for t, keys in DECLARED_KEYS]
    return reduce(DataFrame.unionByName, parts)


# Links of the sales model, child to parent, enforced or not by the source.
REFERENCES = [
    ("sales_order_parts", "order_id", "sales_order", "order_id"),
    ("sales_order_services", "order_id", "sales_order", "order_id"),
    ("sales_order_services", "serviceid", "service", "serviceid"),
    ("service_parts", "serviceid", "service", "serviceid"),
    ("service_parts", "sku", "auto_parts", "sku"),
    ("sales_order_parts", "sku", "auto_parts", "sku"),
    ("sales_order", "customer_id", "customers", "customer_id"),
]


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child values naming no parent row, per link."""
    lake = SalesLake(spark, source_dir)
    parts = [q.orphans(lake.raw(ct), ct, cc, lake.raw(pt), pc) for ct, cc, pt, pc in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------
# Fault profile of the order feeds and the manifest of expected issues.

# Configured fault rates of the generated feeds (issue -> probability).
EXPECTED_ISSUE_RATES = {
    "missing_customer_ids": Decimal("0.007"),
    "missing_order_dates": Decimal("0.0002"),
    "missing_tax": Decimal("0.001"),
    "invalid_dates": Decimal("0.0008"),
    "duplicate_order_ids": Decimal("0.0001"),
    "future_dates": Decimal("0.001"),
    "past_dates": Decimal("0.0008"),
}

PROFILE_ISSUES = [
    "missing_customer_ids", "missing_order_dates", "missing_tax", "missing_invoice_numbers",
    "missing_payment_methods", "missing_subtotals", "padded_customer_ids", "invalid_dates",
    "future_dates", "past_dates", "duplicate_order_ids", "formatted_numbers",
    "currency_symbols", "negative_amounts", "zero_quantities",
]


def _sum_if(cols, pred) -> F.Column:
    return reduce(lambda a, b: a + b, [F.count_if(pred(F.col(c))) for c in cols])


def issue_profile(orders: DataFrame, parts: DataFrame, services: DataFrame) -> DataFrame:
    """Occurrences of each fault class in the three feeds: 15 (issue, count) rows.

    Each feed is scanned once with all of its counters in one aggregate.
    """
    date = F.col("order_date")
    valid = parse_timestamp_strict(date)
    o = orders.agg(
        F.count_if(is_blank("customer_id")).alias("missing_customer_ids"),
        F.count_if(is_blank("order_date")).alias("missing_order_dates"),
        F.count_if(is_blank("tax")).alias("missing_tax"),
        F.count_if(is_blank("invoice_number")).alias("missing_invoice_numbers"),
        F.count_if(is_blank("payment_method")).alias("missing_payment_methods"),
        F.count_if(is_blank("subtotal")).alias("missing_subtotals"),
        F.count_if(~is_blank("customer_id") & (F.col("customer_id") != F.regexp_replace(
            "customer_id", r"^\s+|\s+$", ""))).alias("padded_customer_ids"),
        F.count_if(~is_blank("order_date") & valid.isNull()).alias("invalid_dates"),
        F.count_if(valid >= F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).alias("future_dates"),
        F.count_if(valid < F.lit("2021-06-07 00:00:00").cast("timestamp_ntz")).alias("past_dates"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("duplicate_order_ids"),
        _sum_if(["subtotal", "tax", "total_amount"], lambda c: c.contains(",")).alias("o_commas"),
        _sum_if(["subtotal", "tax", "total_amount"], lambda c: c.contains("$")).alias("o_dollars"),
        _sum_if(["subtotal", "total_amount"], lambda c: c.startswith("-")).alias("o_negative"))
    p = parts.agg(
        _sum_if(["unit_price", "line_total"], lambda c: c.contains(",")).alias("p_commas"),
        _sum_if(["unit_price", "line_total"], lambda c: c.contains("$")).alias("p_dollars"),
        _sum_if(["unit_price"], lambda c: c.startswith("-")).alias("p_negative"),
        F.count_if(parse_integer("quantity", "bigint") == 0).alias("zero_quantities"))
    s = services.agg(
        _sum_if(["labor_cost", "parts_cost", "line_total"], lambda c: c.contains(",")).alias("s_commas"),
        _sum_if(["labor_cost", "parts_cost", "line_total"], lambda c: c.contains("$")).alias("s_dollars"))
    p_row = p.select(F.struct("*")).scalar()
    s_row = s.select(F.struct("*")).scalar()
    wide = (o.select("*", *[p_row.getField(c).alias(c) for c in p.columns],
                     *[s_row.getField(c).alias(c) for c in s.columns])
            .withColumn("formatted_numbers", F.col("o_commas") + F.col("p_commas") + F.col("s_commas"))
            .withColumn("currency_symbols", F.col("o_dollars") + F.col("p_dollars") + F.col("s_dollars"))
            .withColumn("negative_amounts", F.col("o_negative") + F.col("p_negative")))
    stack = ", ".join(f"'{i}', CAST(`{i}` AS BIGINT)" for i in PROFILE_ISSUES)
    return wide.selectExpr(f"stack({len(PROFILE_ISSUES)}, {stack}) AS (issue, count)")


# Folders of a delivery, which holds the three feeds as CSV and their manifest.
DELIVERY_FOLDERS = {"order_feed": "sales_orders", "order_part_feed": "sales_order_parts",
                    "order_service_feed": "sales_order_services"}


def feed_text(spark: SparkSession, source_dir: str | None, table: str, delivery: str | None = None) -> DataFrame:
    """The lines of an order feed as text: from the folder of a delivery if given, else from the stored table."""
    if delivery is None:
        return SalesLake(spark, source_dir).raw(table)
    return read_csv_text(spark, f"{delivery.rstrip('/')}/{DELIVERY_FOLDERS[table]}", raw_columns(table))


def profile_issues(spark: SparkSession, source_dir: str | None, delivery: str | None = None) -> DataFrame:
    """Counts of each fault class actually present in the three order feeds, stored or delivered as CSV."""
    return issue_profile(*(feed_text(spark, source_dir, t, delivery) for t in DELIVERY_FOLDERS))


def expected_issue_counts(total: F.Column, rates: dict[str, Decimal] = EXPECTED_ISSUE_RATES) -> F.Column:
    """Map of issue -> floor(total x rate), in exact decimal arithmetic."""
    entries = []
    for issue, rate in rates.items():
        entries += [F.lit(issue), F.floor(total.cast("decimal(20,0)") * F.lit(rate)).cast("bigint")]
    return F.create_map(*entries)


def manifest_row(orders: DataFrame, parts: DataFrame, services: DataFrame,
                 rates: dict[str, Decimal] = EXPECTED_ISSUE_RATES) -> DataFrame:
    """The one-row manifest: counts, type mix, revenue statistics, expected issues."""
    # The type mix is a handful of rows, gathered into one map.
    by_type = (orders.filter(F.col("order_type").isNotNull()).groupBy("order_type")
               .agg(F.count(F.lit(1)).alias("n"))
               .agg(F.map_from_entries(F.collect_list(F.struct("order_type", "n")))).scalar())
    row = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        parts.agg(F.count(F.lit(1))).scalar().alias("parts_line_items"),
        services.agg(F.count(F.lit(1))).scalar().alias("service_line_items"),
        F.coalesce(by_type, F.create_map().cast("map<string,bigint>")).alias("orders_by_type"),
        *amount_stat_columns())
    return row.withColumn("expected_issues", expected_issue_counts(F.col("total_orders"), rates))


def build_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validation manifest over the curated order tables.

    Also written as one JSON document with the settings, rates and file
    names alongside the counts.
    """
    lake = SalesLake(spark, source_dir)
    row = stage(manifest_row(lake.curated("sales_order"), lake.curated("sales_order_parts"),
                             lake.curated("sales_order_services")), "manifest-row")
    write_manifest(row, new_run_dir(spark, "manifest"), files={
        "orders": "sales_order", "parts": "sales_order_parts", "services": "sales_order_services"})
    return row


def _float_map(values: dict) -> F.Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(float(v)))])


def write_manifest(row: DataFrame, path: str, files: dict[str, str],
                   rates: dict[str, Decimal] = EXPECTED_ISSUE_RATES,
                   type_shares: dict[str, float] | None = None) -> None:
    """Write the manifest row as a single JSON document.

    Besides the counts, type mix, revenue statistics and expected issues it
    records the settings: order type shares, date range, tax rate, every
    configured fault rate (missing values, invalid data, edge cases), the
    rates behind the expected issues, and the feed file names.
    """
    shares = type_shares or {"Parts": 0.82, "Service": 0.09, "Mixed": 0.09}
    settings = F.struct(
        F.col("total_orders"), _float_map(shares).alias("order_type_distribution"),
        F.struct(F.lit("2021-06-07").alias("start"), F.lit("2024-12-31").alias("end")).alias("date_range"),
        F.lit(0.08).alias("tax_rate"))
    quality_rates = F.struct(*[_float_map(v).alias(k) for k, v in DATA_QUALITY_RATES.items()])
    file_map = F.create_map(*[x for k, v in files.items() for x in (F.lit(k), F.lit(v))])
    doc = row.select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss").alias("generation_timestamp"),
        settings.alias("configuration"),
        quality_rates.alias("data_quality_parameters"),
        _float_map(rates).alias("issue_rates"),
        F.struct("total_orders", "parts_line_items", "service_line_items",
                 "orders_by_type").alias("expected_counts"),
        F.col("expected_issues"),
        F.struct("total_revenue", "avg_order_value", "min_order", "max_order").alias("revenue_statistics"),
        file_map.alias("files"))
    doc.coalesce(1).write.mode("errorifexists").json(path)


def read_manifest_issues(spark: SparkSession, path: str) -> DataFrame:
    """(issue, rate, expected) rows from a manifest JSON document."""
    doc = spark.read.option("multiLine", True).json(path)
    exp = doc.select(F.explode(F.from_json(F.to_json("expected_issues"), "map<string,bigint>"))
                     .alias("issue", "expected"))
    rates = doc.select(F.explode(F.from_json(F.to_json("issue_rates"), "map<string,double>"))
                       .alias("issue", "rate"))
    return exp.join(rates, "issue", "full")


def reconcile(expected: DataFrame, actual: DataFrame, lines: DataFrame) -> DataFrame:
    """Expected against actual issue counts with a binomial tolerance.

    within = |actual - expected| <= 3 sqrt(N rate (1 - rate)) + 1, N the
    number of order-feed lines.  Issues missing on one side count 0.  An issue
    without a rate is listed, but has nothing to be tested against.
    """
    both = expected.join(actual, "issue", "full").withColumn("__n", lines.agg(F.count(F.lit(1))).scalar())
    rate = F.col("rate").cast("double")
    bound = F.lit(3.0) * F.sqrt(F.col("__n") * rate * (F.lit(1.0) - rate)) + F.lit(1.0)
    expected_n = F.coalesce("expected", F.lit(0)).cast("bigint")
    actual_n = F.coalesce("count", F.lit(0)).cast("bigint")
    return both.select("issue", rate.alias("rate"), expected_n.alias("expected"), actual_n.alias("actual"),
                       (F.abs(actual_n - expected_n) <= bound).alias("within"))


def reconcile_manifest(spark: SparkSession, source_dir: str | None, delivery: str | None = None) -> DataFrame:
    """Fault counts found in the feeds against the counts the manifest expects.

    A delivery, as ``generate_order_feed`` writes it, brings its manifest.  For
    the stored feeds one is written as a JSON document and read back.
    """
    orders, parts, services = (feed_text(spark, source_dir, t, delivery) for t in DELIVERY_FOLDERS)
    if delivery is None:
        path = new_run_dir(spark, "feed-manifest")
        write_manifest(manifest_row(orders.withColumn("total_amount", parse_money("total_amount", 12, 2)), parts, services),
                       path, files={"orders": "order_feed", "parts": "order_part_feed", "services": "order_service_feed"})
    else:
        path = f"{delivery.rstrip('/')}/manifest"
    return reconcile(read_manifest_issues(spark, path), issue_profile(orders, parts, services), orders)


# --------------------------------------------------------------------------
# Schema discovery

CANDIDATE_TYPES = ["int", "bigint", "decimal(12,2)", "timestamp", "string"]
_DECIMAL_12_2 = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def conforms(c: F.Column, candidate: str) -> F.Column:
    """True when the (untrimmed) text value fits ``candidate``."""
    if candidate in ("int", "bigint"):
        return c.rlike(r"^-?[0-9]+\z") & c.try_cast(candidate).isNotNull()
    if candidate == "decimal(12,2)":
        return c.rlike(_DECIMAL_12_2)
    if candidate == "timestamp":
        return parse_timestamp_strict(c).isNotNull()
    return F.lit(True)


def column_type_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column and candidate type: values, conforming values, chosen.

    All counters come from one aggregate over the table.
    """
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs.append(F.count(v).alias(f"{c}::nn"))
        for i, t in enumerate(CANDIDATE_TYPES):
            aggs.append(F.count_if(v.isNotNull() & conforms(v, t)).alias(f"{c}::{i}"))
    wide = df.agg(*aggs)
    rows = [f"'{c}', '{t}', {i}, `{c}::nn`, `{c}::{i}`"
            for c in columns for i, t in enumerate(CANDIDATE_TYPES)]
    long = wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, candidate_type, pos, non_null, conforming)")
    first_fit = (long.filter(F.col("conforming") == F.col("non_null"))
                 .groupBy("column_name").agg(F.min("pos").alias("__first")))
    return (long.join(first_fit, "column_name", "left")
            .withColumn("chosen", F.coalesce(F.col("pos") == F.col("__first"), F.lit(False)))
            .select("column_name", "candidate_type", F.col("non_null").cast("bigint"),
                    F.col("conforming").cast("bigint"), "chosen"))


def infer_column_types(spark: SparkSession, source_dir: str | None, delivery: str | None = None) -> DataFrame:
    """The narrowest type each text column of the order feed, stored or delivered as CSV, fits."""
    feed = feed_text(spark, source_dir, "order_feed", delivery)
    return column_type_profile(feed, [c for c in feed.columns if c != "line_no"])


def schema_changes(spark: SparkSession, left: StructType, right: StructType) -> DataFrame:
    """Added, removed, changed and unchanged columns between two schemas."""
    lt = {f.name: f.dataType.simpleString() for f in left.fields}
    rt = {f.name: f.dataType.simpleString() for f in right.fields}
    names = list(lt) + [n for n in rt if n not in lt]
    rows = []
    for n in names:
        a, b = lt.get(n), rt.get(n)
        change = ("added" if a is None else "removed" if b is None
                  else "same" if a == b else "changed")
        rows.append((n, a, b, change))
    return spark.createDataFrame(
        rows, "column_name string, left_type string, right_type string, change string")


def combine_drifted(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both tables in one: every column of either, NULL where absent, and
    columns whose types differ carried as text."""
    lt = dict(left.dtypes)
    rt = dict(right.dtypes)
    changed = [c for c in lt if c in rt and lt[c] != rt[c]]
    as_text = lambda df: df.withColumns({c: F.col(c).cast("string") for c in changed})
    return as_text(left).unionByName(as_text(right), allowMissingColumns=True)


def schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema changes between the order snapshot and the order feed.

    The two tables are also combined into one without losing a column.
    """
    # As the files have them, not as this library declares them.
    left, right = (read_parquet(spark, raw_path(source_dir, t)) for t in ("sales_order", "order_feed"))
    path = new_run_dir(spark, "order-drift")
    combine_drifted(left, right).write.parquet(path)
    return schema_changes(spark, left.schema, right.schema)


# DuckDB statements of the checks over the raw tables.

CHECK_ORDER_ROWS_SQL = """
SELECT order_id, updated_at, violations FROM (
  SELECT order_id, updated_at, list_sort(list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
    CASE WHEN order_date IS NULL THEN 'order_date_null' END,
    CASE WHEN invoice_number IS NULL THEN 'invoice_number_null' END,
    CASE WHEN total_amount IS NULL THEN 'total_amount_null' END,
    CASE WHEN order_type NOT IN ('Parts', 'Service', 'Mixed') THEN 'order_type_invalid' END,
    CASE WHEN length(invoice_number) > 50 THEN 'invoice_number_too_long' END,
    CASE WHEN length(payment_method) > 50 THEN 'payment_method_too_long' END,
    CASE WHEN length(status) > 50 THEN 'status_too_long' END,
    CASE WHEN length(order_type) > 20 THEN 'order_type_too_long' END], lambda x: x IS NOT NULL)) AS violations
  FROM sales_order) WHERE len(violations) > 0
"""

CHECK_LINE_ROWS_SQL = """
SELECT * FROM (
  SELECT 'sales_order_parts' AS table_name, line_item_id, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN quantity IS NULL THEN 'quantity_null' END,
    CASE WHEN unit_price IS NULL THEN 'unit_price_null' END,
    CASE WHEN line_total IS NULL THEN 'line_total_null' END,
    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN length(sku) > 50 THEN 'sku_too_long' END,
    CASE WHEN length(part_description) > 200 THEN 'part_description_too_long' END], lambda x: x IS NOT NULL)) AS violations
  FROM sales_order_parts
  UNION ALL
  SELECT 'sales_order_services', line_item_id, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN serviceid IS NULL THEN 'serviceid_null' END,
    CASE WHEN labor_minutes IS NULL THEN 'labor_minutes_null' END,
    CASE WHEN labor_cost IS NULL THEN 'labor_cost_null' END,
    CASE WHEN line_total IS NULL THEN 'line_total_null' END,
    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN length(serviceid) > 50 THEN 'serviceid_too_long' END,
    CASE WHEN length(service_status) > 50 THEN 'service_status_too_long' END,
    CASE WHEN length(service_description) > 200 THEN 'service_description_too_long' END], lambda x: x IS NOT NULL))
  FROM sales_order_services) WHERE len(violations) > 0
"""

CHECK_UNIQUE_SQL = """
SELECT 'sales_order' AS table_name, 'order_id' AS key_columns, CAST(order_id AS VARCHAR) AS key_value, COUNT(*) AS row_count
  FROM sales_order WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'sales_order', 'invoice_number', invoice_number, COUNT(*)
  FROM sales_order WHERE invoice_number IS NOT NULL GROUP BY invoice_number HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*)
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', 'email', email, COUNT(*)
  FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'auto_parts', 'sku', sku, COUNT(*)
  FROM auto_parts WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1
UNION ALL SELECT 'service', 'serviceid', serviceid, COUNT(*)
  FROM service WHERE serviceid IS NOT NULL GROUP BY serviceid HAVING COUNT(*) > 1
UNION ALL SELECT 'service_parts', 'service_part_id', CAST(service_part_id AS VARCHAR), COUNT(*)
  FROM service_parts WHERE service_part_id IS NOT NULL GROUP BY service_part_id HAVING COUNT(*) > 1
UNION ALL SELECT 'service_parts', 'serviceid,sku', serviceid || '|' || sku, COUNT(*)
  FROM service_parts WHERE serviceid IS NOT NULL AND sku IS NOT NULL GROUP BY serviceid, sku HAVING COUNT(*) > 1
UNION ALL SELECT 'sales_order_parts', 'line_item_id', CAST(line_item_id AS VARCHAR), COUNT(*)
  FROM sales_order_parts WHERE line_item_id IS NOT NULL GROUP BY line_item_id HAVING COUNT(*) > 1
UNION ALL SELECT 'sales_order_services', 'line_item_id', CAST(line_item_id AS VARCHAR), COUNT(*)
  FROM sales_order_services WHERE line_item_id IS NOT NULL GROUP BY line_item_id HAVING COUNT(*) > 1
"""

CHECK_REFERENCES_SQL = """
SELECT 'sales_order_parts.order_id' AS link, CAST(order_id AS VARCHAR) AS key_value, COUNT(*) AS child_rows
  FROM sales_order_parts WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'sales_order_services.order_id', CAST(order_id AS VARCHAR), COUNT(*)
  FROM sales_order_services WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'sales_order_services.serviceid', serviceid, COUNT(*)
  FROM sales_order_services WHERE serviceid IS NOT NULL AND serviceid NOT IN (SELECT serviceid FROM service WHERE serviceid IS NOT NULL) GROUP BY serviceid
UNION ALL SELECT 'service_parts.serviceid', serviceid, COUNT(*)
  FROM service_parts WHERE serviceid IS NOT NULL AND serviceid NOT IN (SELECT serviceid FROM service WHERE serviceid IS NOT NULL) GROUP BY serviceid
UNION ALL SELECT 'service_parts.sku', sku, COUNT(*)
  FROM service_parts WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM auto_parts WHERE sku IS NOT NULL) GROUP BY sku
UNION ALL SELECT 'sales_order_parts.sku', sku, COUNT(*)
  FROM sales_order_parts WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM auto_parts WHERE sku IS NOT NULL) GROUP BY sku
UNION ALL SELECT 'sales_order.customer_id', CAST(customer_id AS VARCHAR), COUNT(*)
  FROM sales_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
"""

_BLANK = "({c} IS NULL OR trim(regexp_replace({c}, '\\s', ' ', 'g')) = '')"
_VALID_DATE = ("(CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
               "THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END)")

PROFILE_ISSUES_SQL = f"""
WITH o AS (
  SELECT
    count_if({_BLANK.format(c='customer_id')}) AS missing_customer_ids,
    count_if({_BLANK.format(c='order_date')}) AS missing_order_dates,
    count_if({_BLANK.format(c='tax')}) AS missing_tax,
    count_if({_BLANK.format(c='invoice_number')}) AS missing_invoice_numbers,
    count_if({_BLANK.format(c='payment_method')}) AS missing_payment_methods,
    count_if({_BLANK.format(c='subtotal')}) AS missing_subtotals,
    count_if(NOT {_BLANK.format(c='customer_id')} AND customer_id <> regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS padded_customer_ids,
    count_if(NOT {_BLANK.format(c='order_date')} AND {_VALID_DATE.format()} IS NULL) AS invalid_dates,
    count_if({_VALID_DATE.format()} >= TIMESTAMP '2025-01-01 00:00:00') AS future_dates,
    count_if({_VALID_DATE.format()} < TIMESTAMP '2021-06-07 00:00:00') AS past_dates,
    COUNT(*) - COUNT(DISTINCT order_id) AS duplicate_order_ids,
    count_if(contains(subtotal, ',')) + count_if(contains(tax, ',')) + count_if(contains(total_amount, ',')) AS oc,
    count_if(contains(subtotal, '$')) + count_if(contains(tax, '$')) + count_if(contains(total_amount, '$')) AS od,
    count_if(starts_with(subtotal, '-')) + count_if(starts_with(total_amount, '-')) AS onn
  FROM order_feed),
p AS (
  SELECT count_if(contains(unit_price, ',')) + count_if(contains(line_total, ',')) AS pc,
         count_if(contains(unit_price, '$')) + count_if(contains(line_total, '$')) AS pd,
         count_if(starts_with(unit_price, '-')) AS pn,
         count_if(CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9)), '-?[0-9]+')
                       THEN TRY_CAST(trim(quantity, ' ' || chr(9)) AS BIGINT) END = 0) AS zero_quantities
  FROM order_part_feed),
s AS (
  SELECT count_if(contains(labor_cost, ',')) + count_if(contains(parts_cost, ',')) + count_if(contains(line_total, ',')) AS sc,
         count_if(contains(labor_cost, '$')) + count_if(contains(parts_cost, '$')) + count_if(contains(line_total, '$')) AS sd
  FROM order_service_feed)
SELECT issue, CAST(count AS BIGINT) AS count FROM (
  UNPIVOT (SELECT missing_customer_ids, missing_order_dates, missing_tax, missing_invoice_numbers,
                  missing_payment_methods, missing_subtotals, padded_customer_ids, invalid_dates,
                  future_dates, past_dates, duplicate_order_ids, oc + pc + sc AS formatted_numbers,
                  od + pd + sd AS currency_symbols, onn + pn AS negative_amounts, zero_quantities
           FROM o, p, s)
  ON COLUMNS(*) INTO NAME issue VALUE count)
"""

RULE_FAILURES_SQL = """
SELECT * FROM (UNPIVOT (
  SELECT 'sales_order' AS table_name,
    count_if(customer_id IS NULL) AS customer_id_null, count_if(order_date IS NULL) AS order_date_null,
    count_if(invoice_number IS NULL) AS invoice_number_null, count_if(total_amount IS NULL) AS total_amount_null,
    count_if(order_type NOT IN ('Parts', 'Service', 'Mixed')) AS order_type_invalid,
    count_if(length(invoice_number) > 50) AS invoice_number_too_long,
    count_if(length(payment_method) > 50) AS payment_method_too_long,
    count_if(length(status) > 50) AS status_too_long, count_if(length(order_type) > 20) AS order_type_too_long
  FROM sales_order) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE failures)
UNION ALL
SELECT * FROM (UNPIVOT (
  SELECT 'sales_order_parts' AS table_name,
    count_if(order_id IS NULL) AS order_id_null, count_if(quantity IS NULL) AS quantity_null,
    count_if(unit_price IS NULL) AS unit_price_null, count_if(line_total IS NULL) AS line_total_null,
    count_if(quantity <= 0) AS quantity_not_positive, count_if(length(sku) > 50) AS sku_too_long,
    count_if(length(part_description) > 200) AS part_description_too_long
  FROM sales_order_parts) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE failures)
UNION ALL
SELECT * FROM (UNPIVOT (
  SELECT 'sales_order_services' AS table_name,
    count_if(order_id IS NULL) AS order_id_null, count_if(serviceid IS NULL) AS serviceid_null,
    count_if(labor_minutes IS NULL) AS labor_minutes_null, count_if(labor_cost IS NULL) AS labor_cost_null,
    count_if(line_total IS NULL) AS line_total_null, count_if(quantity <= 0) AS quantity_not_positive,
    count_if(length(serviceid) > 50) AS serviceid_too_long,
    count_if(length(service_status) > 50) AS service_status_too_long,
    count_if(length(service_description) > 200) AS service_description_too_long
  FROM sales_order_services) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME rule VALUE failures)
"""
