"""CSV order feeds and the customer feed: cleansing, numbering and loading."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.model import CURATION_SPECS, raw_columns
from shoplake.operators import cleanse, invoices, loading
from shoplake.operators.curate import run_timestamp
from shoplake.operators.numbering import number_rows
from shoplake.plans.lake import DEFAULT_RUN_TS, SalesLake
from shoplake.session import new_run_dir, run_concurrently, stage
from shoplake.sources.tables import register_table
from shoplake.sources.text import read_csv_feed

log = logging.getLogger(__name__)

DEFAULT_SAMPLE_SIZE = 1150
DEFAULT_SEED = 20240607

ORDER_TABLE_COLUMNS = ["order_id", "customer_id", "order_date", "invoice_number", "payment_method",
                       "subtotal", "tax", "total_amount", "order_type", "status", "notes",
                       "created_at", "updated_at"]


def write_cleansed(df: DataFrame, out_dir: str) -> dict[str, int]:
    """Write a cleansed feed once, split into clean and quarantined folders.

    The write is partitioned by the ``quarantined`` flag, so the clean table
    (``quarantined=false``) and the quarantine table with its issues
    (``quarantined=true``) come out of one pass; the line counts are observed
    during that pass.
    """
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("read"),
                         F.count_if("quarantined").alias("quarantined"))
    counted.write.mode("errorifexists").partitionBy("quarantined").parquet(out_dir)
    got = obs.get
    return {"read": got["read"], "clean": got["read"] - got["quarantined"],
            "quarantined": got["quarantined"]}


def _cleanse_job(spark: SparkSession, typed: DataFrame, label: str) -> DataFrame:
    out = new_run_dir(spark, label)
    counts = write_cleansed(typed, out)
    log.info("%s: %d lines read, %d clean, %d quarantined", label, counts["read"], counts["clean"],
             counts["quarantined"])
    return spark.read.schema(typed.schema).parquet(out).select(*typed.columns)


def feed_lines(spark: SparkSession, source_dir: str, table: str, csv_path: str | None = None) -> DataFrame:
    """The lines of a feed: from its CSV file or folder if given, else from the stored table."""
    if csv_path is None:
        return SalesLake(spark, source_dir).raw(table)
    return read_csv_feed(spark, csv_path, [c for c in raw_columns(table) if c != "line_no"])


def cleanse_order_feed(spark: SparkSession, source_dir: str, csv_path: str | None = None) -> DataFrame:
    """Every order-feed line typed, with its fault codes and quarantine flag.

    Clean lines and quarantined lines are written to their own tables.
    """
    typed = cleanse.typed_order_feed(feed_lines(spark, source_dir, "order_feed", csv_path))
    return _cleanse_job(spark, typed, "order-feed")


def cleanse_part_feed(spark: SparkSession, source_dir: str, csv_path: str | None = None) -> DataFrame:
    """Every parts-line feed line typed, with its fault codes."""
    typed = cleanse.typed_part_feed(feed_lines(spark, source_dir, "order_part_feed", csv_path))
    return _cleanse_job(spark, typed, "part-feed")


def cleanse_service_feed(spark: SparkSession, source_dir: str, csv_path: str | None = None) -> DataFrame:
    """Every service-line feed line typed, with its fault codes."""
    typed = cleanse.typed_service_feed(feed_lines(spark, source_dir, "order_service_feed", csv_path))
    return _cleanse_job(spark, typed, "service-feed")


def cleanse_customer_feed(spark: SparkSession, source_dir: str, csv_path: str | None = None) -> DataFrame:
    """Every customer-feed line trimmed, with the faults that keep it out of the customer table.

    Whether a customer is already stored isn't judged here.
    """
    feed = feed_lines(spark, source_dir, "customer_feed", csv_path)
    return _cleanse_job(spark, cleanse.typed_customer_feed(feed, loading.CUSTOMER_LENGTH_LIMITS), "customer-feed")


def feed_counts(typed: dict[str, DataFrame]) -> DataFrame:
    """(feed_name, lines, clean, quarantined) per cleansed feed, one pass each."""
    parts = [df.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("quarantined")).alias("clean"),
                    F.count_if("quarantined").alias("quarantined")).select(F.lit(name).alias("feed_name"), "*")
             for name, df in typed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines read, clean and quarantined in each of the three order feeds."""
    lake = SalesLake(spark, source_dir)
    return feed_counts({
        "order_feed": cleanse.typed_order_feed(lake.raw("order_feed")),
        "order_part_feed": cleanse.typed_part_feed(lake.raw("order_part_feed")),
        "order_service_feed": cleanse.typed_service_feed(lake.raw("order_service_feed"))})


def headers_with_defaults(clean: DataFrame, run_ts) -> DataFrame:
    """Clean feed headers shaped as order rows.

    Columns the feed carries keep their values, an explicit NULL included;
    only the omitted ones get the table's defaults (notes NULL, created_at
    and updated_at the load time).
    """
    ts = run_timestamp(run_ts)
    return clean.select("line_no", *[c for c in ORDER_TABLE_COLUMNS[:10]],
                        F.lit(None).cast("string").alias("notes"),
                        ts.alias("created_at"), ts.alias("updated_at"))


def apply_defaults(spark: SparkSession, source_dir: str,
                   run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Clean order-feed headers with the order table's defaults for omitted columns."""
    typed = cleanse.typed_order_feed(SalesLake(spark, source_dir).raw("order_feed"))
    return headers_with_defaults(typed.filter(~F.col("quarantined")), run_ts)


def max_invoice_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest invoice sequence per invoice year over the raw order headers."""
    return invoices.max_invoice_by_year(SalesLake(spark, source_dir).raw("sales_order"))


def invoice_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of invoice numbers that no raw order header of their year uses."""
    return invoices.unused_numbers(invoices.used_numbers(SalesLake(spark, source_dir).raw("sales_order")))


def assign_invoice_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice numbers for dated feed lines, continuing each year's sequence."""
    lake = SalesLake(spark, source_dir)
    lines = cleanse.typed_order_feed(lake.raw("order_feed")).filter(
        F.col("order_date").isNotNull()).select("line_no", "order_date")
    used = invoices.max_invoice_by_year(lake.raw("sales_order"))
    return invoices.assign_invoices(lines, used).select("line_no", "invoice_number")


def next_ids(lines: DataFrame, stored: DataFrame, stored_key: str, out: str,
             order: str = "line_no") -> DataFrame:
    """Gapless ids for ``lines`` by ``order``, after the highest stored id."""
    top = stored.agg(F.coalesce(F.max(stored_key), F.lit(0)).cast("bigint")).scalar()
    return number_rows(lines, order, out=out, offset=top, materialize=True)


def assign_line_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line ids for the parts-line feed after the stored lines' highest id."""
    lake = SalesLake(spark, source_dir)
    feed = lake.raw("order_part_feed").select("line_no", "order_id")
    return next_ids(feed, lake.raw("sales_order_parts"), "line_item_id", "line_item_id").select(
        "line_no", "order_id", "line_item_id")


def customer_table(stored: DataFrame, path: str | None) -> str:
    """The folder of the customer table: ``path``, or a new copy of the stored customers."""
    if path is None:
        path = new_run_dir(stored.sparkSession, "customers")
        stored.write.parquet(path)
    return path


def append_customers(rows: DataFrame, table_path: str) -> int:
    """Append customer rows to the customer table at ``table_path``; returns
    how many were written, counted while writing."""
    obs = Observation()
    rows.observe(obs, F.count(F.lit(1)).alias("inserted")).drop("line_no").write.mode(
        "append").parquet(table_path)
    return obs.get["inserted"]


def insert_new_customers(spark: SparkSession, source_dir: str,
                         run_ts: dt.datetime | str = DEFAULT_RUN_TS, table_path: str | None = None,
                         csv_path: str | None = None) -> DataFrame:
    """Customer-feed lines whose email is new, as customer rows with new ids.

    The rows are appended to the customer table at ``table_path``, or to a new
    copy of the stored customers, which is then registered as
    ``loaded_customers``.  Inserted and skipped counts come from that write and
    the feed's line count.
    """
    lake = SalesLake(spark, source_dir)
    feed = feed_lines(spark, source_dir, "customer_feed", csv_path)
    rows = stage(loading.as_customer_rows(loading.choose_new_customers(feed, lake.raw("customers")),
                                          run_timestamp(run_ts)), "new-customers")
    path = customer_table(lake.raw("customers"), table_path)
    inserted = append_customers(rows, path)
    register_table(spark, "loaded_customers", path)
    log.info("customer feed: %d inserted, %d skipped", inserted, feed.count() - inserted)
    return rows


def sample_customers_exact(spark: SparkSession, source_dir: str, n: int = DEFAULT_SAMPLE_SIZE,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` customer-feed lines drawn uniformly without replacement."""
    return loading.sample_exact(SalesLake(spark, source_dir).raw("customer_feed"), n, seed)


def load_customers(spark: SparkSession, source_dir: str, n: int = DEFAULT_SAMPLE_SIZE,
                   seed: int = DEFAULT_SEED, run_ts: dt.datetime | str = DEFAULT_RUN_TS,
                   table_path: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Sample the customer feed and insert the chosen lines whose email is new.

    One row per chosen line with its outcome; inserted lines get new ids
    above every stored id and are appended to the customer table, as in
    ``insert_new_customers``.
    """
    lake = SalesLake(spark, source_dir)
    chosen = stage(loading.sample_exact(feed_lines(spark, source_dir, "customer_feed", csv_path), n, seed),
                   "customer-sample")
    inserted = stage(loading.choose_new_customers(chosen, lake.raw("customers")), "new-customers")
    path = customer_table(lake.raw("customers"), table_path)
    count = append_customers(loading.as_customer_rows(inserted, run_timestamp(run_ts)), path)
    register_table(spark, "loaded_customers", path)
    log.info("customer sample of %d: %d inserted, %d skipped", n, count, n - count)
    return (chosen.select("line_no", "email")
            .join(inserted.select("line_no", "customer_id"), "line_no", "left")
            .withColumn("outcome", F.when(F.col("customer_id").isNotNull(), "inserted")
                        .otherwise("skipped"))
            .select("line_no", "email", "outcome", "customer_id"))


# DuckDB statements of the feed jobs over the raw tables.

_TYPED_ORDER_FEED_CTE = r"""
WITH t AS (
  SELECT line_no,
    nullif(trim(order_id, ' ' || chr(9)), '') AS order_id, nullif(trim(customer_id, ' ' || chr(9)), '') AS customer_id,
    nullif(trim(order_date, ' ' || chr(9)), '') AS order_date, nullif(trim(invoice_number, ' ' || chr(9)), '') AS invoice_number,
    nullif(trim(payment_method, ' ' || chr(9)), '') AS payment_method, nullif(trim(subtotal, ' ' || chr(9)), '') AS subtotal,
    nullif(trim(tax, ' ' || chr(9)), '') AS tax, nullif(trim(total_amount, ' ' || chr(9)), '') AS total_amount,
    nullif(trim(order_type, ' ' || chr(9)), '') AS order_type, nullif(trim(status, ' ' || chr(9)), '') AS status
  FROM order_feed),
p AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(order_id, '-?[0-9]+') THEN TRY_CAST(order_id AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(customer_id, '-?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_date,
    invoice_number, payment_method,
    CASE WHEN regexp_full_match(replace(replace(subtotal, '$', ''), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(replace(replace(subtotal, '$', ''), ',', '') AS DECIMAL(12,2)) END AS subtotal,
    CASE WHEN regexp_full_match(replace(replace(tax, '$', ''), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(replace(replace(tax, '$', ''), ',', '') AS DECIMAL(12,2)) END AS tax,
    CASE WHEN regexp_full_match(replace(replace(total_amount, '$', ''), ',', ''), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(replace(replace(total_amount, '$', ''), ',', '') AS DECIMAL(12,2)) END AS total_amount,
    order_type, status,
    order_id IS NULL AS m_order_id, customer_id IS NULL AS m_customer_id, order_date IS NULL AS m_order_date,
    invoice_number IS NULL AS m_invoice_number, payment_method IS NULL AS m_payment_method,
    subtotal IS NULL AS m_subtotal, tax IS NULL AS m_tax, total_amount IS NULL AS m_total_amount
  FROM t),
firsts AS (SELECT order_id, min(line_no) AS first_line FROM p WHERE order_id IS NOT NULL GROUP BY order_id),
typed AS (
  SELECT p.*, list_sort(list_filter([
      CASE WHEN m_customer_id THEN 'missing_customer_id' END,
      CASE WHEN m_order_date THEN 'missing_order_date' END,
      CASE WHEN m_invoice_number THEN 'missing_invoice_number' END,
      CASE WHEN m_payment_method THEN 'missing_payment_method' END,
      CASE WHEN m_subtotal THEN 'missing_subtotal' END,
      CASE WHEN m_tax THEN 'missing_tax' END,
      CASE WHEN m_total_amount THEN 'missing_total_amount' END,
      CASE WHEN NOT m_order_id AND p.order_id IS NULL THEN 'bad_order_id' END,
      CASE WHEN NOT m_customer_id AND customer_id IS NULL THEN 'bad_customer_id' END,
      CASE WHEN NOT m_order_date AND order_date IS NULL THEN 'bad_order_date' END,
      CASE WHEN NOT m_subtotal AND subtotal IS NULL THEN 'bad_subtotal' END,
      CASE WHEN NOT m_tax AND tax IS NULL THEN 'bad_tax' END,
      CASE WHEN NOT m_total_amount AND total_amount IS NULL THEN 'bad_total_amount' END,
      CASE WHEN subtotal < 0 THEN 'negative_subtotal' END,
      CASE WHEN tax < 0 THEN 'negative_tax' END,
      CASE WHEN total_amount < 0 THEN 'negative_total_amount' END,
      CASE WHEN order_date >= TIMESTAMP '2025-01-01 00:00:00' THEN 'future_date' END,
      CASE WHEN order_date < TIMESTAMP '2021-06-07 00:00:00' THEN 'past_date' END,
      CASE WHEN line_no > first_line THEN 'duplicate_order_id' END], lambda x: x IS NOT NULL)) AS issues
  FROM p LEFT JOIN firsts f ON f.order_id = p.order_id),
cleansed AS (
  SELECT line_no, order_id, customer_id, order_date, invoice_number, payment_method, subtotal, tax,
    total_amount, order_type, status, issues,
    len(list_filter(issues, lambda x: x NOT IN ('missing_payment_method', 'missing_subtotal', 'missing_tax'))) > 0 AS quarantined
  FROM typed)
"""

CLEANSE_ORDER_FEED_SQL = _TYPED_ORDER_FEED_CTE + "SELECT * FROM cleansed"

APPLY_DEFAULTS_SQL = _TYPED_ORDER_FEED_CTE + f"""
SELECT line_no, order_id, customer_id, order_date, invoice_number, payment_method, subtotal, tax,
  total_amount, order_type, status, CAST(NULL AS VARCHAR) AS notes,
  TIMESTAMP '{DEFAULT_RUN_TS}' AS created_at, TIMESTAMP '{DEFAULT_RUN_TS}' AS updated_at
FROM cleansed WHERE NOT quarantined
"""

MAX_INVOICE_BY_YEAR_SQL = r"""
SELECT CAST(regexp_extract(invoice_number, '^INV-([0-9]{4})-([0-9]+)$', 1) AS INTEGER) AS year,
       CAST(max(TRY_CAST(regexp_extract(invoice_number, '^INV-([0-9]{4})-([0-9]+)$', 2) AS DECIMAL(38,0))) AS BIGINT) AS max_seq
FROM sales_order WHERE regexp_full_match(invoice_number, 'INV-[0-9]{4}-[0-9]+')
GROUP BY 1
"""

INVOICE_GAPS_SQL = r"""
WITH used AS (
  SELECT DISTINCT CAST(regexp_extract(invoice_number, '^INV-([0-9]{4})-([0-9]+)$', 1) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(invoice_number, '^INV-([0-9]{4})-([0-9]+)$', 2) AS BIGINT) AS seq
  FROM sales_order WHERE regexp_full_match(invoice_number, 'INV-[0-9]{4}-[0-9]+')),
followed AS (
  SELECT year, seq, lag(seq, 1, 0) OVER (PARTITION BY year ORDER BY seq) AS previous FROM used WHERE seq > 0)
SELECT year, previous + 1 AS first_seq, seq - 1 AS last_seq, seq - previous - 1 AS missing
FROM followed WHERE seq > previous + 1
"""

ASSIGN_INVOICE_NUMBERS_SQL = _TYPED_ORDER_FEED_CTE + r""",
used AS (""" + MAX_INVOICE_BY_YEAR_SQL + r"""),
numbered AS (
  SELECT line_no, year(order_date) AS year,
         row_number() OVER (PARTITION BY year(order_date) ORDER BY line_no) AS n
  FROM cleansed WHERE order_date IS NOT NULL)
SELECT line_no, printf('INV-%04d-%06d', n.year, coalesce(u.max_seq, 0) + n) AS invoice_number
FROM numbered n LEFT JOIN used u ON u.year = n.year
"""

ASSIGN_LINE_IDS_SQL = """
SELECT line_no, order_id,
  (SELECT coalesce(max(line_item_id), 0) FROM sales_order_parts) + row_number() OVER (ORDER BY line_no) AS line_item_id
FROM order_part_feed
"""

_AMOUNT_SQL = r"""CASE WHEN regexp_full_match(replace(replace(nullif(trim({c}, ' ' || chr(9)), ''), '$', ''), ',', ''), '-?[0-9]+(\.[0-9]{{1,2}})?')
         THEN TRY_CAST(replace(replace(nullif(trim({c}, ' ' || chr(9)), ''), '$', ''), ',', '') AS {t}) END"""
_INT_SQL = r"""CASE WHEN regexp_full_match(nullif(trim({c}, ' ' || chr(9)), ''), '-?[0-9]+')
         THEN TRY_CAST(nullif(trim({c}, ' ' || chr(9)), '') AS {t}) END"""
_TEXT_SQL = "nullif(trim({c}, ' ' || chr(9)), '')"

CLEANSE_PART_FEED_SQL = f"""
WITH typed AS (
  SELECT line_no, {_INT_SQL.format(c='order_id', t='BIGINT')} AS order_id,
    {_TEXT_SQL.format(c='sku')} AS sku, {_TEXT_SQL.format(c='part_description')} AS part_description,
    {_INT_SQL.format(c='quantity', t='INTEGER')} AS quantity,
    {_AMOUNT_SQL.format(c='unit_price', t='DECIMAL(10,2)')} AS unit_price,
    {_AMOUNT_SQL.format(c='line_total', t='DECIMAL(12,2)')} AS line_total
  FROM order_part_feed),
marked AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'bad_order_id' END, CASE WHEN quantity IS NULL THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'bad_unit_price' END, CASE WHEN line_total IS NULL THEN 'bad_line_total' END,
    CASE WHEN quantity <= 0 THEN 'zero_quantity' END,
    CASE WHEN unit_price < 0 THEN 'negative_unit_price' END,
    CASE WHEN line_total < 0 THEN 'negative_line_total' END], lambda x: x IS NOT NULL)) AS issues
  FROM typed)
SELECT *, len(issues) > 0 AS quarantined FROM marked
"""

CLEANSE_SERVICE_FEED_SQL = f"""
WITH typed AS (
  SELECT line_no, {_INT_SQL.format(c='order_id', t='BIGINT')} AS order_id,
    {_TEXT_SQL.format(c='serviceid')} AS serviceid,
    {_TEXT_SQL.format(c='service_description')} AS service_description,
    {_INT_SQL.format(c='quantity', t='INTEGER')} AS quantity,
    {_INT_SQL.format(c='labor_minutes', t='INTEGER')} AS labor_minutes,
    {_AMOUNT_SQL.format(c='labor_cost', t='DECIMAL(10,2)')} AS labor_cost,
    {_AMOUNT_SQL.format(c='parts_cost', t='DECIMAL(10,2)')} AS parts_cost,
    {_AMOUNT_SQL.format(c='line_total', t='DECIMAL(12,2)')} AS line_total,
    {_INT_SQL.format(c='vehicle_id', t='INTEGER')} AS vehicle_id,
    {_INT_SQL.format(c='technician_id', t='INTEGER')} AS technician_id,
    {_TEXT_SQL.format(c='service_status')} AS service_status
  FROM order_service_feed),
marked AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN order_id IS NULL THEN 'bad_order_id' END, CASE WHEN quantity IS NULL THEN 'bad_quantity' END,
    CASE WHEN labor_minutes IS NULL THEN 'bad_labor_minutes' END,
    CASE WHEN labor_cost IS NULL THEN 'bad_labor_cost' END, CASE WHEN line_total IS NULL THEN 'bad_line_total' END,
    CASE WHEN quantity <= 0 THEN 'zero_quantity' END,
    CASE WHEN labor_cost < 0 THEN 'negative_labor_cost' END,
    CASE WHEN parts_cost < 0 THEN 'negative_parts_cost' END,
    CASE WHEN line_total < 0 THEN 'negative_line_total' END], lambda x: x IS NOT NULL)) AS issues
  FROM typed)
SELECT *, len(issues) > 0 AS quarantined FROM marked
"""

CLEANSE_CUSTOMER_FEED_SQL = f"""
WITH typed AS (
  SELECT line_no, {_TEXT_SQL.format(c='first_name')} AS first_name, {_TEXT_SQL.format(c='last_name')} AS last_name,
    lower({_TEXT_SQL.format(c='email')}) AS email, {_TEXT_SQL.format(c='phone')} AS phone,
    {_TEXT_SQL.format(c='address')} AS address, {_TEXT_SQL.format(c='city')} AS city,
    {_TEXT_SQL.format(c='state')} AS state, {_TEXT_SQL.format(c='zip')} AS zip_code
  FROM customer_feed),
marked AS (
  SELECT *, list_filter([
    CASE WHEN first_name IS NULL THEN 'missing_first_name' END, CASE WHEN last_name IS NULL THEN 'missing_last_name' END,
    CASE WHEN email IS NULL THEN 'missing_email' END,
    CASE WHEN len(email) - len(replace(email, '@', '')) <> 1 OR email LIKE '@%' OR email LIKE '%@'
           OR contains(email, ' ') OR contains(email, chr(9)) THEN 'bad_email' END,
    CASE WHEN length(first_name) > 100 THEN 'too_long_first_name' END,
    CASE WHEN length(last_name) > 100 THEN 'too_long_last_name' END,
    CASE WHEN length(city) > 100 THEN 'too_long_city' END, CASE WHEN length(email) > 200 THEN 'too_long_email' END,
    CASE WHEN length(phone) > 50 THEN 'too_long_phone' END, CASE WHEN length(state) > 50 THEN 'too_long_state' END,
    CASE WHEN length(address) > 300 THEN 'too_long_address' END,
    CASE WHEN length(zip_code) > 20 THEN 'too_long_zip_code' END], lambda x: x IS NOT NULL) AS faults
  FROM typed),
firsts AS (SELECT email, min(line_no) AS first_line FROM marked WHERE len(faults) = 0 GROUP BY email),
listed AS (
  SELECT m.* EXCLUDE (faults), list_sort(CASE WHEN line_no > first_line THEN list_append(faults, 'duplicate_email')
                                              ELSE faults END) AS issues
  FROM marked m LEFT JOIN firsts f ON f.email = m.email)
SELECT *, len(issues) > 0 AS quarantined FROM listed
"""

INSERT_NEW_CUSTOMERS_SQL = f"""
WITH ok AS (
  SELECT * FROM customer_feed
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
    AND coalesce(length(first_name) <= 100, true) AND coalesce(length(last_name) <= 100, true)
    AND coalesce(length(city) <= 100, true) AND coalesce(length(email) <= 200, true)
    AND coalesce(length(phone) <= 50, true) AND coalesce(length(address) <= 300, true)
    AND coalesce(length(state) <= 50, true) AND coalesce(length(zip) <= 20, true)
    AND email NOT IN (SELECT email FROM customers WHERE email IS NOT NULL)),
winners AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY email ORDER BY line_no) = 1)
SELECT line_no,
  (SELECT coalesce(max(customer_id), 0) FROM customers) + row_number() OVER (ORDER BY line_no) AS customer_id,
  first_name, last_name, email, phone, address, city, state, zip AS zip_code,
  TIMESTAMP '{DEFAULT_RUN_TS}' AS created_at
FROM winners
"""


# --------------------------------------------------------------------------
# Loading the cleansed feeds into the curated order tables

PART_LINE_COLUMNS = ["line_item_id", "order_id", "part_id", "sku", "part_description", "quantity",
                     "unit_price", "line_total", "created_at"]
SERVICE_LINE_COLUMNS = ["line_item_id", "order_id", "serviceid", "service_description", "quantity",
                        "labor_minutes", "labor_cost", "parts_cost", "line_total", "vehicle_id",
                        "technician_id", "service_status", "created_at"]


def feed_rows_for_tables(order_feed: DataFrame, part_feed: DataFrame, service_feed: DataFrame,
                         stored_orders: DataFrame, stored_parts: DataFrame, stored_services: DataFrame,
                         run_ts) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean feed lines shaped as rows of the three order tables.

    Headers that curation would drop are left out first, so that they use no
    numbers and load no lines.  The others get new order ids after the stored
    ones (by line_no) and new invoice numbers continuing each year's stored
    sequence; feed ids and invoices are the feed's own numbering and are not
    kept.  Lines follow their header's new id.
    Line ids continue after the stored ones.  Omitted columns get defaults.
    """
    ts = run_timestamp(run_ts)
    heads = headers_with_defaults(cleanse.typed_order_feed(order_feed).filter(~F.col("quarantined")), run_ts)
    heads = heads.filter(CURATION_SPECS["sales_order"].keep())
    heads = next_ids(heads.withColumnRenamed("order_id", "feed_order_id"), stored_orders, "order_id", "order_id")
    heads = invoices.assign_invoices(heads.drop("invoice_number"), invoices.max_invoice_by_year(stored_orders))
    id_map = heads.select("feed_order_id", "order_id")
    heads = heads.select(*ORDER_TABLE_COLUMNS)

    def lines(typed: DataFrame, stored: DataFrame, columns: list[str], defaults: dict) -> DataFrame:
        clean = (typed.filter(~F.col("quarantined")).withColumnRenamed("order_id", "feed_order_id")
                 .join(id_map, "feed_order_id"))
        numbered = next_ids(clean, stored, "line_item_id", "line_item_id")
        return numbered.withColumns(defaults).select(*columns)

    done = run_concurrently({
        "parts": lambda: lines(cleanse.typed_part_feed(part_feed), stored_parts, PART_LINE_COLUMNS,
                               {"part_id": F.lit(None).cast("int"), "created_at": ts}),
        "services": lambda: lines(cleanse.typed_service_feed(service_feed), stored_services,
                                  SERVICE_LINE_COLUMNS, {"created_at": ts})})
    return heads, done["parts"], done["services"]


def ingest_order_feed(spark: SparkSession, source_dir: str,
                      run_ts: dt.datetime | str = DEFAULT_RUN_TS) -> DataFrame:
    """Load the three cleansed feeds into the curated order tables.

    The stored snapshot is curated, the feed rows are curated with the same
    rules and upserted on top, and the three tables are written to new
    folders and registered.  Returns the order headers that came from the
    feed, as stored in the new curated order table.
    """
    from shoplake.operators.curate import curate, upsert
    from shoplake.sources.tables import write_table

    lake = SalesLake(spark, source_dir)
    stored = {t: lake.raw(t) for t in ["sales_order", "sales_order_parts", "sales_order_services"]}
    heads, parts, services = feed_rows_for_tables(
        lake.raw("order_feed"), lake.raw("order_part_feed"), lake.raw("order_service_feed"),
        stored["sales_order"], stored["sales_order_parts"], stored["sales_order_services"], run_ts)
    out = new_run_dir(spark, "ingested")
    batches = {"sales_order": heads, "sales_order_parts": parts, "sales_order_services": services}

    def load(table: str) -> None:
        spec = CURATION_SPECS[table]
        merged = upsert(lake.curated(table), curate(batches[table], spec, run_ts), spec.key)
        write_table(merged, f"{out}/{table}", spec.partition_by, sort_by=spec.key)

    run_concurrently({t: (lambda t=t: load(t)) for t in batches})
    for table in batches:
        register_table(spark, table, f"{out}/{table}", CURATION_SPECS[table].partition_by)
    curated = spark.table("sales_order")
    return curated.join(heads.select("order_id"), "order_id", "left_semi").select(
        *lake.curated("sales_order").columns)

FEED_LOAD_COUNTS_SQL = (
    "SELECT 'order_feed' AS feed_name, COUNT(*) AS lines, count_if(NOT quarantined) AS clean, "
    "count_if(quarantined) AS quarantined FROM (" + CLEANSE_ORDER_FEED_SQL + ")\nUNION ALL "
    "SELECT 'order_part_feed', COUNT(*), count_if(NOT quarantined), count_if(quarantined) FROM ("
    + CLEANSE_PART_FEED_SQL + ")\nUNION ALL "
    "SELECT 'order_service_feed', COUNT(*), count_if(NOT quarantined), count_if(quarantined) FROM ("
    + CLEANSE_SERVICE_FEED_SQL + ")\n")
