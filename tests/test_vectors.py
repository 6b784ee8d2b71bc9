"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.dates import parse_timestamp_strict
from shoplake.functions.money import parse_amount, parse_integer, parse_money
from shoplake.model import CURATION_SPECS, raw_schema
from shoplake.operators.curate import curate, upsert, upsert_newest_wins
from shoplake.operators.invoices import assign_invoices, max_invoice_by_year
from shoplake.plans.reports import order_line_totals, order_summary, services_with_parts

T = dt.datetime(2024, 1, 1)


def test_money_text(spark):
    # Made-up currency text, including deliberately malformed values.
    df = spark.createDataFrame([("$12.50",), ("1,234.56",), ("-3.00",), ("",), (None,), (" $85 ",),
                                ("-$40.00",), ("12.345",), ("abc",), ("$1,2,3",)], "s string")
    got = [r.v for r in df.select(parse_money("s").alias("v")).collect()]
    assert got == [Decimal("12.50"), Decimal("1234.56"), Decimal("-3.00"), None, None, Decimal("85.00"),
                   Decimal("-40.00"), Decimal("12.35"), None, Decimal("123.00")]


def test_feed_amounts_and_integers_are_strict(spark):
    # Made-up feed values, some deliberately malformed.
    df = spark.createDataFrame([("12.5",), ("12.345",), (" 7\t",), ("1e3",), ("$-5.00",), ("--1",), ("99999999999999999999",)],
                               "s string")
    rows = df.select(parse_amount("s").alias("a"), parse_integer("s", "bigint").alias("i")).collect()
    assert [r.a for r in rows] == [Decimal("12.50"), None, Decimal("7.00"), None, Decimal("-5.00"), None, None]
    assert [r.i for r in rows] == [None, None, 7, None, None, None, None]


def test_strict_dates(spark):
    # Made-up date texts; the first six are deliberately invalid.
    texts = ["2024-13-45 00:00:00", "2024-02-30 00:00:00", "invalid-date", "2024-6-7 25:99:99", "2024/06/15",
             "06-15-2024", "2024-02-29 23:59:59", "2024-12-31 23:59:59", " 2024-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_timestamp_strict("s").alias("t")).collect()]
    assert got[:6] == [None] * 6
    assert got[6] == dt.datetime(2024, 2, 29, 23, 59, 59) and got[7] == dt.datetime(2024, 12, 31, 23, 59, 59)
    assert got[8] is None


def test_padded_ids_trim_to_the_id(spark):
    from shoplake.operators.cleanse import typed_order_feed
    # Made-up feed lines whose customer id is deliberately padded.
    pads = [" 7", "7 ", " 7 ", "  7  ", "\t7"]
    rows = [(str(i), p, "2024-01-01 00:00:00", "INV-2024-000001", "Cash", "1.00", "0.08", "1.08", "Parts",
             "Completed", i) for i, p in enumerate(pads, 1)]
    feed = spark.createDataFrame(rows, raw_schema("order_feed"))
    assert [r.customer_id for r in typed_order_feed(feed).orderBy("line_no").collect()] == [7] * 5


def test_invoice_numbers_continue_per_year(spark):
    stored = spark.createDataFrame([("INV-2024-000041",), ("INV-2025-001",), ("INV-2022-abc",), (None,),
                                    ("INV-2021-999999",)], "invoice_number string")
    used = max_invoice_by_year(stored)
    assert sorted((r.year, r.max_seq) for r in used.collect()) == [(2021, 999999), (2024, 41), (2025, 1)]
    lines = spark.createDataFrame([(1, dt.datetime(2023, 5, 1)), (2, dt.datetime(2024, 5, 1)),
                                   (3, dt.datetime(2025, 5, 1)), (4, dt.datetime(2021, 7, 1))],
                                  "line_no long, order_date timestamp_ntz")
    got = {r.line_no: r.invoice_number for r in assign_invoices(lines, used).collect()}
    assert got == {1: "INV-2023-000001", 2: "INV-2024-000042", 3: "INV-2025-000002", 4: "INV-2021-1000000"}


def test_summary_counts_distinct_lines_without_fanout(spark):
    orders = curate(spark.createDataFrame(
        [(1, 5, T, "INV-2024-000001", "Cash", Decimal("1"), Decimal("0"), Decimal("1"), "Mixed", "Completed",
          None, T, T),
         (2, 5, T, "INV-2024-000002", "Cash", Decimal("1"), Decimal("0"), Decimal("1"), None, "Completed",
          None, T, T)], raw_schema("sales_order")), CURATION_SPECS["sales_order"], T)
    parts = spark.createDataFrame([(i, 1) for i in (10, 11, 12)], "line_item_id long, order_id long")
    services = spark.createDataFrame([(20, 1), (21, 1), (22, 99)], "line_item_id long, order_id long")
    got = {r.order_id: (r.parts_line_items, r.service_line_items)
           for r in order_summary(orders, parts, services).collect()}
    assert got == {1: (3, 2), 2: (0, 0)}


def test_service_without_parts(spark):
    svc = spark.createDataFrame([("S1", "Oil", "Fluids", 30, Decimal("45.00")),
                                 ("S2", "Brakes", None, None, Decimal("0.00"))],
                                "serviceid string, service string, category string, labor_minutes int, labor_cost decimal(10,2)")
    maps = spark.createDataFrame([(1, "S1", "A", 2), (2, "S1", "B", 3), (3, "S9", "C", 1)],
                                 "service_part_id long, serviceid string, sku string, quantity int")
    got = {r.serviceid: (r.parts_count, r.total_parts_quantity) for r in services_with_parts(svc, maps).collect()}
    assert got == {"S1": (2, 5), "S2": (0, None)}


def test_tax_example(spark):
    parts = spark.createDataFrame([(1, Decimal("59.97"))], "order_id long, line_total decimal(12,2)")
    services = spark.createDataFrame([(2, Decimal("135.00"))], "order_id long, line_total decimal(12,2)")
    got = {r.order_id: (r.subtotal, r.tax, r.total_amount) for r in order_line_totals(parts, services).collect()}
    assert got == {1: (Decimal("59.97"), Decimal("4.80"), Decimal("64.77")),
                   2: (Decimal("135.00"), Decimal("10.80"), Decimal("145.80"))}


def test_newest_failing_row_drops_key(spark):
    # Made-up order versions: the newer one carries a refund total.
    older, newer = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, 5, T, "INV-1", "Cash", None, None, Decimal("10.00"), "Parts", "Completed", None, T, older),
            (1, 5, T, "INV-1", "Cash", None, None, Decimal("-5.00"), "Parts", "Refunded", None, T, newer),
            (2, 5, T, "INV-2", "Cash", None, None, Decimal("3.00"), "Parts", "Completed", None, T, None),
            (2, 5, T, "INV-2", "Cash", None, None, Decimal("3.00"), "Parts", "Completed", None, T, None)]
    out = curate(spark.createDataFrame(rows, raw_schema("sales_order")), CURATION_SPECS["sales_order"], T)
    assert [r.order_id for r in out.collect()] == [2]


def test_partition_defaults_and_catalog_rules(spark):
    cust = spark.createDataFrame([(1, "A", "B", "a@x", None, None, None, None, None, T),
                                  (2, "", "", "", None, None, None, "tx", None, T)], raw_schema("customers"))
    got = {r.customer_id: (r.state, r.state_partition)
           for r in curate(cust, CURATION_SPECS["customers"], T).collect()}
    assert got == {1: (None, "UNKNOWN"), 2: ("tx", "tx")}
    parts = spark.createDataFrame([("P1", "n", None, None, None, Decimal("0.00")),
                                   ("P2", "n", None, None, "Acme ", Decimal("1.00"))], raw_schema("auto_parts"))
    got = {r.sku: r.vendor_partition for r in curate(parts, CURATION_SPECS["auto_parts"], T).collect()}
    assert got == {"P2": "Acme "}
    svc = spark.createDataFrame([("S1", "a", None, 1, "$0.00"), ("S2", "b", "x", 1, "-$1.00"),
                                 ("S3", "c", "x", 1, "n/a")], raw_schema("service"))
    got = {r.serviceid: r.labor_cost for r in curate(svc, CURATION_SPECS["service"], T).collect()}
    assert got == {"S1": Decimal("0.00")}


def test_null_quantity_passes_check_but_not_curation(spark):
    from shoplake.operators.quality import failing_rows
    from shoplake.plans.quality import SERVICE_LINE_RULES
    row = [(1, 1, "S1", "d", None, 30, Decimal("1.00"), None, Decimal("2.00"), None, None, None, T)]
    lines = spark.createDataFrame(row, raw_schema("sales_order_services"))
    rules = {k: v() for k, v in SERVICE_LINE_RULES.items()}
    assert failing_rows(lines, rules).count() == 0
    assert curate(lines, CURATION_SPECS["sales_order_services"], T).count() == 0


def test_upsert_modes(spark):
    schema = "k long, v long, ts timestamp_ntz"
    stored = spark.createDataFrame([(1, 2, dt.datetime(2024, 2, 1)), (2, 1, None), (3, 1, T)], schema)
    batch = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1)), (2, 9, T), (4, 1, T), (3, 7, T)], schema)
    plain = {r.k: r.v for r in upsert(stored, batch, ["k"]).collect()}
    assert plain == {1: 1, 2: 9, 3: 7, 4: 1}
    newest = {r.k: r.v for r in upsert_newest_wins(stored, batch, ["k"], "ts").collect()}
    assert newest == {1: 2, 2: 9, 3: 7, 4: 1}
    keyless = spark.createDataFrame([(None, 5, T)], schema)
    both = upsert_newest_wins(stored.unionByName(keyless), batch.unionByName(keyless), ["k"], "ts")
    assert both.columns == stored.columns and both.where("k IS NULL AND v = 5").count() == 2
    again = upsert(upsert(stored, batch, ["k"]), batch, ["k"])
    assert sorted(again.collect()) == sorted(upsert(stored, batch, ["k"]).collect())


def test_insert_if_absent(spark):
    from shoplake.operators.loading import choose_new_customers
    stored = spark.createDataFrame([(3, "a")], "customer_id long, email string")
    # Made-up prospective customers for the test.
    lines = spark.createDataFrame(
        [(1, "N", "M", "a"), (2, "N", "M", "b"), (3, "N", "M", "b"), (4, "N", "M", "A"), (5, None, "M", "c"),
         (6, "N", "M", "x" * 201), (7, "", "", "c")],
        "line_no long, first_name string, last_name string, email string")
    for c in ["phone", "address", "city", "state", "zip"]:
        lines = lines.withColumn(c, F.lit(None).cast("string"))
    got = [(r.line_no, r.customer_id) for r in choose_new_customers(lines, stored).orderBy("line_no").collect()]
    assert got == [(2, 4), (4, 5), (7, 6)]


def _plan(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_hot_key_is_limited_before_the_shuffle(spark):
    from shoplake.operators.keys import latest_by_key
    # Made-up rows: key 0 holds a third of them.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        (F.col("id") * 7 % 1000).alias("v"), F.col("id").alias("id")).repartition(8)
    out = latest_by_key(df, ["k"], "v")
    plan = _plan(out)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    hot = out.filter("k = 0").collect()
    best = max(((i * 7 % 1000), i) for i in range(0, 30000, 3))
    assert len(hot) == 1 and (hot[0].v, hot[0].id) == best
    assert out.count() == 20001


def test_stored_tables_prune_columns(spark, sf001):
    from shoplake.plans import curation, reports
    from shoplake.plans.lake import SalesLake
    from shoplake.session import new_run_dir
    root = new_run_dir(spark, "stored-lake")
    curation.run_curation(spark, "sales_order", f"{sf001}/sales_order.parquet", f"{root}/sales_order", T)
    plan = _plan(reports.per_customer(SalesLake(spark, sf001, curated_dir=root).curated("sales_order")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "notes" not in schema and "invoice_number" not in schema and "total_amount" in schema


def test_rows_without_key_are_not_curated(spark):
    rows = [(None, "n", None, None, None, Decimal("1.00")), ("P1", "n", None, None, None, Decimal("2.00"))]
    out = curate(spark.createDataFrame(rows, raw_schema("auto_parts")), CURATION_SPECS["auto_parts"], T)
    assert [r.sku for r in out.collect()] == ["P1"]


def test_any_one_row_per_key(spark):
    from shoplake.operators.keys import dedup_by_key
    rows = {(1, "a", 1), (1, "a", 2), (1, None, 3), (1, None, 4), (None, None, 5)}
    kept = [tuple(r) for r in dedup_by_key(spark.createDataFrame(sorted(rows, key=str), "k int, l string, v int"), ["k", "l"]).collect()]
    assert set(kept) < rows and sorted((r[:2] for r in kept), key=str) == [(1, "a"), (1, None), (None, None)]
