"""Rows and values that are easy to lose, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from shoplake.functions.dates import parse_timestamp_strict
from shoplake.functions.money import parse_amount, parse_integer
from shoplake.model import raw_schema
from shoplake.operators.invoices import max_invoice_by_year
from shoplake.operators.numbering import number_rows
from shoplake.plans import changes, curation, feeds, quality, reports
from shoplake.sources.snapshots import read_raw


@pytest.mark.parametrize("size", [None, 100])
def test_rows_of_a_null_group_are_numbered(spark, size):
    rows = spark.range(100).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("g"))
    found = number_rows(rows, "id", partition_by=["g"], out="n", size=size, buckets=None if size else 7).collect()
    assert sorted((r.g or 0, r.n) for r in found) == [(g, n) for g in range(4) for n in range(1, 26)]


def test_malformed_text_is_refused(spark):
    rows = spark.createDataFrame([("2024-01-01 12:30:60", "12\n"), ("2024-01-01 12:30:59\n", "x"), ("2024-01-01 12:30:59", "12")],
                                 "t string, n string")
    found = rows.select(parse_timestamp_strict("t").alias("t"), parse_integer("n").alias("n"), parse_amount("n").alias("a")).collect()
    assert [(r.t is None, r.n, r.a is None) for r in found] == [(True, None, True), (True, None, True), (False, 12, False)]


def test_a_too_wide_invoice_number_hides_no_other(spark):
    rows = spark.createDataFrame([("INV-2024-000007",), ("INV-2024-" + "9" * 30,), ("INV-2024-000009\n",)], "invoice_number string")
    assert [tuple(r) for r in max_invoice_by_year(rows).collect()] == [(2024, 7)]


def customers(spark, rows):
    filled = [(k, "A", "B", "a@b.example", None, None, None, state, None, None) for k, state in rows]
    return spark.createDataFrame(filled, raw_schema("customers"))


def test_curation_keeps_stored_rows_and_empty_states(spark, tmp_path):
    for name, rows in (("one", [(1, ""), (2, None)]), ("two", [(2, "TX"), (3, "NY")])):
        customers(spark, rows).write.parquet(str(tmp_path / name / "customers.parquet"))
    first = curation.curate_customers(spark, str(tmp_path / "one"))
    assert {r.customer_id: r.state_partition for r in first.collect()} == {1: "", 2: "UNKNOWN"}
    path = first.inputFiles()[0].split("/state_partition=")[0]
    second = curation.curate_customers(spark, str(tmp_path / "two"), stored_path=path)
    assert {r.customer_id: r.state_partition for r in second.collect()} == {1: "", 2: "TX", 3: "NY"}
    assert spark.table("customers").count() == 3


def test_a_missing_column_is_an_error_and_drift_is_reported(spark, sf001, tmp_path):
    orders = read_raw(spark, sf001, "sales_order").limit(20)
    orders.drop("notes").withColumn("extra", F.lit(1)).withColumn("tax", F.lit("x")).write.parquet(str(tmp_path / "sales_order.parquet"))
    read_raw(spark, sf001, "order_feed").limit(20).write.parquet(str(tmp_path / "order_feed.parquet"))
    with pytest.raises(ValueError, match="notes"):
        read_raw(spark, str(tmp_path), "sales_order")
    found = {r.column_name: (r.left_type, r.change) for r in quality.schema_drift(spark, str(tmp_path)).collect()}
    assert found["extra"] == ("int", "removed") and found["tax"] == ("string", "same") and "notes" not in found


def test_deleted_orders_leave_all_three_tables(spark, sf001):
    left = changes.cascade_delete(spark, sf001)
    deleted = changes.ch.deleted_keys(read_raw(spark, sf001, "order_changes"), ["order_id"])
    for table in ("sales_order", "sales_order_parts", "sales_order_services"):
        wanted = read_raw(spark, sf001, table).join(deleted, "order_id", "left_anti").count()
        assert spark.table(f"{table}_left").count() == wanted
    assert left.count() == spark.table("sales_order_parts_left").count()


def test_new_customers_join_the_stored_ones(spark, sf001):
    new = feeds.insert_new_customers(spark, sf001)
    stored = read_raw(spark, sf001, "customers")
    assert spark.table("loaded_customers").count() == stored.count() + new.count()


def test_reports_on_stored_tables_read_few_months(spark, sf001, tmp_path, capsys):
    curation.run_curation(spark, "sales_order", f"{sf001}/sales_order.parquet", str(tmp_path / "sales_order"))
    for report, settings in ((reports.recent_orders, {"as_of": "2024-12-20"}), (reports.monthly_revenue, {"from_month": "2024-11"})):
        stored = report(spark, sf001, **settings, curated_dir=str(tmp_path))
        assert sorted(stored.collect()) == sorted(report(spark, sf001, **settings).collect()) != []
        stored.explain("formatted")
        assert "PartitionFilters: [isnotnull" in capsys.readouterr().out
