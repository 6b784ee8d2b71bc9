import os

import pytest

from shoplake.plans import feeds as f
from tests.compare import assert_same

CASES = [
    (f.cleanse_order_feed, f.CLEANSE_ORDER_FEED_SQL),
    (f.cleanse_part_feed, f.CLEANSE_PART_FEED_SQL),
    (f.cleanse_service_feed, f.CLEANSE_SERVICE_FEED_SQL),
    (f.apply_defaults, f.APPLY_DEFAULTS_SQL),
    (f.max_invoice_by_year, f.MAX_INVOICE_BY_YEAR_SQL),
    (f.assign_invoice_numbers, f.ASSIGN_INVOICE_NUMBERS_SQL),
    (f.assign_line_ids, f.ASSIGN_LINE_IDS_SQL),
    (f.insert_new_customers, f.INSERT_NEW_CUSTOMERS_SQL),
    (f.invoice_gaps, f.INVOICE_GAPS_SQL),
    (f.cleanse_customer_feed, f.CLEANSE_CUSTOMER_FEED_SQL),
    (f.feed_load_counts, f.FEED_LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_jobs_match_sql(spark, query, sql, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, source), sql, source)


def test_ingest_order_feed(spark, sf001):
    from pyspark.sql import functions as F
    out = f.ingest_order_feed(spark, sf001).toPandas()
    stored_max = spark.read.parquet(os.path.join(sf001, "sales_order.parquet")).agg(F.max("order_id")).first()[0]
    assert len(out) > 0 and out.order_id.min() > stored_max and out.order_id.is_unique
    assert out.invoice_number.is_unique
    assert (out.total_amount > 0).all()
    line_max = spark.read.parquet(os.path.join(sf001, "sales_order_parts.parquet")).agg(
        F.max("line_item_id")).first()[0]
    parts = spark.table("sales_order_parts").filter(F.col("line_item_id") > line_max).toPandas()
    assert len(parts) > 0 and parts.line_item_id.is_unique
    assert (parts.order_id > stored_max).all()


def test_headers_that_curation_drops_use_no_numbers(spark, sf001):
    from pyspark.sql import functions as F

    from shoplake.plans.lake import SalesLake
    lake = SalesLake(spark, sf001)
    raw = {t: lake.raw(t) for t in ("order_part_feed", "order_service_feed", "sales_order", "sales_order_parts",
                                    "sales_order_services")}
    # Totals made zero for the test: such headers pass cleansing, but not curation.
    free = F.col("line_no") % 3 == 0
    feed = lake.raw("order_feed").withColumn("total_amount", F.when(free, "0").otherwise(F.col("total_amount")))
    heads, parts, services = f.feed_rows_for_tables(feed, *raw.values(), "2025-01-01 00:00:00")
    ids = sorted(r.order_id for r in heads.collect())
    assert ids == list(range(ids[0], ids[0] + len(ids))) and heads.where("total_amount <= 0").isEmpty()
    for lines in (parts, services):
        assert not lines.isEmpty() and lines.join(heads, "order_id", "left_anti").isEmpty()


def test_unused_invoice_numbers(spark):
    from shoplake.operators.invoices import unused_numbers, used_numbers
    far = 2**50
    numbers = ["INV-2024-000001", "INV-2024-2", "INV-2024-2", "INV-2024-5", "INV-2024-9", "INV-2024-0", "INV-24-7", None,
               "INV-2023-1", f"INV-2022-{far}", "INV-2022-3"]
    found = unused_numbers(used_numbers(spark.createDataFrame([(n,) for n in numbers], "invoice_number string")))
    assert sorted(map(tuple, found.collect())) == [
        (2022, 1, 2, 2), (2022, 4, far - 1, far - 4), (2024, 3, 4, 2), (2024, 6, 8, 3)]


def test_faults_of_customer_lines(spark):
    from shoplake.operators.cleanse import typed_customer_feed
    from shoplake.operators.loading import CUSTOMER_LENGTH_LIMITS
    # Customers made up for the test.
    people = [("A", "B", "x@y@z"), ("A", " \t", "Ö@x.example"), ("A", "B", " ö@X.example\t"), ("A", "B", "ö@x.example"),
              ("A" * 101, "B", "ö@x.example"), ("A", "B", "a b@x.example"), ("A", "B", "@x.example"), ("A", "B", None)]
    rows = [(*p, None, None, None, None, "1" * 21 if i == 7 else "1", i) for i, p in enumerate(people)]
    feed = spark.createDataFrame(rows, "first_name string, last_name string, email string, phone string, address string, "
                                       "city string, state string, zip string, line_no long")
    found = {r.line_no: r.issues for r in typed_customer_feed(feed, CUSTOMER_LENGTH_LIMITS).collect()}
    assert found == {0: ["bad_email"], 1: ["missing_last_name"], 2: [], 3: ["duplicate_email"],
                     4: ["duplicate_email", "too_long_first_name"], 5: ["bad_email"], 6: ["bad_email"],
                     7: ["missing_email", "too_long_zip_code"]}
