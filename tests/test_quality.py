import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import quality as q
from tests.compare import assert_same

CASES = [
    (q.check_order_rows, q.CHECK_ORDER_ROWS_SQL),
    (q.check_line_rows, q.CHECK_LINE_ROWS_SQL),
    (q.check_unique, q.CHECK_UNIQUE_SQL),
    (q.check_references, q.CHECK_REFERENCES_SQL),
    (q.profile_issues, q.PROFILE_ISSUES_SQL),
    (q.rule_failures, q.RULE_FAILURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_checks_match_sql(spark, query, sql, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, source), sql, source)


def test_reconcile_manifest_lists_every_issue(spark, sf001):
    out = {r.issue: r for r in q.reconcile_manifest(spark, sf001).collect()}
    lines = spark.read.parquet(os.path.join(sf001, "order_feed.parquet")).count()
    prof = {r.issue: r["count"] for r in q.profile_issues(spark, sf001).collect()}
    assert out.keys() == prof.keys() and len(prof) == 15
    for issue, row in out.items():
        rate = q.EXPECTED_ISSUE_RATES.get(issue)
        assert row.actual == prof[issue]
        if rate is None:
            assert (row.rate, row.expected, row.within) == (None, 0, None)
        else:
            bound = 3 * (lines * float(rate) * (1 - float(rate))) ** 0.5 + 1
            assert (row.rate, row.expected) == (float(rate), int(lines * rate))
            assert row.within == (abs(row.actual - row.expected) <= bound)


def test_manifest_counts(spark, sf001):
    from shoplake.plans.reports import orders_by_type
    row = q.build_manifest(spark, sf001).first()
    by_type = {r.order_type: r.order_count for r in orders_by_type(spark, sf001).collect()}
    assert row.total_orders == sum(by_type.values())
    assert row.orders_by_type == {k: v for k, v in by_type.items() if k is not None}
    assert row.expected_issues["missing_customer_ids"] == int(row.total_orders * 7 // 1000)


def test_infer_column_types(spark, sf001):
    out = {(r.column_name, r.candidate_type): r for r in q.infer_column_types(spark, sf001).collect()}
    assert len(out) == 50
    chosen = {c: t for (c, t), r in out.items() if r.chosen}
    assert chosen["status"] == "string" and chosen["order_type"] == "string"
    assert all(r.conforming <= r.non_null for r in out.values())
    assert all(out[(c, "string")].conforming == out[(c, "string")].non_null for c, _ in out)


def test_schema_drift(spark, sf001):
    out = {r.column_name: (r.left_type, r.right_type, r.change) for r in q.schema_drift(spark, sf001).collect()}
    assert out["order_id"] == ("bigint", "string", "changed")
    assert out["line_no"] == (None, "bigint", "added")
    assert out["notes"] == ("string", None, "removed")
    assert out["status"] == ("string", "string", "same")


def test_rule_null_passes_check(spark):
    from shoplake.operators.quality import failing_rows
    df = spark.createDataFrame([(1, None), (2, 0), (3, 2)], "id int, quantity int")
    out = failing_rows(df, {"quantity_not_positive": F.col("quantity") <= 0}).collect()
    assert [r.id for r in out] == [2]


def test_manifest_document_records_settings(spark, tmp_path):
    from shoplake.plans.lake import SalesLake
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake = SalesLake(spark, sf)
    row = q.manifest_row(lake.curated("sales_order"), lake.curated("sales_order_parts"),
                         lake.curated("sales_order_services"))
    q.write_manifest(row, str(tmp_path / "m"), files={"orders": "sales_orders"})
    doc = spark.read.option("multiLine", True).json(str(tmp_path / "m")).first()
    params = doc.data_quality_parameters
    assert len(params.missing_values) + len(params.invalid_data) + len(params.edge_cases) == 15
    assert doc.configuration.tax_rate == 0.08 and doc.configuration.order_type_distribution.Parts == 0.82
    issues = {r.issue: r.expected for r in q.read_manifest_issues(spark, str(tmp_path / "m")).collect()}
    assert issues["missing_customer_ids"] == row.first().expected_issues["missing_customer_ids"]


def test_combine_drifted_keeps_every_column(spark, sf001):
    left = spark.read.parquet(os.path.join(sf001, "sales_order.parquet"))
    right = spark.read.parquet(os.path.join(sf001, "order_feed.parquet"))
    both = q.combine_drifted(left, right)
    types = dict(both.dtypes)
    assert set(types) == set(left.columns) | set(right.columns)
    assert types["order_id"] == "string" and types["subtotal"] == "string"
    assert types["notes"] == "string" and types["line_no"] == "bigint"
    assert types["updated_at"] == "timestamp_ntz"
    assert both.count() == left.count() + right.count()
    assert both.filter(F.col("line_no").isNotNull()).count() == right.count()
