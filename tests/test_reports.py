import pytest

from shoplake.plans import reports as r
from tests.compare import assert_same

CASES = [
    (r.sales_order_summary, r.SALES_ORDER_SUMMARY_SQL, False),
    (r.order_totals, r.ORDER_TOTALS_SQL, False),
    (r.order_total_mismatches, r.ORDER_TOTAL_MISMATCHES_SQL, False),
    (r.classify_orders, r.CLASSIFY_ORDERS_SQL, False),
    (r.service_with_parts, r.SERVICE_WITH_PARTS_SQL, False),
    (r.service_bill_of_materials, r.SERVICE_BILL_OF_MATERIALS_SQL, False),
    (r.service_parts_lookup, r.SERVICE_PARTS_LOOKUP_SQL, False),
    (r.top_services_by_parts, r.TOP_SERVICES_BY_PARTS_SQL, True),
    (r.parts_per_service, r.PARTS_PER_SERVICE_SQL, False),
    (r.normalize_money, r.NORMALIZE_MONEY_SQL, False),
    (r.price_part_lines, r.PRICE_PART_LINES_SQL, False),
    (r.price_service_lines, r.PRICE_SERVICE_LINES_SQL, False),
    (r.orders_by_type, r.ORDERS_BY_TYPE_SQL, True),
    (r.revenue_stats, r.REVENUE_STATS_SQL, False),
    (r.monthly_revenue, r.MONTHLY_REVENUE_SQL, True),
    (r.customer_order_stats, r.CUSTOMER_ORDER_STATS_SQL, False),
    (r.latest_order_version, r.LATEST_ORDER_VERSION_SQL, False),
    (r.preview_customers, r.PREVIEW_CUSTOMERS_SQL, True),
    (r.distinct_spread, r.DISTINCT_SPREAD_SQL, False),
    (r.table_row_counts, r.TABLE_ROW_COUNTS_SQL, True),
    (r.part_sales_by_sku, r.PART_SALES_BY_SKU_SQL, False),
    (r.vendor_sales, r.VENDOR_SALES_SQL, False),
    (r.revenue_by_service_category, r.REVENUE_BY_SERVICE_CATEGORY_SQL, False),
    (r.technician_workload, r.TECHNICIAN_WORKLOAD_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, query, sql, ordered, scale):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, source), sql, source, ordered=ordered)
