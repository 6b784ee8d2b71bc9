"""Queries over the whole sales model, compared with their SQL."""

import os

import pytest

from shoplake.plans import analysis, changes, customers, mart
from tests.compare import assert_same

CASES = [
    (analysis.parts_demand, analysis.PARTS_DEMAND_SQL),
    (analysis.customer_retention, analysis.CUSTOMER_RETENTION_SQL),
    (analysis.service_revenue_by_month, analysis.SERVICE_REVENUE_BY_MONTH_SQL),
    (analysis.sales_line_facts, analysis.SALES_LINE_FACTS_SQL),
    (analysis.parts_bought_together, analysis.PARTS_BOUGHT_TOGETHER_SQL),
    (analysis.replication_lag, analysis.REPLICATION_LAG_SQL),
    (changes.order_history, changes.ORDER_HISTORY_SQL),
    (changes.net_order_changes, changes.NET_ORDER_CHANGES_SQL),
    (customers.unify_customers, customers.UNIFY_CUSTOMERS_SQL),
    (mart.publish_sales_mart, mart.PUBLISH_SALES_MART_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_match_sql(spark, query, sql, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(query(spark, source), sql, source)


def test_open_versions_are_the_current_orders(spark, sf001):
    now = changes.order_history(spark, sf001).where("valid_to IS NULL").drop("version", "valid_to")
    current = changes.apply_changes(spark, sf001).withColumnRenamed("updated_at", "valid_from").select(now.columns)
    assert now.exceptAll(current).isEmpty() and current.exceptAll(now).isEmpty()


def test_deletes_late_and_replayed_changes_in_a_history(spark):
    from shoplake.operators.changes import version_spans
    # Rows made up for the test: two stored versions, one of them twice, then changes in landing order.
    rows = [(1, None, 5, "I", "b"), (1, None, None, "I", "a"), (1, None, 5, "I", "b"), (1, None, 5, "I", "a"),
            (1, 12, 30, "U", "d"), (1, 10, 20, "U", "c"), (1, 12, 30, "U", "d"), (1, 11, 25, "D", None),
            (2, 9, 7, "D", None), (3, 8, 6, "I", "x")]
    versions = spark.createDataFrame(rows, "k int, seq int, at int, op string, v string")
    found = version_spans(versions, ["k"], ["seq", "at"], "at", tiebreak=["v"])
    assert sorted((r.k, r.version, r.v, r.valid_from, r.valid_to) for r in found.collect()) == [
        (1, 1, "a", None, 5), (1, 2, "b", 5, 20), (1, 3, "c", 20, 25), (1, 4, "d", 30, None), (3, 1, "x", 6, None)]


def test_orders_move_to_the_customer_that_remains(spark, sf001):
    result = customers.unify_customers(spark, sf001)
    merged = {old: r.customer_id for r in result.collect() for old in r.merged_ids}
    raw = {r.order_id: r.customer_id for r in changes.SalesLake(spark, sf001).curated("sales_order").collect()}
    moved = {r.order_id: r.customer_id for r in spark.table("unified_orders").collect()}
    assert moved == {k: merged.get(c, c) for k, c in raw.items()}
    assert {r.customer_id for r in spark.table("unified_customers").collect()} == set(merged.values())


def test_months_of_the_mart(spark, sf001):
    whole = mart.publish_sales_mart(spark, sf001).collect()
    some = mart.mart_months(spark, "2022-11", "2023-02").collect()
    assert sorted(some) == sorted(r for r in whole if (2022, 11) <= (r.year, r.month) <= (2023, 2)) and some


def test_updated_mart_equals_a_rebuilt_one(spark, sf001):
    from pyspark.sql import functions as F
    lake = changes.SalesLake(spark, sf001)
    base, captured = changes.order_base(lake), lake.raw("order_changes")
    lines = [lake.curated(t) for t in ("sales_order_parts", "sales_order_services", "customers")]
    # Three further batches: late changes, replays, and orders that move to another month or are deleted.
    seq = F.pmod("change_seq", F.lit(4))
    mart.build_mart(spark, base, captured.where(seq == 0), *lines)
    for part in (2, 1, 1, 3):
        mart.update_mart(spark, captured.where(seq == part))
    moved = captured.where("op <> 'D'").orderBy("change_seq").limit(3).withColumns(
        {"change_seq": F.col("change_seq") + 10**9, "order_date": F.col("order_date") + F.expr("INTERVAL 70 DAYS")})
    assert mart.update_mart(spark, moved)
    names = ("sales_mart", "mart_orders", "mart_order_parts", "mart_order_services")
    updated = {n: sorted(map(str, spark.table(n).collect())) for n in names}
    mart.build_mart(spark, base, captured.unionByName(moved), *lines)
    assert updated == {n: sorted(map(str, spark.table(n).collect())) for n in names}


def test_orders_are_shuffled_by_customer_only_for_many_customers(spark, monkeypatch):
    from decimal import Decimal as D
    rows = [(2024, 5, 1, "10.00"), (2024, 5, 1, "10.00"), (2024, 5, 2, "1.50"), (2024, 5, None, "2.00"), (2024, 5, 9, "3.00"),
            (2024, 6, 1, "4.00"), (2024, 6, 3, "5.00")]
    orders = spark.createDataFrame([(*r[:3], D(r[3]), D(1), D(0)) for r in rows], "year int, month int, customer_id bigint, "
                                   "total_amount decimal(12,2), parts_revenue decimal(22,2), service_revenue decimal(22,2)")
    known = spark.createDataFrame([(1, "TN"), (2, "TN"), (3, ""), (4, "GA")], "customer_id bigint, state_partition string")
    expected = [(2024, 5, "TN", 3, D("21.50"), D(3), D(0)), (2024, 5, "UNKNOWN", 2, D("5.00"), D(2), D(0)),
                (2024, 6, "", 1, D("5.00"), D(1), D(0)), (2024, 6, "TN", 1, D("4.00"), D(1), D(0))]
    few = mart.sales_by_state(orders, known)
    monkeypatch.setattr(mart, "DEFAULT_BROADCAST_ROWS", 3)
    many = mart.sales_by_state(orders, known)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect())) == expected
    aggregates = [df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") for df in (few, many)]
    assert aggregates == [1, 2]


def test_lags_of_a_day_and_overtaken_changes(spark):
    # Changes made up for the test: four lags on one day, a replay, and a negative lag with a fraction.
    rows = [(1, "2024-05-01 10:00:00", "2024-05-01 10:00:10"), (2, "2024-05-01 10:00:00", "2024-05-01 10:00:20"),
            (3, "2024-05-01 10:00:00", "2024-05-01 10:06:40"), (3, "2024-05-01 10:00:00", "2024-05-01 10:06:40"),
            (2**62, "2024-05-01 10:00:00", "2024-05-01 10:00:30"), (5, "2024-05-03 00:00:01.5", "2024-05-03 00:00:00")]
    changes_ = spark.createDataFrame(rows, "change_seq long, u string, c string").selectExpr(
        "change_seq", "CAST(u AS timestamp_ntz) AS updated_at", "CAST(c AS timestamp_ntz) AS commit_ts")
    found = sorted(tuple(r)[1:] for r in analysis.landing_lags(changes_).collect())
    assert found == [(1, -1.5, -1.5, -1.5, 0, 1), (4, 20.0, 400.0, 400.0, 1, 1)]
