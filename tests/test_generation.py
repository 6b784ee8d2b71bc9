import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators import generate as gen
from shoplake.plans import generation as g
from shoplake.plans.lake import SalesLake


def _within(count, n, p, k=4.0):
    return abs(count / n - p) <= k * math.sqrt(p * (1 - p) / n)


def test_payment_methods_follow_weights_and_ignore_partitioning(spark):
    ids = spark.range(1, 40001).withColumnRenamed("id", "order_id")
    a = gen.assign_payment_methods(ids, seed=3)
    b = gen.assign_payment_methods(ids.repartition(7), seed=3)
    assert a.exceptAll(b).count() == 0
    counts = {r.payment_method: r["count"] for r in a.groupBy("payment_method").count().collect()}
    for method, p in gen.PAYMENT_WEIGHTS:
        assert _within(counts[method], 40000, p)


def test_order_dates_in_range_whole_seconds(spark):
    ids = spark.range(1, 20001).withColumnRenamed("id", "order_id")
    out = gen.assign_order_dates(ids, seed=5)
    stats = out.agg(F.min("order_date"), F.max("order_date"),
                    F.count_if(F.date_part(F.lit("SECOND"), "order_date") % 1 != 0)).first()
    assert str(stats[0]) >= "2021-06-07 00:00:00" and str(stats[1]) < "2025-01-01 00:00:00"
    assert stats[2] == 0
    years = {r.y: r["count"] for r in out.groupBy(F.year("order_date").alias("y")).count().collect()}
    days = {2021: 208, 2022: 365, 2023: 365, 2024: 366}
    for y, d in days.items():
        assert _within(years[y], 20000, d / 1304)


def test_customers_drawn_from_existing(spark, sf001):
    out = g.assign_customers(spark, sf001).toPandas()
    known = set(r.customer_id for r in SalesLake(spark, sf001).curated("customers").collect())
    assert set(out.customer_id) <= known and out.order_id.is_unique
    n, c = len(out), len(known)
    assert out.customer_id.value_counts().max() <= n / c + 6 * math.sqrt(n / c) + 3


def test_sampled_lines_distinct_within_order(spark, sf001):
    out = g.sample_order_lines(spark, sf001).toPandas()
    per = out.groupby("order_id")
    assert (per.sku.nunique() == per.size()).all()
    assert per.size().between(1, 5).all()
    assert (per.position.max() == per.size()).all()
    n = out.order_id.nunique()
    assert abs(per.size().mean() - 3) <= 4 * 1.42 / math.sqrt(n)


def test_floyd_sample_covers_small_catalog(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "order_id")
    picks = df.select("order_id", gen.floyd_sample(F.lit(4), F.lit(4), 1, "t", "order_id").alias("s"))
    assert picks.filter(F.array_size(F.array_distinct("s")) != 4).count() == 0
    assert picks.filter(F.array_max("s") > 4).count() == 0


def test_generated_orders_add_up(spark, sf001):
    lake = SalesLake(spark, sf001)
    settings = gen.OrderSettings(seed=9, type_shares=dict(gen.DATABASE_TYPE_SHARES))
    used = spark.createDataFrame([(2023, 41)], "year int, max_seq bigint")
    heads, parts, services = gen.generate_orders(
        spark, 2000, lake.curated("customers"), lake.curated("auto_parts"), lake.curated("service"),
        settings, first_order_id=1001, used_invoices=used)
    h = heads.toPandas()
    assert len(h) == 2000 and h.order_id.min() == 1001
    types = h.order_type.value_counts().to_dict()
    assert types["Parts"] == 900 and types["Service"] == 300 and types["Mixed"] == 800
    lines = parts.select("order_id", "line_total").unionByName(services.select("order_id", "line_total"))
    sums = {r.order_id: r.s for r in lines.groupBy("order_id").agg(F.sum("line_total").alias("s")).collect()}
    for r in h.itertuples():
        assert r.subtotal == sums[r.order_id]
        assert r.tax == (r.subtotal * Decimal("0.08")).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r.total_amount == r.subtotal + r.tax
    h["year"] = h.invoice_number.str[4:8].astype(int)
    h["seq"] = h.invoice_number.str[9:].astype(int)
    for year, grp in h.groupby("year"):
        start = 42 if year == 2023 else 1
        assert sorted(grp.seq) == list(range(start, start + len(grp)))
        assert list(grp.sort_values("order_id").seq) == sorted(grp.seq)
    p = parts.toPandas()
    assert p.line_item_id.is_unique and p.quantity.between(1, 5).all()
    s = services.toPandas()
    assert (s.line_total == s.labor_cost + s.parts_cost).all()
    assert s.technician_id.between(1, 50).all() and s.vehicle_id.between(10000, 99999).all()


@pytest.mark.parametrize("job,parts,quantity,services", [
    (g.generate_parts_orders, (1, 5), 5, (0, 0)), (g.generate_service_orders, (0, 0), 0, (1, 3)),
    (g.generate_mixed_orders, (1, 3), 3, (1, 2))])
def test_orders_of_one_type_hold_their_lines(spark, sf001, job, parts, quantity, services):
    lake = SalesLake(spark, sf001)
    prices = {r.sku: r.price for r in lake.curated("auto_parts").collect()}
    labor = {r.serviceid: r.labor_cost for r in lake.curated("service").collect()}
    orders = job(spark, sf001).collect()
    assert len(orders) == lake.raw("customers").count()
    for low, high, lists, key in ((*parts, [r.parts for r in orders], "sku"), (*services, [r.services for r in orders], "serviceid")):
        assert {len(lines) for lines in lists} == set(range(low, high + 1))
        assert all(len({line[key] for line in lines}) == len(lines) for lines in lists)
    for r in orders:
        assert all(1 <= p.quantity <= quantity and p.unit_price == prices[p.sku]
                   and p.line_total == p.quantity * p.unit_price for p in r.parts)
        assert all(s.labor_cost == labor[s.serviceid] and s.line_total == s.labor_cost + s.parts_cost for s in r.services)
        assert r.subtotal == sum(line.line_total for line in [*r.parts, *r.services])
    assert len({r.invoice_number for r in orders}) == len(orders)


def test_fault_laws(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "order_feed.parquet")).toPandas().set_index("line_no")
    pad = g.inject_padding(spark, sf001, seed=11).toPandas().set_index("line_no")
    assert (pad.customer_id.str.strip().fillna("~") == feed.customer_id.str.strip().fillna("~")).all()
    bad = g.inject_bad_dates(spark, sf001, seed=11).toPandas().set_index("line_no")
    from shoplake.operators.faults import BAD_DATE_TEXTS
    assert bad[bad.malformed].order_date.isin(BAD_DATE_TEXTS).all()
    assert (bad[~bad.malformed].order_date.fillna("~") == feed[~bad.malformed].order_date.fillna("~")).all()
    miss = g.inject_missing(spark, sf001, seed=11).toPandas().set_index("line_no")
    for c in ["order_type", "status", "total_amount"]:
        assert (miss[c].fillna("~") == feed[c].fillna("~")).all()
    out = g.inject_date_outliers(spark, sf001, seed=11).toPandas().set_index("line_no")
    fut = out[out.kind == "future"].order_date
    assert ((fut >= "2025-01-01") & (fut <= "2025-12-31 00:00:00")).all()
    past = out[out.kind == "past"].order_date
    assert ((past >= "2020-06-07") & (past <= "2021-06-06 00:00:00")).all()


def test_duplicate_keys_take_earlier_unaltered_ids(spark):
    from shoplake.operators.faults import reuse_earlier_ids
    feed = spark.range(1, 5001).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("order_id"))
    out = reuse_earlier_ids(feed, 0.02, seed=4).toPandas().sort_values("line_no")
    assert not out.iloc[0].altered
    unaltered = out[~out.altered]
    assert (unaltered.order_id == unaltered.original_order_id).all()
    first_seen = dict(zip(unaltered.original_order_id, unaltered.line_no))
    for r in out[out.altered].itertuples():
        assert r.order_id in first_seen and first_seen[r.order_id] < r.line_no
    n = len(out) - 1
    assert abs(out.altered.sum() - n * 0.02) <= 4 * math.sqrt(n * 0.02) + 1


def test_amount_formats_keep_values(spark, sf001):
    from shoplake.functions.money import parse_amount
    src = spark.read.parquet(os.path.join(sf001, "order_feed.parquet"))
    out = g.inject_amount_formats(spark, sf001, seed=2)
    both = src.select("line_no", *[parse_amount(c).alias("a_" + c) for c in ["subtotal", "tax", "total_amount"]]) \
        .join(out.select("line_no", *[parse_amount(c).alias("b_" + c) for c in ["subtotal", "tax", "total_amount"]]),
              "line_no")
    for c in ["subtotal", "tax", "total_amount"]:
        bad = both.filter(~F.col("a_" + c).eqNullSafe(F.col("b_" + c)) &
                          ~F.col("b_" + c).eqNullSafe(-F.abs(F.col("a_" + c)))).count()
        assert bad == 0


def test_dirty_feed_cleanses_back(spark, sf001):
    from shoplake.operators.cleanse import typed_order_feed
    feed = g.generate_order_feed(spark, sf001, seed=1)
    typed = typed_order_feed(feed)
    n = feed.count()
    assert typed.count() == n
    issues = typed.select(F.explode("issues").alias("i")).groupBy("i").count().collect()
    assert {r.i for r in issues} <= {
        "missing_customer_id", "missing_order_date", "missing_invoice_number", "missing_payment_method",
        "missing_subtotal", "missing_tax", "bad_order_date", "negative_subtotal", "negative_total_amount",
        "future_date", "past_date", "duplicate_order_id"}


def test_invented_catalogs_feed_the_generator(spark):
    cust, parts, services = gen.generate_catalogs(spark, customers=50, parts=40, services=11, seed=3)
    p = parts.toPandas()
    assert p.sku.iloc[0] == "PART-0001" and p.sku.is_unique and len(p) == 40
    assert p.price.between(Decimal("5.00"), Decimal("500.00")).all()
    s = services.toPandas()
    assert s.serviceid.iloc[10] == "SVC-011" and s.labor_minutes.between(30, 480).all()
    assert s.labor_cost.between(Decimal("50.00"), Decimal("500.00")).all()
    heads, lines, svc_lines = gen.generate_orders(spark, 300, cust, parts, services, gen.OrderSettings(seed=3))
    assert heads.count() == 300 and lines.join(parts, "sku", "left_anti").count() == 0


def test_a_delivery_agrees_with_its_manifest(spark, sf001, tmp_path):
    from shoplake.plans import quality
    delivery = f"{tmp_path}/delivery"
    feed = g.generate_order_feed(spark, sf001, seed=7, delivery=delivery)
    found = {r.issue: r for r in quality.reconcile_manifest(spark, None, delivery).collect()}
    counts = {r.issue: r["count"] for r in quality.profile_issues(spark, None, delivery).collect()}
    assert {issue: r.actual for issue, r in found.items()} == counts and len(counts) == 15
    assert counts["missing_tax"] == feed.where("tax IS NULL OR trim(tax) = ''").count() > 0
    assert {r.within for r in found.values()} == {True, None}
    types = {(r.column_name, r.candidate_type): r for r in quality.infer_column_types(spark, None, delivery).collect()}
    assert types["order_id", "bigint"].chosen or types["order_id", "int"].chosen
