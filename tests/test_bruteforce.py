"""Queries without a SQL statement, checked against brute-force versions."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from shoplake.functions.draws import uniform
from shoplake.model import SOURCE_TABLES
from shoplake.plans import curation, feeds, generation, quality
from shoplake.plans.curation import curated_table_sql
from tests.compare import duckdb_rows


def _valid_ts(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _conforms(v, t):
    if t == "int":
        return bool(re.fullmatch(r"-?[0-9]+", v)) and -2**31 <= int(v) < 2**31
    if t == "bigint":
        return bool(re.fullmatch(r"-?[0-9]+", v)) and -2**63 <= int(v) < 2**63
    if t == "decimal(12,2)":
        return bool(re.fullmatch(r"-?[0-9]{1,10}(\.[0-9]{1,2})?", v))
    if t == "timestamp":
        return _valid_ts(v)
    return True


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_infer_column_types_brute_force(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    feed = spark.read.parquet(os.path.join(source, "order_feed.parquet")).toPandas()
    got = {(r.column_name, r.candidate_type): (r.non_null, r.conforming, r.chosen)
           for r in quality.infer_column_types(spark, source).collect()}
    for c in [c for c in feed.columns if c != "line_no"]:
        values = [v for v in feed[c] if v is not None]
        first = None
        for t in quality.CANDIDATE_TYPES:
            ok = sum(_conforms(v, t) for v in values)
            chosen = first is None and ok == len(values)
            if chosen:
                first = t
            assert got[(c, t)] == (len(values), ok, chosen), (c, t)


def test_sample_brute_force(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "customer_feed.parquet"))
    drawn = feed.select("line_no", uniform(7, "sample", "line_no").alias("u")).toPandas()
    expected = sorted(drawn.sort_values(["u", "line_no"]).line_no.head(300))
    got = sorted(r.line_no for r in feeds.sample_customers_exact(spark, sf001, n=300, seed=7).collect())
    assert got == expected


def test_load_customers_brute_force(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "customer_feed.parquet"))
    chosen = feeds.sample_customers_exact(spark, sf001, n=500, seed=9).toPandas().sort_values("line_no")
    stored = spark.read.parquet(os.path.join(sf001, "customers.parquet")).toPandas()
    known = set(e for e in stored.email if e is not None)
    next_id = int(stored.customer_id.max())
    limits = {"first_name": 100, "last_name": 100, "city": 100, "email": 200, "phone": 50, "address": 300,
              "state": 50, "zip": 20}
    expected = {}
    for r in chosen.itertuples():
        ok = r.first_name is not None and r.last_name is not None and r.email is not None
        ok = ok and all(getattr(r, c) is None or len(getattr(r, c)) <= n for c, n in limits.items())
        if ok and r.email not in known:
            next_id += 1
            known.add(r.email)
            expected[r.line_no] = ("inserted", next_id)
        else:
            expected[r.line_no] = ("skipped", None)
    got = {r.line_no: (r.outcome, r.customer_id) for r in feeds.load_customers(spark, sf001, n=500, seed=9).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_counts_match_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.table_name: (r.rows_read, r.rows_kept, r.rows_written)
           for r in curation.load_counts(spark, source).collect()}
    for t in SOURCE_TABLES:
        _, raw = duckdb_rows(f"SELECT COUNT(*) FROM {t}", source)
        _, kept = duckdb_rows(f"SELECT COUNT(*) FROM ({curated_table_sql(t)})", source)
        assert got[t] == (raw[0][0], kept[0][0], kept[0][0])


def test_zero_quantity_law(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "order_part_feed.parquet")).select(
        "line_no", F.col("quantity").alias("q0"), F.col("line_total").alias("t0"))
    out = generation.inject_zero_quantity(spark, sf001, seed=4).join(src, "line_no").toPandas()
    assert (out.line_total == out.t0).all()
    assert ((out.quantity == out.q0) | (out.quantity == "0")).all()
    assert (out.zeroed == (out.quantity != out.q0) | out.zeroed).all()
