import os

import pytest
from pyspark.sql import functions as F

from shoplake.operators.loading import sample_exact
from shoplake.operators.numbering import number_rows
from shoplake.plans import feeds


def test_sample_is_exact_repeatable_and_ignores_partitioning(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "customer_feed.parquet"))
    a = sample_exact(feed, 100, seed=7)
    b = sample_exact(feed.repartition(13), 100, seed=7)
    c = sample_exact(feed, 100, seed=8)
    rows_a = sorted(r.line_no for r in a.collect())
    assert len(rows_a) == len(set(rows_a)) == 100
    assert rows_a == sorted(r.line_no for r in b.collect())
    assert rows_a != sorted(r.line_no for r in c.collect())
    assert a.columns == feed.columns


def test_sample_whole_feed_and_too_many(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "customer_feed.parquet"))
    n = feed.count()
    assert sample_exact(feed, n, seed=1).count() == n
    with pytest.raises(ValueError):
        sample_exact(feed, n + 1, seed=1)


def test_large_sample_path_matches_top_n(spark, monkeypatch):
    import shoplake.operators.loading as loading
    df = spark.range(1, 5001).withColumnRenamed("id", "line_no")
    small = sorted(r.line_no for r in sample_exact(df, 1234, seed=3).collect())
    monkeypatch.setattr(loading, "TOP_N_SAMPLE_LIMIT", 10)
    large = sorted(r.line_no for r in sample_exact(df, 1234, seed=3).collect())
    assert small == large


def test_numbering_is_gapless_per_group(spark):
    # Sparse, skewed keys with a few repeated groups.
    df = spark.range(0, 20000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * F.col("id") % 1000003).alias("k"),
        F.col("id").alias("tie"))
    out = number_rows(df, "k", partition_by=["g"], tiebreak=["tie"], buckets=16).toPandas()
    for _, grp in out.groupby("g"):
        grp = grp.sort_values(["k", "tie"])
        assert list(grp["row_no"]) == list(range(1, len(grp) + 1))


def test_load_customers_outcomes(spark, sf001):
    out = feeds.load_customers(spark, sf001, n=300, seed=5).toPandas()
    assert len(out) == 300 and out["line_no"].is_unique
    ins = out[out.outcome == "inserted"].sort_values("line_no")
    assert ins["customer_id"].is_monotonic_increasing and ins["customer_id"].is_unique
    stored_max = spark.read.parquet(os.path.join(sf001, "customers.parquet")).agg(
        F.max("customer_id")).first()[0]
    assert ins["customer_id"].min() > stored_max
    assert out[out.outcome == "skipped"]["customer_id"].isna().all()


@pytest.mark.parametrize("small", [0, 10**9])
def test_numbering_paths_agree(spark, monkeypatch, small):
    import shoplake.operators.numbering as numbering
    monkeypatch.setattr(numbering, "SMALL_INPUT_ROWS", small)
    df = spark.range(0, 5000).select((F.col("id") % 4).alias("g"), (F.col("id") * 7919 % 10007).alias("k"))
    out = number_rows(df, "k", partition_by=["g"], out="n", offset=F.lit(100), materialize=True).toPandas()
    for _, grp in out.groupby("g"):
        assert list(grp.sort_values("k")["n"]) == list(range(101, 101 + len(grp)))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_numbering_shuffles_whole_rows_once(spark, capsys, groups):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("id", "id % 3 AS g", "repeat('x', 99) AS content")
        number_rows(rows, "id", partition_by=groups, few_groups=bool(groups)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
