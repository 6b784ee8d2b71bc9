import os

import pytest

from shoplake.model import SOURCE_TABLES
from shoplake.plans import curation
from tests.compare import assert_same

JOBS = {
    "sales_order": curation.curate_sales_order,
    "customers": curation.curate_customers,
    "auto_parts": curation.curate_auto_parts,
    "service": curation.curate_service,
    "service_parts": curation.curate_service_parts,
    "sales_order_parts": curation.curate_order_parts,
    "sales_order_services": curation.curate_order_services,
}


@pytest.mark.parametrize("table", SOURCE_TABLES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_curation_job_matches_sql(spark, table, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    out = JOBS[table](spark, source)
    assert_same(out, curation.curated_table_sql(table), source)
    assert spark.catalog.tableExists(table)


def test_load_counts_consistent(spark, sf001):
    rows = {r.table_name: r for r in curation.load_counts(spark, sf001).collect()}
    assert set(rows) == set(SOURCE_TABLES)
    for r in rows.values():
        assert r.rows_kept == r.rows_written <= r.rows_read


def test_upsert_replaces_and_keeps(spark, tmp_path):
    """A rerun with a stored table: batch rows replace, other keys stay."""
    from shoplake.model import raw_schema
    import datetime as dt
    schema = raw_schema("service_parts")
    first = tmp_path / "raw1"
    second = tmp_path / "raw2"
    t = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "S1", "A", 1, t), (2, "S2", "B", 2, t)], schema).write.parquet(str(first))
    spark.createDataFrame([(2, "S2", "B", 5, t), (3, "S3", "C", 1, t)], schema).write.parquet(str(second))
    run1 = curation.run_curation(spark, "service_parts", str(first), str(tmp_path / "v1"), "2024-02-01")
    run2 = curation.run_curation(spark, "service_parts", str(second), str(tmp_path / "v2"), "2024-03-01",
                                 stored_path=run1.path)
    assert (run2.rows_read, run2.rows_kept, run2.rows_written) == (2, 2, 3)
    got = sorted((r.service_part_id, r.quantity) for r in
                 curation.read_curated(spark, "service_parts", run2.path).collect())
    assert got == [(1, 1), (2, 5), (3, 1)]
    with pytest.raises(ValueError):
        curation.run_curation(spark, "service_parts", str(second), run1.path, stored_path=run1.path)


def test_reports_on_stored_tables_prune_partitions(spark, sf001):
    """Reports over the stored curated tables give the same rows, and a month
    window reads only the matching partitions."""
    from shoplake.plans import reports
    from shoplake.plans.lake import SalesLake
    from shoplake.session import new_run_dir
    root = new_run_dir(spark, "stored-lake")
    curation.curate_all(spark, sf001, root, register=False)
    stored = SalesLake(spark, sf001, curated_dir=root)
    fresh = SalesLake(spark, sf001)
    a = reports.monthly(stored.curated("sales_order"), "2023-01", "2023-03")
    b = reports.monthly(fresh.curated("sales_order"), "2023-01", "2023-03")
    assert sorted(a.collect()) == sorted(b.collect()) and a.count() == 3
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        a.explain()
    scan = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line]
    assert scan and "year" in scan[0].split("PartitionFilters")[1]
    s1 = reports.order_summary(stored.curated("sales_order"), stored.curated("sales_order_parts"),
                               stored.curated("sales_order_services"))
    s2 = reports.sales_order_summary(spark, sf001)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0


def test_results_ignore_input_partitioning(spark, sf001):
    """The same rows split differently give the same curated table and report."""
    import os
    from shoplake.model import CURATION_SPECS
    from shoplake.operators.curate import curate
    from shoplake.plans.reports import per_customer
    raw = spark.read.parquet(os.path.join(sf001, "sales_order.parquet"))
    a = curate(raw, CURATION_SPECS["sales_order"], "2025-01-01")
    b = curate(raw.repartition(17, "customer_id"), CURATION_SPECS["sales_order"], "2025-01-01")
    c = curate(raw.coalesce(1), CURATION_SPECS["sales_order"], "2025-01-01")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
    assert sorted(per_customer(a).collect(), key=str) == sorted(per_customer(b).collect(), key=str)


def test_upsert_moves_key_between_partitions(spark, tmp_path):
    """A rerun that moves an order to another month leaves no stale copy behind."""
    import datetime as dt
    from decimal import Decimal
    from shoplake.model import raw_schema
    schema = raw_schema("sales_order")
    may, june = dt.datetime(2024, 5, 3), dt.datetime(2024, 6, 9)

    def order(oid, date, total, updated):
        return (oid, 1, date, f"INV-2024-{oid:06d}", "Cash", Decimal(total), Decimal("0.00"), Decimal(total),
                "Parts", "Completed", None, updated, updated)

    spark.createDataFrame([order(1, may, "10.00", may), order(2, may, "5.00", may)], schema) \
        .write.parquet(str(tmp_path / "raw1"))
    spark.createDataFrame([order(1, june, "12.00", june)], schema).write.parquet(str(tmp_path / "raw2"))
    v1 = curation.run_curation(spark, "sales_order", str(tmp_path / "raw1"), str(tmp_path / "v1"), "2024-07-01")
    v2 = curation.run_curation(spark, "sales_order", str(tmp_path / "raw2"), str(tmp_path / "v2"), "2024-07-02",
                               stored_path=v1.path)
    rows = sorted((r.order_id, r.month, str(r.total_amount), str(r.etl_timestamp))
                  for r in curation.read_curated(spark, "sales_order", v2.path).collect())
    assert rows == [(1, 6, "12.00", "2024-07-02 00:00:00"), (2, 5, "5.00", "2024-07-01 00:00:00")]
    folders = lambda p: sorted(f for f in os.listdir(p) if not f.startswith(("_", ".")))
    assert folders(tmp_path / "v2") == ["year=2024"]
    assert folders(tmp_path / "v2" / "year=2024") == ["month=5", "month=6"]


def test_first_loads_without_partitions_are_shuffled_once(spark, tmp_path, monkeypatch):
    """Rows are moved by key only, and moved again only to gather partitions or to join stored rows."""
    import datetime as dt
    from pyspark.sql import DataFrameWriter
    from shoplake.model import raw_schema
    write, plans = DataFrameWriter.parquet, []

    def watched(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return write(writer, *args, **kwargs)

    t = dt.datetime(2024, 1, 1)
    rows = [(1, "S1", "A", 1, t), (1, "S1", "B", 1, t), (None, "S1", "A", 1, t), (2, None, "A", 1, t), (3, "S1", "A", 2, None)]
    spark.createDataFrame(rows, raw_schema("service_parts")).write.parquet(str(tmp_path / "raw"))
    spark.createDataFrame([], raw_schema("sales_order")).write.parquet(str(tmp_path / "orders"))
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    first = curation.run_curation(spark, "service_parts", str(tmp_path / "raw"), str(tmp_path / "v1"), "2024-02-01")
    curation.run_curation(spark, "service_parts", str(tmp_path / "raw"), str(tmp_path / "v2"), "2024-02-01", first.path)
    empty = curation.run_curation(spark, "sales_order", str(tmp_path / "orders"), str(tmp_path / "v3"), "2024-02-01")
    assert plans[0].count("Exchange") == 1
    assert ["REBALANCE" in plan for plan in plans] == [False, True, True]
    assert (first.rows_read, first.rows_kept, first.rows_written) == (5, 2, 2)
    assert (empty.rows_read, empty.rows_kept, empty.rows_written) == (0, 0, 0)
    assert sorted((r.service_part_id, r.sku) for r in curation.read_curated(spark, "service_parts", first.path).collect()) == [
        (1, "B"), (3, "A")]
