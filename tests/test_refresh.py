"""Loading tables in batches, compared with a load by hand."""

import datetime as dt
import os
from collections import defaultdict
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from shoplake.model import raw_schema
from shoplake.plans import refresh
from shoplake.plans.lake import SalesLake
from shoplake.session import new_run_dir
from shoplake.sources.snapshots import read_parquet

RULES = {"sales_order": ("order_id", "updated_at", lambda r: (r.total_amount or 0) > 0 and r.order_date is not None),
         "customers": ("customer_id", "created_at", lambda r: None not in (r.email, r.first_name, r.last_name)),
         "service_parts": ("service_part_id", "created_at",
                           lambda r: None not in (r.serviceid, r.sku) and (r.quantity or 0) > 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_equal_a_load_by_hand(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = defaultdict(list)
    for row in refresh.refresh_lake(spark, source).collect():
        found[row.table_name].append(tuple(row)[1:])
        assert row.inserted + row.replaced == row.rows_kept
    assert len(found) == 7 and [r[0] for r in found["service"]] == [None]
    for table, (key, ordering, keep) in RULES.items():
        batches = defaultdict(list)
        for row in SalesLake(spark, source).raw(table).collect():
            batches[row[ordering].year if row[ordering] else None].append(row)
        stored, expected = {}, []
        for year in sorted(batches, key=lambda y: (y is not None, y)):
            best = {}
            rank = lambda r: [(r[c] is not None, r[c]) for c in (ordering, *(c for c in r.asDict() if c not in (key, ordering)))]
            for row in batches[year]:
                if row[key] not in best or rank(row) > rank(best[row[key]]):
                    best[row[key]] = row
            kept = {k: r for k, r in best.items() if keep(r)}
            new = len(kept.keys() - stored.keys())
            stored |= kept
            expected.append((year, len(batches[year]), len(kept), new, len(kept) - new, len(stored)))
        assert found[table] == expected
        held = {r[key]: tuple(r) for r in spark.table(table).select(*next(iter(stored.values())).asDict()).collect()}
        assert held == {k: tuple(r) for k, r in stored.items()}


def test_a_repeated_batch_inserts_nothing(spark):
    raw = SalesLake(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).raw("sales_order_parts")
    refresh.refresh_table(spark, "sales_order_parts", raw.where("created_at < '2023-01-01'"), name="lines_by_test")
    batch = raw.where(F.year("created_at") == 2023)
    first, again = (refresh.load_batch(spark, "sales_order_parts", batch, "lines_by_test") for _ in range(2))
    assert first.inserted and not again.inserted and again.replaced == first.inserted + first.replaced


def test_batches_with_repeated_and_missing_keys(spark):
    at = lambda year: dt.datetime(year, 3, 1) if year else None
    rows = [(1, "S", "A", 1, at(2020)), (1, "S", "A", 1, at(2020)), (1, "S", "B", 2, at(2021)), (2, "S", "A", 3, at(2020)),
            (2, "S", "A", 0, at(2021)), (3, "S", "A", 1, None), (3, "S", "B", 1, None), (3, None, "C", 1, at(2022)),
            (None, "S", "A", 1, at(2022)), (4, "S", "A", 1, at(2020)), (4, "S", "A", 0, at(2020).replace(month=5))]
    path = new_run_dir(spark, "raw-rows")
    spark.createDataFrame(rows, raw_schema("service_parts")).write.parquet(path)
    loads = refresh.refresh_table(spark, "service_parts", read_parquet(spark, path, "service_parts"), name="keys_by_test")
    assert [astuple(load)[1:] for load in loads] == [
        (None, 2, 1, 1, 0, 1), (2020, 5, 2, 2, 0, 3), (2021, 2, 1, 0, 1, 3), (2022, 2, 0, 0, 0, 3)]
    assert sorted(map(tuple, spark.table("keys_by_test").select("service_part_id", "sku", "quantity").collect())) == [
        (1, "B", 2), (2, "A", 3), (3, "B", 1)]
