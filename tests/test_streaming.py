import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplake.model import CURATION_SPECS
from shoplake.operators.changes import apply_changes
from shoplake.operators.curate import curate
from shoplake.plans import streams
from shoplake.plans.changes import apply_changes as apply_changes_job
from shoplake.plans.changes import order_base
from shoplake.plans.lake import SalesLake
from shoplake.sources.snapshots import read_raw
from shoplake.streaming.changes import run_change_stream
from shoplake.streaming.history import read_history
from shoplake.streaming.files import run_file_curation_stream


def _deliver(df, folder, name, parts):
    """Write ``df`` as ``parts`` files into ``folder`` (test-only arrival of files)."""
    for i, piece in enumerate(parts):
        df.filter(piece).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage{name}{i}")
        for f in os.listdir(f"{folder}/_stage{name}{i}"):
            if f.endswith(".parquet"):
                os.rename(f"{folder}/_stage{name}{i}/{f}", f"{folder}/{name}-{i:03d}.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_change_stream_with_restarts_and_late_files_equals_batch(spark, sf001):
    lake = SalesLake(spark, sf001)
    changes = lake.raw("order_changes")
    base = order_base(lake)
    expected = apply_changes(base, changes, ["order_id"])
    root = tempfile.mkdtemp(prefix="changes-")
    arrive = f"{root}/arrive"
    os.makedirs(arrive)
    # Deliver the later half of the sequence first, so its changes land early.
    mid = changes.agg(F.percentile_approx("change_seq", 0.5)).first()[0]
    _deliver(changes, arrive, "a", [F.col("change_seq") > mid])
    run_change_stream(spark, base, arrive, f"{root}/state", max_files_per_batch=1)
    _deliver(changes, arrive, "b", [F.col("change_seq") <= mid, F.col("change_seq") % 7 == 0])
    out = run_change_stream(spark, base, arrive, f"{root}/state", max_files_per_batch=1)
    assert _same(out, expected)
    # Taking a file again leaves the table unchanged, and deletes stay in the history.
    _deliver(changes, arrive, "z", [F.col("change_seq") % 5 == 0])
    again = run_change_stream(spark, base, arrive, f"{root}/state", register_as="orders_now")
    assert _same(again, expected) and _same(spark.table("orders_now"), expected)
    history = read_history(spark, "order_changes", f"{root}/state")
    assert _same(history.filter("op = 'D'").select("change_seq").distinct(),
                 changes.filter("op = 'D'").select("change_seq").distinct())


def test_a_batch_taken_twice_leaves_its_rows_once(spark, sf001):
    lake = SalesLake(spark, sf001)
    changes, base = lake.raw("order_changes"), order_base(lake)
    root = tempfile.mkdtemp(prefix="twice-")
    os.makedirs(f"{root}/arrive")
    _deliver(changes, f"{root}/arrive", "a", [F.col("change_seq") % 2 == 0, F.col("change_seq") % 2 == 1])
    run_change_stream(spark, base, f"{root}/arrive", f"{root}/state", max_files_per_batch=1)
    # As if the run had stopped before it could note that the last batch was done.
    for name in ("1", ".1.crc"):
        os.remove(f"{root}/state/checkpoint/commits/{name}")
    out = run_change_stream(spark, base, f"{root}/arrive", f"{root}/state", max_files_per_batch=1)
    assert len(os.listdir(f"{root}/state/history/batch=1")) == 2
    assert _same(read_history(spark, "order_changes", f"{root}/state").select(changes.columns), changes)
    assert _same(out, apply_changes(base, changes, ["order_id"]))


def test_jobs_read_tables_stored_as_folders(spark, sf001):
    root = tempfile.mkdtemp(prefix="folders-")
    for table in ("sales_order", "order_changes", "sales_order_parts"):
        read_raw(spark, sf001, table).repartition(3).write.parquet(f"{root}/{table}.parquet")
    assert _same(streams.stream_order_changes(spark, root), apply_changes_job(spark, sf001))
    wanted = curate(read_raw(spark, sf001, "sales_order_parts"), CURATION_SPECS["sales_order_parts"], "2025-01-01")
    assert _same(streams.stream_new_files(spark, root).drop("etl_timestamp"), wanted.drop("etl_timestamp"))


def test_delete_then_late_update_stays_deleted(spark):
    root = tempfile.mkdtemp(prefix="late-")
    arrive = f"{root}/arrive"
    os.makedirs(arrive)
    cols = ("change_seq long, op string, commit_ts timestamp_ntz, order_id long, customer_id long, "
            "order_date timestamp_ntz, invoice_number string, payment_method string, subtotal decimal(12,2), "
            "tax decimal(12,2), total_amount decimal(12,2), order_type string, status string, updated_at timestamp_ntz")
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    # Made-up changes of one order: insert, delete, then an older update landing late.
    rows = [(1, "I", t, 7, 1, t, "INV-2024-000001", "Cash", None, None, None, "Parts", "Completed", t),
            (3, "D", t, 7, None, None, None, None, None, None, None, None, None, t),
            (2, "U", t, 7, 1, t, "INV-2024-000001", "Cash", None, None, None, "Parts", "Refunded", t)]
    feed = spark.createDataFrame(rows, cols)
    _deliver(feed, arrive, "c", [F.col("change_seq") == 1, F.col("change_seq") == 3, F.col("change_seq") == 2])
    base = spark.createDataFrame([], cols).select("order_id", "customer_id", "order_date", "invoice_number",
                                                  "payment_method", "subtotal", "tax", "total_amount",
                                                  "order_type", "status", "updated_at")
    out = run_change_stream(spark, base, arrive, f"{root}/state", max_files_per_batch=1)
    assert out.count() == 0


def test_file_stream_equals_batch_curation(spark, sf001):
    raw = SalesLake(spark, sf001).raw("sales_order_parts")
    expected = curate(raw, CURATION_SPECS["sales_order_parts"], "2025-01-01").drop("etl_timestamp")
    root = tempfile.mkdtemp(prefix="files-")
    arrive = f"{root}/arrive"
    os.makedirs(arrive)
    _deliver(raw, arrive, "p", [F.col("line_item_id") % 3 == 0])
    run_file_curation_stream(spark, "sales_order_parts", arrive, f"{root}/state")
    _deliver(raw, arrive, "q", [F.col("line_item_id") % 3 != 0, F.col("line_item_id") % 5 == 0])
    out = run_file_curation_stream(spark, "sales_order_parts", arrive, f"{root}/state",
                                   max_files_per_batch=1)
    assert _same(out.drop("etl_timestamp"), expected)
    # A rerun with nothing new keeps the same table.
    again = run_file_curation_stream(spark, "sales_order_parts", arrive, f"{root}/state")
    assert _same(again.drop("etl_timestamp"), expected)
