"""Streaming jobs over the raw tables of a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.changes import order_base
from shoplake.plans.lake import SalesLake
from shoplake.session import new_run_dir
from shoplake.sources.snapshots import raw_path
from shoplake.streaming.changes import run_change_stream
from shoplake.streaming.files import run_file_curation_stream


def stream_order_changes(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Keep the current order table up to date from the change files that have arrived.

    The table is published as ``current_orders``.  With the ``state_dir`` of an
    earlier run, only files that came since are read.
    """
    return run_change_stream(spark, order_base(SalesLake(spark, source_dir)), raw_path(source_dir, "order_changes"),
                             state_dir or new_run_dir(spark, "order-changes-stream"), register_as="current_orders")


def stream_new_files(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Curate parts lines from the raw files that have arrived, each file once.

    The table is published as ``current_order_parts``; ``state_dir`` is as in
    ``stream_order_changes``.
    """
    return run_file_curation_stream(spark, "sales_order_parts", raw_path(source_dir, "sales_order_parts"),
                                    state_dir or new_run_dir(spark, "order-parts-stream"),
                                    register_as="current_order_parts")
