"""Order documents: an order nested with its lines, and back to tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans.lake import SalesLake
from shoplake.plans.curation import CURATED_TABLES_SQL
from shoplake.session import new_run_dir, stage

PART_FIELDS = ["line_item_id", "sku", "quantity", "unit_price", "line_total"]
SERVICE_FIELDS = ["line_item_id", "serviceid", "labor_cost", "parts_cost", "line_total"]
HEADER_FIELDS = ["order_id", "customer_id", "order_date", "order_type", "total_amount"]


def _nested(lines: DataFrame, fields: Sequence[str], name: str) -> DataFrame:
    # Sorting an array of structs orders by the first field, line_item_id.
    return lines.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def nest_orders(orders: DataFrame, parts: DataFrame, services: DataFrame, header_fields: Sequence[str] = HEADER_FIELDS,
                part_fields: Sequence[str] = PART_FIELDS, service_fields: Sequence[str] = SERVICE_FIELDS) -> DataFrame:
    """One document per order: header fields plus sorted parts and services lists.

    Lines of orders that are not in ``orders`` are dropped first (a semi
    join), so an orphan order id never gets collected; the remaining lines
    are grouped per order before the join, so one row per order travels to
    it.  An order without lines gets empty lists.
    """
    keys = orders.select("order_id")
    p = _nested(parts.join(keys, "order_id", "left_semi"), part_fields, "parts")
    s = _nested(services.join(keys, "order_id", "left_semi"), service_fields, "services")
    docs = orders.select(*header_fields).join(p, "order_id", "left").join(s, "order_id", "left")
    return docs.withColumns({
        "parts": F.coalesce("parts", F.array().cast(p.schema["parts"].dataType)),
        "services": F.coalesce("services", F.array().cast(s.schema["services"].dataType))})


def flatten(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Headers without the lists, and one row per element of each list."""
    headers = docs.drop("parts", "services")
    parts = docs.select("order_id", F.inline("parts"))
    services = docs.select("order_id", F.inline("services"))
    return headers, parts, services


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each curated order nested with its curated parts and service lines."""
    lake = SalesLake(spark, source_dir)
    return nest_orders(lake.curated("sales_order"), lake.curated("sales_order_parts"),
                       lake.curated("sales_order_services"))


def flatten_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order documents split back into tables; returns the parts line table.

    The header table and the service line table are written next to it.  The
    documents are stored first, so that all three are read from one computation.
    """
    docs = stage(order_documents(spark, source_dir), "order-documents")
    headers, parts, services = flatten(docs)
    out = new_run_dir(spark, "flattened-orders")
    headers.write.parquet(f"{out}/headers")
    services.write.parquet(f"{out}/services")
    return parts


ORDER_DOCUMENTS_SQL = CURATED_TABLES_SQL + """
SELECT o.order_id, o.customer_id, o.order_date, o.order_type, o.total_amount,
  coalesce((SELECT list({'line_item_id': p.line_item_id, 'sku': p.sku, 'quantity': p.quantity,
                         'unit_price': p.unit_price, 'line_total': p.line_total} ORDER BY p.line_item_id)
            FROM c_sales_order_parts p WHERE p.order_id = o.order_id), []) AS parts,
  coalesce((SELECT list({'line_item_id': s.line_item_id, 'serviceid': s.serviceid, 'labor_cost': s.labor_cost,
                         'parts_cost': s.parts_cost, 'line_total': s.line_total} ORDER BY s.line_item_id)
            FROM c_sales_order_services s WHERE s.order_id = o.order_id), []) AS services
FROM c_sales_order o
"""

FLATTEN_ORDERS_SQL = CURATED_TABLES_SQL + """
SELECT p.order_id, p.line_item_id, p.sku, p.quantity, p.unit_price, p.line_total
FROM c_sales_order_parts p WHERE p.order_id IN (SELECT order_id FROM c_sales_order)
"""
