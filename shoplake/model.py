"""The sales model: raw table schemas and the curation spec of each table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.money import parse_money

# Explicit schemas of the raw snapshots and feeds, so that reading never
# infers types and a drifting file fails loudly instead of silently.
RAW_DDL = {
    "customers": (
        "customer_id bigint, first_name string, last_name string, email string, "
        "phone string, address string, city string, state string, zip_code string, "
        "created_at timestamp_ntz"),
    "auto_parts": (
        "sku string, name string, description string, inventory_date date, "
        "vendor string, price decimal(10,2)"),
    "service": (
        "serviceid string, service string, category string, labor_minutes int, "
        "labor_cost string"),
    "service_parts": (
        "service_part_id bigint, serviceid string, sku string, quantity int, "
        "created_at timestamp_ntz"),
    "sales_order": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, "
        "invoice_number string, payment_method string, subtotal decimal(12,2), "
        "tax decimal(12,2), total_amount decimal(12,2), order_type string, "
        "status string, notes string, created_at timestamp_ntz, updated_at timestamp_ntz"),
    "sales_order_parts": (
        "line_item_id bigint, order_id bigint, part_id int, sku string, "
        "part_description string, quantity int, unit_price decimal(10,2), "
        "line_total decimal(12,2), created_at timestamp_ntz"),
    "sales_order_services": (
        "line_item_id bigint, order_id bigint, serviceid string, "
        "service_description string, quantity int, labor_minutes int, "
        "labor_cost decimal(10,2), parts_cost decimal(10,2), line_total decimal(12,2), "
        "vehicle_id int, technician_id int, service_status string, created_at timestamp_ntz"),
    "order_changes": (
        "change_seq bigint, op string, commit_ts timestamp_ntz, order_id bigint, "
        "customer_id bigint, order_date timestamp_ntz, invoice_number string, "
        "payment_method string, subtotal decimal(12,2), tax decimal(12,2), "
        "total_amount decimal(12,2), order_type string, status string, "
        "updated_at timestamp_ntz"),
    "order_feed": (
        "order_id string, customer_id string, order_date string, invoice_number string, "
        "payment_method string, subtotal string, tax string, total_amount string, "
        "order_type string, status string, line_no bigint"),
    "order_part_feed": (
        "order_id string, sku string, part_description string, quantity string, "
        "unit_price string, line_total string, line_no bigint"),
    "order_service_feed": (
        "order_id string, serviceid string, service_description string, quantity string, "
        "labor_minutes string, labor_cost string, parts_cost string, line_total string, "
        "vehicle_id string, technician_id string, service_status string, line_no bigint"),
    "customer_feed": (
        "first_name string, last_name string, email string, phone string, address string, "
        "city string, state string, zip string, line_no bigint"),
}


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[table])


def raw_columns(table: str) -> list[str]:
    return [f.name for f in raw_schema(table).fields]


# Columns an order change image carries besides its bookkeeping.
CHANGE_IMAGE_COLUMNS = [
    "order_id", "customer_id", "order_date", "invoice_number", "payment_method",
    "subtotal", "tax", "total_amount", "order_type", "status", "updated_at",
]

# Column order of the order feed and of any order CSV the library writes.
ORDER_FEED_COLUMNS = [
    "order_id", "customer_id", "order_date", "invoice_number", "payment_method",
    "subtotal", "tax", "total_amount", "order_type", "status",
]


@dataclass(frozen=True)
class CurationSpec:
    """How one raw table becomes its curated table.

    ``key``          record key; one row per key survives.
    ``ordering``     the row with the greatest value wins (NULL lowest); ties
                     go to the row greatest in the remaining columns.
    ``keep``         predicate a surviving row must pass, applied after the
                     choice so that a failing newest row drops the key.
    ``prepare``      typing applied before the choice (e.g. currency text).
    ``partitions``   derived partition columns: name -> expression.
    ``partition_by`` physical partition columns of the written table.
    """

    table: str
    key: tuple[str, ...]
    ordering: str | None
    keep: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    partitions: Callable[[], dict[str, Column]] = field(default=lambda: {})
    partition_by: tuple[str, ...] = ()


def _with_labor_cost(df: DataFrame) -> DataFrame:
    return df.withColumn("labor_cost", parse_money("labor_cost", 10, 2))


def _unknown_if_null(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("UNKNOWN"))


CURATION_SPECS: dict[str, CurationSpec] = {
    "sales_order": CurationSpec(
        table="sales_order", key=("order_id",), ordering="updated_at",
        keep=lambda: (F.col("total_amount") > 0) & F.col("order_date").isNotNull(),
        partitions=lambda: {"year": F.year("order_date"), "month": F.month("order_date")},
        partition_by=("year", "month")),
    "customers": CurationSpec(
        table="customers", key=("customer_id",), ordering="created_at",
        keep=lambda: (F.col("email").isNotNull() & F.col("first_name").isNotNull()
                      & F.col("last_name").isNotNull()),
        partitions=lambda: {"state_partition": _unknown_if_null("state")},
        partition_by=("state_partition",)),
    "auto_parts": CurationSpec(
        table="auto_parts", key=("sku",), ordering="inventory_date",
        keep=lambda: F.col("price") > 0,
        partitions=lambda: {"vendor_partition": _unknown_if_null("vendor")},
        partition_by=("vendor_partition",)),
    "service": CurationSpec(
        table="service", key=("serviceid",), ordering=None,
        keep=lambda: F.col("labor_cost") >= 0,
        prepare=_with_labor_cost,
        partitions=lambda: {"category_partition": _unknown_if_null("category")},
        partition_by=("category_partition",)),
    "service_parts": CurationSpec(
        table="service_parts", key=("service_part_id",), ordering="created_at",
        keep=lambda: (F.col("serviceid").isNotNull() & F.col("sku").isNotNull()
                      & (F.col("quantity") > 0))),
    "sales_order_parts": CurationSpec(
        table="sales_order_parts", key=("line_item_id",), ordering="created_at",
        keep=lambda: (F.col("order_id").isNotNull() & (F.col("quantity") > 0)
                      & (F.col("line_total") > 0))),
    "sales_order_services": CurationSpec(
        table="sales_order_services", key=("line_item_id",), ordering="created_at",
        keep=lambda: (F.col("order_id").isNotNull() & F.col("serviceid").isNotNull()
                      & (F.col("quantity") > 0) & (F.col("line_total") > 0))),
}

# The seven tables of the source database, in a stable order.
SOURCE_TABLES = ["sales_order", "customers", "auto_parts", "service", "service_parts",
                 "sales_order_parts", "sales_order_services"]
