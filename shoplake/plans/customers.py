"""Merging customers who are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.text import trim_spaces_tabs
from shoplake.model import CURATION_SPECS
from shoplake.operators.sizing import broadcast_if_small
from shoplake.plans.curation import CURATED_TABLES_SQL
from shoplake.plans.lake import SalesLake
from shoplake.session import new_run_dir, run_concurrently, stage
from shoplake.sources.tables import register_table, write_table


def people_by_email(customers: DataFrame) -> DataFrame:
    """One row per person: ``customer_id`` (the smallest), ``email`` as compared and ``merged_ids``, ascending.

    Emails are compared without spaces and tabs around them and in lower case.
    Customers whose email is empty then are people of their own; their ids
    keep them apart, so they never meet in one group.
    """
    email = F.lower(trim_spaces_tabs("email"))
    rows = customers.select("customer_id", email.alias("email"), F.when(email == "", F.col("customer_id")).alias("alone"))
    return rows.groupBy("email", "alone").agg(F.sort_array(F.collect_set("customer_id")).alias("merged_ids")).select(
        F.element_at("merged_ids", 1).alias("customer_id"), "email", "merged_ids")


def remaining_ids(people: DataFrame) -> DataFrame:
    """``customer_id`` and ``remaining_id`` of each customer that was merged into another."""
    return people.where(F.size("merged_ids") > 1).select(
        F.explode("merged_ids").alias("id"), F.col("customer_id").alias("remaining_id")).where("id <> remaining_id").select(
        F.col("id").alias("customer_id"), "remaining_id")


def rekey(rows: DataFrame, moved: DataFrame) -> DataFrame:
    """Rows with the remaining id of their customer; others keep their ``customer_id``."""
    return rows.join(broadcast_if_small(moved), "customer_id", "left").withColumn(
        "customer_id", F.coalesce("remaining_id", "customer_id")).select(*rows.columns)


def revenue_of(people: DataFrame, orders: DataFrame) -> DataFrame:
    """People with the number and total of their ``orders``, which carry remaining ids."""
    sums = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                             F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
    return people.join(sums, "customer_id", "left").fillna(0, ["orders", "revenue"])


def unify_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge customers with the same email address and move their orders to the one that remains.

    The remaining customers and all orders are stored and registered as
    ``unified_customers`` and ``unified_orders``.
    """
    lake = SalesLake(spark, source_dir)
    customers = stage(lake.curated("customers"), "customers")
    people = stage(people_by_email(customers), "people")
    tables = {"unified_customers": (customers.join(people.select("customer_id"), "customer_id", "left_semi"), "customers"),
              "unified_orders": (rekey(lake.curated("sales_order"), stage(remaining_ids(people), "merged-customers")),
                                 "sales_order")}

    def store(name: str, rows: DataFrame, table: str) -> DataFrame:
        path, spec = new_run_dir(spark, name.replace("_", "-")), CURATION_SPECS[table]
        write_table(rows, path, spec.partition_by, spec.key)
        return register_table(spark, name, path, spec.partition_by)

    stored = run_concurrently({n: (lambda n=n: store(n, *tables[n])) for n in tables})
    return revenue_of(people, stored["unified_orders"]).select("customer_id", "email", "merged_ids", "orders", "revenue")


UNIFY_CUSTOMERS_SQL = CURATED_TABLES_SQL + r""",
people AS (
  SELECT min(customer_id) AS customer_id, email, list_sort(list(customer_id)) AS merged_ids
  FROM (SELECT customer_id, lower(trim(email, E' \t')) AS email FROM c_customers)
  GROUP BY email, CASE WHEN email = '' THEN customer_id END),
ids AS (SELECT customer_id AS person, unnest(merged_ids) AS customer_id FROM people),
sums AS (
  SELECT person, count(*) AS orders, sum(total_amount) AS revenue
  FROM c_sales_order JOIN ids USING (customer_id) GROUP BY person)
SELECT customer_id, email, merged_ids, coalesce(orders, 0) AS orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM people LEFT JOIN sums ON person = customer_id
"""
