"""Typing text feeds and marking each line's faults.

A feed line is typed column by column; every problem becomes a code in the
line's ``issues`` list (sorted) and the values stay as read, so a fault is
visible next to the value that caused it.  Callers decide which codes
quarantine a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.dates import parse_timestamp_strict
from shoplake.functions.money import parse_amount, parse_integer
from shoplake.functions.text import blank_to_null

# Lines dated outside the generated range, as half-open bounds.
RANGE_START = "2021-06-07 00:00:00"
RANGE_END_EXCLUSIVE = "2025-01-01 00:00:00"


def codes(*pairs: tuple[str, Column]) -> Column:
    """Sorted list of the codes whose condition holds (NULL conditions do not)."""
    return F.array_sort(F.array_compact(F.array(
        *[F.when(cond, F.lit(code)) for code, cond in pairs])))


def first_lines(df: DataFrame, key: str, order: str) -> DataFrame:
    """Per non-NULL key, the smallest ``order`` value (partially aggregated)."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min(order).alias("__first_" + order)))


def mark_repeats(df: DataFrame, key: str, order: str, flag: str, among: Column | None = None) -> DataFrame:
    """``flag`` is true on every line after the first, by ``order``, of its key.

    With ``among``, only lines for which it holds count as the first.

    Uses an aggregate and a join rather than a window over the key, so that
    adaptive execution can split a key that holds many lines.
    """
    firsts = first_lines(df if among is None else df.filter(among), key, order)
    return (df.join(firsts, key, "left")
            .withColumn(flag, F.coalesce(F.col(order) > F.col("__first_" + order), F.lit(False)))
            .drop("__first_" + order))


def typed_order_feed(feed: DataFrame) -> DataFrame:
    """Order-header feed lines typed, with issues and quarantine flag."""
    t = {c: blank_to_null(c) for c in
         ["order_id", "customer_id", "order_date", "invoice_number", "payment_method",
          "subtotal", "tax", "total_amount", "order_type", "status"]}
    typed = feed.select(
        "line_no",
        parse_integer(t["order_id"], "bigint").alias("order_id"),
        parse_integer(t["customer_id"], "bigint").alias("customer_id"),
        parse_timestamp_strict(t["order_date"]).alias("order_date"),
        t["invoice_number"].alias("invoice_number"),
        t["payment_method"].alias("payment_method"),
        parse_amount(t["subtotal"]).alias("subtotal"),
        parse_amount(t["tax"]).alias("tax"),
        parse_amount(t["total_amount"]).alias("total_amount"),
        t["order_type"].alias("order_type"),
        t["status"].alias("status"),
        *[t[c].isNull().alias(f"__missing_{c}") for c in t],
    )
    typed = mark_repeats(typed, "order_id", "line_no", "__repeat")
    miss = lambda c: F.col(f"__missing_{c}")
    bad = lambda c: ~miss(c) & F.col(c).isNull()
    date = F.col("order_date")
    issues = codes(
        *[(f"missing_{c}", miss(c)) for c in
          ["customer_id", "order_date", "invoice_number", "payment_method", "subtotal", "tax",
           "total_amount"]],
        *[(f"bad_{c}", bad(c)) for c in
          ["order_id", "customer_id", "order_date", "subtotal", "tax", "total_amount"]],
        *[(f"negative_{c}", F.col(c) < 0) for c in ["subtotal", "tax", "total_amount"]],
        ("future_date", date >= F.lit(RANGE_END_EXCLUSIVE).cast("timestamp_ntz")),
        ("past_date", date < F.lit(RANGE_START).cast("timestamp_ntz")),
        ("duplicate_order_id", F.col("__repeat")),
    )
    tolerated = F.array(F.lit("missing_payment_method"), F.lit("missing_subtotal"), F.lit("missing_tax"))
    return (typed.withColumn("issues", issues)
            .withColumn("quarantined", F.size(F.array_except("issues", tolerated)) > 0)
            .select("line_no", "order_id", "customer_id", "order_date", "invoice_number",
                    "payment_method", "subtotal", "tax", "total_amount", "order_type", "status",
                    "issues", "quarantined"))


def _typed_lines(feed: DataFrame, integers: dict[str, str], amounts: dict[str, str],
                 texts: Sequence[str], required: Sequence[str], negatives: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    values = {c: blank_to_null(c) for c in list(integers) + list(amounts) + list(texts)}
    exprs = {}
    for c, type_name in integers.items():
        exprs[c] = parse_integer(values[c], type_name)
    for c, type_name in amounts.items():
        p, s = type_name[len("decimal("):-1].split(",")
        exprs[c] = parse_amount(values[c], int(p), int(s))
    for c in texts:
        exprs[c] = values[c]
    typed = feed.select("line_no", *[e.alias(c) for c, e in exprs.items()])
    issues = codes(
        *[(f"bad_{c}", F.col(c).isNull()) for c in required],
        ("zero_quantity", F.col("quantity") <= 0),
        *[(f"negative_{c}", F.col(c) < 0) for c in negatives],
    )
    return (typed.withColumn("issues", issues)
            .withColumn("quarantined", F.size("issues") > 0)
            .select("line_no", *columns, "issues", "quarantined"))


def typed_part_feed(feed: DataFrame) -> DataFrame:
    """Parts-line feed typed, with issues; any issue quarantines the line."""
    return _typed_lines(
        feed, integers={"order_id": "bigint", "quantity": "int"},
        amounts={"unit_price": "decimal(10,2)", "line_total": "decimal(12,2)"},
        texts=["sku", "part_description"],
        required=["order_id", "quantity", "unit_price", "line_total"],
        negatives=["unit_price", "line_total"],
        columns=["order_id", "sku", "part_description", "quantity", "unit_price", "line_total"])


def typed_service_feed(feed: DataFrame) -> DataFrame:
    """Service-line feed typed, with issues; any issue quarantines the line."""
    return _typed_lines(
        feed, integers={"order_id": "bigint", "quantity": "int", "labor_minutes": "int",
                        "vehicle_id": "int", "technician_id": "int"},
        amounts={"labor_cost": "decimal(10,2)", "parts_cost": "decimal(10,2)",
                 "line_total": "decimal(12,2)"},
        texts=["serviceid", "service_description", "service_status"],
        required=["order_id", "quantity", "labor_minutes", "labor_cost", "line_total"],
        negatives=["labor_cost", "parts_cost", "line_total"],
        columns=["order_id", "serviceid", "service_description", "quantity", "labor_minutes",
                 "labor_cost", "parts_cost", "line_total", "vehicle_id", "technician_id",
                 "service_status"])


# What a customer's email must look like: text on both sides of one '@', no space or tab.
EMAIL_PATTERN = r"^[^@ \t]+@[^@ \t]+\z"


def typed_customer_feed(feed: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Customer feed lines trimmed, with issues; any issue quarantines the line.

    ``limits`` holds the greatest length of each column.  Emails are compared
    in lower case.  The first line of an email without another fault is the
    one that isn't a duplicate, so no email has two clean lines.
    """
    values = {c: blank_to_null(c) for c in limits}
    values["email"] = F.lower(values["email"])
    typed = feed.select("line_no", *[v.alias(c) for c, v in values.items()])
    faults = codes(
        *[(f"missing_{c}", F.col(c).isNull()) for c in ("first_name", "last_name", "email")],
        ("bad_email", ~F.col("email").rlike(EMAIL_PATTERN)),
        *[(f"too_long_{'zip_code' if c == 'zip' else c}", F.length(c) > n) for c, n in limits.items()])
    marked = mark_repeats(typed.withColumn("issues", faults), "email", "line_no", "__repeat", F.size("issues") == 0)
    repeat = F.when(F.col("__repeat"), F.array(F.lit("duplicate_email"))).otherwise(F.array().cast("array<string>"))
    return marked.withColumn("issues", F.array_sort(F.concat("issues", repeat))).select(
        "line_no", "first_name", "last_name", "email", "phone", "address", "city", "state", F.col("zip").alias("zip_code"),
        "issues", (F.size("issues") > 0).alias("quarantined"))
