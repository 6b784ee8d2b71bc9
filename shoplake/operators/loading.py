"""Loading prospective customers: exact sampling and insert-if-absent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.draws import uniform
from shoplake.operators.cleanse import mark_repeats
from shoplake.operators.numbering import number_rows

# Column widths of the customer table; a longer value cannot be stored.
CUSTOMER_LENGTH_LIMITS = {
    "first_name": 100, "last_name": 100, "city": 100, "email": 200,
    "phone": 50, "address": 300, "state": 50, "zip": 20,
}
# Largest sample taken with a top-n sort; bigger samples are numbered instead.
TOP_N_SAMPLE_LIMIT = 100_000


def sample_exact(df: DataFrame, n: int, seed: int, key: str = "line_no") -> DataFrame:
    """Exactly ``n`` distinct rows, uniformly without replacement.

    Every row draws a seeded hash of its key; the ``n`` smallest draws win.
    The choice depends only on (seed, key), never on partitioning.  Raises
    ``ValueError`` when the input has fewer than ``n`` rows.
    """
    total = df.count()
    if n > total:
        raise ValueError(f"cannot sample {n} rows from {total}")
    drawn = df.withColumn("__u", uniform(seed, "sample", key))
    if n <= TOP_N_SAMPLE_LIMIT:
        chosen = drawn.orderBy("__u", key).limit(n)
    else:
        # The draws are uniform, so equal-width buckets of them are balanced.
        drawn = drawn.withColumn("__u_rank", F.col("__u") * F.lit(float(2 ** 53)))
        chosen = number_rows(drawn, "__u_rank", tiebreak=[key], out="__pick").filter(
            F.col("__pick") <= n).drop("__pick", "__u_rank")
    return chosen.drop("__u")


def storable(limits: dict[str, int] = CUSTOMER_LENGTH_LIMITS) -> Column:
    """Names and email present (empty text passes) and no value too long."""
    ok = (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
          & F.col("email").isNotNull())
    for c, limit in limits.items():
        ok = ok & F.coalesce(F.length(c) <= limit, F.lit(True))
    return ok


def choose_new_customers(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines that insert a new customer, with their new ``customer_id``.

    A line is inserted when it is storable and its email (exact text) is
    neither stored nor held by an earlier inserted line; the first line of
    an email wins.  Ids continue after the highest stored id, increasing
    with ``line_no``, without gaps.
    """
    emails = stored.select("email").filter(F.col("email").isNotNull()).distinct()
    fresh = lines.filter(storable()).join(emails, "email", "left_anti")
    winners = mark_repeats(fresh, "email", "line_no", "__repeat").filter(~F.col("__repeat"))
    top = stored.agg(F.coalesce(F.max("customer_id"), F.lit(0)).cast("bigint")).scalar()
    numbered = number_rows(winners, "line_no", out="customer_id", offset=top, materialize=True)
    return numbered.drop("__repeat")


def as_customer_rows(inserted: DataFrame, run_ts: Column) -> DataFrame:
    """Inserted feed lines shaped as customer rows (zip stored as zip_code)."""
    return inserted.select("line_no", "customer_id", "first_name", "last_name", "email", "phone",
                           "address", "city", "state", F.col("zip").alias("zip_code"),
                           run_ts.alias("created_at"))
