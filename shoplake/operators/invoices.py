"""Invoice numbers: 'INV-<year>-<sequence>' numbered per year without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.numbering import number_rows
from shoplake.operators.running import fold_before

# 'INV-', four year digits, '-', one or more sequence digits.
INVOICE_PATTERN = r"^INV-([0-9]{4})-([0-9]+)\z"


def used_numbers(orders: DataFrame, invoice: str = "invoice_number") -> DataFrame:
    """``year`` and ``seq`` of each row's invoice number, read from the text.

    NULL and malformed numbers are skipped; so are sequences too large for a bigint.
    """
    c = F.col(invoice)
    matches = c.rlike(INVOICE_PATTERN)
    seq = F.when(matches, F.regexp_extract(c, INVOICE_PATTERN, 2).try_cast("bigint"))
    return (orders.select(F.regexp_extract(c, INVOICE_PATTERN, 1).cast("int").alias("year"),
                          seq.alias("seq"))
            .filter(F.col("seq").isNotNull()))


def max_invoice_by_year(orders: DataFrame, invoice: str = "invoice_number") -> DataFrame:
    """Highest invoice sequence used per invoice year; see ``used_numbers``."""
    return used_numbers(orders, invoice).groupBy("year").agg(F.max("seq").alias("max_seq"))


def unused_numbers(used: DataFrame) -> DataFrame:
    """Each year's unbroken runs of unused numbers between 1 and its highest used one.

    ``used`` is the output of ``used_numbers``; repeated numbers count once.
    """
    numbers = used.where("seq > 0").distinct()
    followed = fold_before(numbers, "seq", "seq", F.max, "previous", ["year"])
    first, last = F.coalesce("previous", F.lit(0)) + 1, F.col("seq") - 1
    return followed.select("year", first.alias("first_seq"), last.alias("last_seq"),
                           (last - first + 1).alias("missing")).where("missing > 0")


def format_invoice(year, seq) -> F.Column:
    """'INV-<year>-<seq>' with the sequence zero-padded to at least six digits."""
    return F.format_string("INV-%04d-%06d", year, seq)


def assign_invoices(lines: DataFrame, used: DataFrame, date: str = "order_date",
                    order: str = "line_no") -> DataFrame:
    """Number ``lines`` per year of ``date`` in ``order``, after the year's
    highest used sequence (0 when none): adds ``year``, ``seq`` and
    ``invoice_number``.

    ``used`` is ``max_invoice_by_year`` output; it has one row per year, at
    most ten thousand, so it is broadcast.
    """
    with_year = lines.withColumn("year", F.year(date))
    numbered = number_rows(with_year, order, partition_by=["year"], out="__n", materialize=True, few_groups=True)
    return (numbered.join(F.broadcast(used), "year", "left")
            .withColumn("seq", F.coalesce("max_seq", F.lit(0)) + F.col("__n"))
            .withColumn("invoice_number", format_invoice(F.col("year"), F.col("seq")))
            .drop("__n", "max_seq"))
