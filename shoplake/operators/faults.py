"""Fault injection: dirty a clean feed at configured rates for load tests.

Rules on one column form a chain: each step draws independently and the
first hit wins.  Draws are seeded hashes of the line key, so the same seed
dirties the same cells on any cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.draws import uniform, uniform_int
from shoplake.functions.money import parse_amount
from shoplake.functions.text import is_blank
from shoplake.operators.numbering import number_rows
from shoplake.session import stage

# Configured fault rates of generated feeds, grouped and named as the
# validation manifest records them.
DATA_QUALITY_RATES = {
    "missing_values": {"customer_id_rate": 0.007, "order_date_rate": 0.0002, "tax_rate": 0.001,
                       "invoice_number_rate": 0.0005, "payment_method_rate": 0.002,
                       "subtotal_rate": 0.0003},
    "invalid_data": {"invalid_date_format_rate": 0.0008, "whitespace_customer_id_rate": 0.001,
                     "formatted_number_rate": 0.0015, "currency_symbol_rate": 0.0005},
    "edge_cases": {"duplicate_order_id_rate": 0.0001, "negative_amount_rate": 0.0005,
                   "future_date_rate": 0.001, "past_date_rate": 0.0008, "zero_quantity_rate": 0.0003},
}

# Malformed date texts written in place of an order date.
BAD_DATE_TEXTS = ["2024-13-45", "2024-02-30", "invalid-date", "2024/06/15", "06-15-2024",
                  "2024-6-7 25:99:99"]
# The four ways a customer id gets padded: space before, after, both, two on both.
PADDINGS = [(" ", ""), ("", " "), (" ", " "), ("  ", "  ")]


@dataclass(frozen=True)
class Fault:
    """One step of a chain: ``name`` fires with ``rate`` and rewrites the value."""

    name: str
    rate: float
    rewrite: Callable[[Column, int, str], Column]


def fault_chain(df: DataFrame, column: str, steps: Sequence[Fault], seed: int, key: str = "line_no",
                eligible: Column | None = None, kind: str | None = None) -> DataFrame:
    """Apply a first-hit-wins chain of faults to ``column``.

    ``eligible`` limits which rows may be hit (default: every row);
    ``kind`` (optional) names a column that records the fault that fired.
    """
    ok = F.lit(True) if eligible is None else eligible
    value = F.col(column)
    fired = F.lit(None).cast("string")
    hits = []
    for step in steps:
        hits.append((step, ok & (uniform(seed, f"{column}:{step.name}", key) < F.lit(step.rate))))
    new_value = value
    new_kind = fired
    for step, hit in reversed(hits):
        tag = f"{column}:{step.name}:pick"
        new_value = F.when(hit, step.rewrite(value, seed, tag)).otherwise(new_value)
        new_kind = F.when(hit, F.lit(step.name)).otherwise(new_kind)
    out = df.withColumn(column, new_value)
    if kind:
        out = out.withColumn(kind, new_kind)
    return out


def amount_value(c: Column) -> Column:
    """The decimal an amount text stands for ($ and separators ignored)."""
    return parse_amount(c, 38, 2)


def blank(c: Column, seed: int, tag: str) -> Column:
    return F.lit(None).cast("string")


def bad_date(c: Column, seed: int, tag: str) -> Column:
    pick = uniform_int(1, len(BAD_DATE_TEXTS), seed, tag, "line_no").cast("int")
    return F.element_at(F.array(*[F.lit(t) for t in BAD_DATE_TEXTS]), pick)


def pad(c: Column, seed: int, tag: str) -> Column:
    pick = uniform_int(1, len(PADDINGS), seed, tag, "line_no").cast("int")
    left = F.element_at(F.array(*[F.lit(a) for a, _ in PADDINGS]), pick)
    right = F.element_at(F.array(*[F.lit(b) for _, b in PADDINGS]), pick)
    return F.concat(left, c, right)


def negative(c: Column, seed: int, tag: str) -> Column:
    return (-F.abs(amount_value(c))).cast("string")


def with_commas(c: Column, seed: int, tag: str) -> Column:
    return F.format_number(amount_value(c), 2)


def with_dollar(c: Column, seed: int, tag: str) -> Column:
    return F.concat(F.lit("$"), amount_value(c).cast("string"))


def zero(c: Column, seed: int, tag: str) -> Column:
    return F.lit("0")


def shifted_midnight(base: str, direction: int) -> Callable[[Column, int, str], Column]:
    """A midnight 1..365 days after (direction 1) or before (-1) ``base``."""
    def rewrite(c: Column, seed: int, tag: str) -> Column:
        d = uniform_int(1, 365, seed, tag, "line_no").cast("int")
        day = F.date_add(F.lit(base).cast("date"), d * F.lit(direction))
        return F.concat(day.cast("string"), F.lit(" 00:00:00"))
    return rewrite


def reuse_earlier_ids(df: DataFrame, rate: float, seed: int, key: str = "order_id",
                      order: str = "line_no") -> DataFrame:
    """Give a few lines the ``key`` of an earlier line that is not itself altered.

    The first line is never altered.  An altered line at position r, with q
    altered lines up to and including it, has r - q unaltered lines before
    it; it takes the j-th of them, j uniform in 1..r-q.  Ordinals come from
    gapless numbering, so nothing is collected or scanned in one task.
    """
    stored = stage(df, "numbered-lines")
    # Only positions and ids are numbered; whole lines are read once more, at the end.
    ranked = number_rows(stored.select(order, key), order, out="__r", size=stored.count())
    hit = (F.col("__r") > 1) & (uniform(seed, "duplicate_key", order) < F.lit(rate))
    marked = stage(ranked.withColumn("altered", hit), "duplicate-keys")
    kept = number_rows(marked.filter(~F.col("altered")).select(order, key), order, out="__k")
    altered = number_rows(marked.filter(F.col("altered")).select(order, "__r"), order, out="__q")
    # The altered lines are few; once they are stored, Spark knows that and moves only them.
    target = stage(altered.withColumn(
        "__k", F.lit(1) + F.floor(uniform(seed, "duplicate_key:pick", order)
                                  * (F.col("__r") - F.col("__q")).cast("double")).cast("bigint")), "altered-lines")
    new_ids = stage(target.join(kept.select("__k", F.col(key).alias("__new")), "__k")
                    .select(order, "__new", F.lit(True).alias("__hit")), "reused-ids")
    return (stored.join(new_ids, order, "left")
            .withColumn("altered", F.coalesce("__hit", F.lit(False)))
            .withColumn("original_" + key, F.col(key))
            .withColumn(key, F.coalesce("__new", F.col(key)))
            .drop("__new", "__hit"))


def not_blank(c: str) -> Column:
    return ~is_blank(c)
