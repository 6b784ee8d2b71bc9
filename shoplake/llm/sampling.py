"""Bounded samples of labelled texts, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(rows: DataFrame, label: str, text: str, per_label: int,
                   max_chars: int = 16_384) -> dict[object, list[str]]:
    """Up to ``per_label`` different texts for each label, as lists on the driver.

    The choice depends on a hash of the text alone, so it is the same however
    the table is stored, and copies of one text count once.  Rows without a
    label or text and texts over ``max_chars`` characters are passed over,
    which bounds what reaches the driver by labels x ``per_label`` x
    ``max_chars``.  Texts come in the order of their hash.
    """
    pool = rows.select(F.col(label).alias("label"), F.col(text).alias("text")).where(
        F.col("label").isNotNull() & (F.length("text") > 0))
    draw = F.xxhash64("text")
    thinned, names = thin_out(pool, "label", draw, 16 * per_label)
    few = thinned.where(F.length("text") <= max_chars).distinct().withColumn("draw", draw)
    ranked = few.withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy("draw", "text")))
    chosen = ranked.where(F.col("nth") <= per_label).select("label", "nth", "text").collect()
    texts: dict[object, list[str]] = {value: [] for value in names}
    for row in sorted(chosen, key=lambda r: r["nth"]):
        texts[row["label"]].append(row["text"])
    return texts


def thin_out(rows: DataFrame, label: str, draw: Column, wanted: int) -> tuple[DataFrame, list]:
    """About ``wanted`` rows of each label, those with small hashes, and the labels there are.

    Later steps that rank the rows of a label then never meet the whole table.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(F.count(F.lit(1))).collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, wanted / n))).otherwise(share)
    return rows.where(F.pmod(draw, F.lit(1_000_003)) < share * 1_000_003), sorted(counts, key=str)
