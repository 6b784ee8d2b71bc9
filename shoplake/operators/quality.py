"""Data-quality checks: row rules, key uniqueness, references, profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_violations(df: DataFrame, rules: dict[str, Column], out: str = "violations") -> DataFrame:
    """Add ``out``: the sorted names of the rules a row breaks.

    A rule is a condition that is true when the row breaks it; a NULL
    condition does not break it, as a SQL CHECK lets NULL pass.
    """
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.withColumn(out, F.array_sort(names))


def failing_rows(df: DataFrame, rules: dict[str, Column], out: str = "violations") -> DataFrame:
    """Rows breaking at least one rule, with the rule names."""
    return rule_violations(df, rules, out).filter(F.size(out) > 0)


def failures_per_rule(checked: DataFrame, rules: Sequence[str],
                      col: str = "violations") -> DataFrame:
    """One row per rule with the number of rows breaking it (one pass)."""
    agg = checked.agg(*[F.count_if(F.array_contains(col, r)).alias(r) for r in rules])
    stack = ", ".join(f"'{r}', `{r}`" for r in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, failures)")


def too_long(c: str, limit: int) -> Column:
    return F.length(c) > limit


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows; rows with a NULL key part are ignored.

    The count is aggregated on the key with partial aggregation before the
    shuffle, so a heavily repeated value costs one row per task.
    """
    keys = list(keys)
    present = df.select(*keys).dropna(subset=keys)
    value = (F.col(keys[0]).cast("string") if len(keys) == 1
             else F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                    value.alias("key_value"), "row_count"))


def orphans(child: DataFrame, child_table: str, child_col: str, parent: DataFrame,
            parent_col: str) -> DataFrame:
    """Child values with no parent row, and how many child rows hold each.

    Children are counted per value first, so the anti join sees one row per
    distinct value rather than every child row.
    """
    counts = (child.select(F.col(child_col).alias("__v")).filter(F.col("__v").isNotNull())
              .groupBy("__v").agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias("__v")).filter(F.col("__v").isNotNull()).distinct()
    return (counts.join(parents, "__v", "left_anti")
            .select(F.lit(f"{child_table}.{child_col}").alias("link"),
                    F.col("__v").cast("string").alias("key_value"), "child_rows"))
