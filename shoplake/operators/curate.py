"""Curation: latest row per key, row filters, load stamp, partition columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoplake.model import CurationSpec
from shoplake.operators.keys import latest_by_key


def run_timestamp(run_ts: dt.datetime | str | None) -> Column:
    """The load time as a ``timestamp_ntz`` literal (now when not given)."""
    if run_ts is None:
        return F.localtimestamp()
    return F.lit(str(run_ts)).cast("timestamp_ntz")


def curate(df: DataFrame, spec: CurationSpec, run_ts: dt.datetime | str | None = None,
           kept: Observation | None = None) -> DataFrame:
    """Turn raw rows into curated rows, one per key.

    The choice of row per key comes first and the filters second, so when a
    key's newest row fails a rule the key is dropped even if an older row
    would pass.  Rows without a key cannot be upserted and are left out
    before the choice.  Values pass unchanged; ``etl_timestamp`` and the derived
    partition columns are appended.  ``kept`` (optional) counts the rows that
    survive, observed in the same pass that produces them.
    """
    if spec.prepare is not None:
        df = spec.prepare(df)
    keyed = df.dropna(subset=list(spec.key))
    chosen = latest_by_key(keyed, spec.key, spec.ordering).filter(spec.keep())
    if kept is not None:
        chosen = chosen.observe(kept, F.count(F.lit(1)).alias("rows"))
    out = chosen.withColumn("etl_timestamp", run_timestamp(run_ts))
    derived = spec.partitions()
    if derived:
        out = out.withColumns(derived)
    return out


def upsert(target: DataFrame, batch: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Keyed upsert: batch rows replace target rows of the same key.

    Target keys absent from the batch keep their row; nothing is deleted.
    Both sides hold one row per key (curated tables do).
    Planned as an anti join of the target against the batch keys plus a
    union, so a small batch is broadcast and the large target is never
    shuffled.
    """
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_newest_wins(target: DataFrame, batch: DataFrame, keys: list[str] | tuple[str, ...],
                       ordering: str) -> DataFrame:
    """Keyed upsert in which a stored row survives only if it is strictly newer.

    When both sides hold a key the target row stays only when its
    ``ordering`` value is strictly greater than the batch row's; ties and a
    NULL target value let the batch win.  Keys on one side keep that row.
    Batch rows that lose are found from keys and ordering values alone, and
    the others are upserted, so a small batch never moves the stored table.
    Pass a stored batch: it is read several times.
    """
    keys = list(keys)
    incoming = batch.select(*keys, F.col(ordering).alias("__incoming"))
    late = target.select(*keys, F.col(ordering).alias("__stored")).join(incoming, keys).where("__stored > __incoming")
    return upsert(target, batch.join(late.select(*keys), keys, "left_anti"), keys)
