"""Applying captured row changes (insert, update, delete) to keyed tables.

A change feed row carries its key, a source sequence number that orders the
changes of the source, an operation code and the row image.  Changes can land
late and be replayed; only the sequence decides, never the landing order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.keys import latest_by_key

DELETE = "D"


def deciding_changes(changes: DataFrame, keys: Sequence[str], seq: str = "change_seq") -> DataFrame:
    """Per key, the change with the greatest sequence number.

    Replayed changes are identical rows, so they collapse to one.
    """
    return latest_by_key(changes, list(keys), seq, tiebreak=[])


def latest_images(changes: DataFrame, keys: Sequence[str], seq: str = "change_seq",
                  op: str = "op") -> DataFrame:
    """Per key, the insert or update image with the greatest sequence number.

    Deletes are ignored, as a keyed upsert never removes rows.
    """
    return deciding_changes(changes.filter(F.col(op) != DELETE), keys, seq)


def newer_changes(changes: DataFrame, applied: DataFrame, keys: Sequence[str], seq: str = "change_seq") -> DataFrame:
    """Per key, the change with the greatest sequence number, if that exceeds the one in ``applied``.

    ``applied`` holds the keys and sequence numbers of changes taken before, deletes included.
    """
    last = applied.select(*keys, F.col(seq).alias("_last"))
    return deciding_changes(changes, keys, seq).join(last, list(keys), "left").where(
        F.col("_last").isNull() | (F.col(seq) > F.col("_last"))).drop("_last")


def apply_changes(base: DataFrame, changes: DataFrame, keys: Sequence[str],
                  seq: str = "change_seq", op: str = "op") -> DataFrame:
    """The table after applying ``changes`` on top of ``base``.

    For each key the change with the greatest sequence decides: a delete
    removes the key (a late update with a lower sequence cannot revive it),
    otherwise its image replaces or adds the row.  Keys without changes keep
    their base row.  Output columns are those of ``base``.
    """
    keys = list(keys)
    decided = deciding_changes(changes, keys, seq)
    untouched = base.join(decided.select(*keys), keys, "left_anti")
    alive = decided.filter(F.col(op) != DELETE).select(*base.columns)
    return untouched.unionByName(alive)


def changes_after(changes: DataFrame, since: Column, keys: Sequence[str],
                  seq: str = "change_seq", op: str = "op", landed: str = "commit_ts") -> DataFrame:
    """Keys whose deciding change is a live image that landed after ``since``.

    Only keys with some change landing after ``since`` can qualify, so the
    history is first cut to those keys with a semi join; an incremental
    reader then ranks only the recently touched keys, not the whole history.
    """
    keys = list(keys)
    touched = changes.filter(F.col(landed) > since).select(*keys).distinct()
    candidates = changes.join(touched, keys, "left_semi")
    decided = deciding_changes(candidates, keys, seq)
    return decided.filter((F.col(op) != DELETE) & (F.col(landed) > since))


def state_as_of(base: DataFrame, changes: DataFrame, as_of: Column, keys: Sequence[str],
                seq: str = "change_seq", op: str = "op", landed: str = "commit_ts") -> DataFrame:
    """The table as it stood at ``as_of``: base plus the changes landed by then."""
    return apply_changes(base, changes.filter(F.col(landed) <= as_of), keys, seq, op)


def deleted_keys(changes: DataFrame, keys: Sequence[str], seq: str = "change_seq",
                 op: str = "op") -> DataFrame:
    """Keys whose deciding change is a delete."""
    keys = list(keys)
    return deciding_changes(changes.select(*keys, seq, op), keys, seq).filter(
        F.col(op) == DELETE).select(*keys)


def remove_keys(df: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``gone``; rows with a NULL key stay."""
    return df.join(gone, list(keys), "left_anti").select(*df.columns)


def version_spans(versions: DataFrame, keys: Sequence[str], order: Sequence[str], began: str,
                  tiebreak: Sequence[str] = (), op: str = "op") -> DataFrame:
    """Number each key's versions and add the time at which the next one began.

    Versions follow each other by ``order``, NULL first.  Of rows equal in
    it only the one greatest in ``tiebreak`` counts.  A delete ends the
    version before it and isn't returned.  Adds ``version``, ``valid_from``
    and ``valid_to``.  One shuffle and one sort serve both windows.
    """
    in_order = [F.col(c).asc_nulls_first() for c in order]
    place = F.struct(*order)
    whole = Window.partitionBy(*keys).orderBy(*in_order, *[F.col(c).desc_nulls_last() for c in tiebreak])
    repeated = F.lag(place).over(whole).eqNullSafe(place)
    distinct = versions.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")
    window = Window.partitionBy(*keys).orderBy(*in_order)
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return distinct.withColumns({
        "version": F.count_if(F.col(op) != DELETE).over(so_far).cast("int"),
        "valid_from": F.col(began), "valid_to": F.lead(began).over(window)}).where(F.col(op) != DELETE)
