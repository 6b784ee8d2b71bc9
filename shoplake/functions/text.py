"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces_tabs(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs (other characters stay)."""
    return F.btrim(_col(c), F.lit(" \t"))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces and tabs; text that is empty afterwards becomes NULL."""
    return F.nullif(trim_spaces_tabs(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text made only of white space."""
    c = _col(c)
    return c.isNull() | (F.trim(F.regexp_replace(c, r"\s", " ")) == "")
