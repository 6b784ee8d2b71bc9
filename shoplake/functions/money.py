"""Money and integer parsing and formatting.

Amounts are exact decimals throughout; nothing goes through floating point.
Spark rounds decimals half up (away from zero) when it narrows the scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import blank_to_null

# An optional minus, digits and an optional fraction.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
# An optional minus, digits and at most two decimals (feed amounts).
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_INTEGER = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Currency text such as ``$1,234.50`` or `` -$40 `` to a decimal.

    '$' and ',' are dropped, surrounding white space is trimmed, and what is
    left must be an optional minus, digits and an optional fraction; it is
    rounded half up to ``scale`` places.  Anything else, empty text and
    values too wide for the type give NULL.
    """
    text = F.trim(F.regexp_replace(F.translate(_col(c), "$,", ""), r"^\s+|\s+$", ""))
    return F.when(text.rlike(_NUMBER),
                  text.try_cast(f"decimal({precision},{scale})"))


def parse_amount(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Feed amount text to a decimal, strictly.

    Spaces and tabs around the value are trimmed and '$' and ',' removed;
    the rest must be an optional minus, digits and at most two decimals.
    """
    text = F.translate(blank_to_null(c), "$,", "")
    return F.when(text.rlike(_AMOUNT),
                  text.try_cast(f"decimal({precision},{scale})"))


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer text (optional minus and digits only) to ``type_name``.

    Spaces and tabs around the value are trimmed; anything else, and values
    out of range, give NULL.
    """
    text = blank_to_null(c)
    return F.when(text.rlike(_INTEGER), text.try_cast(type_name))


def format_amount(c: Column | str) -> Column:
    """A decimal as plain text with exactly two decimals and no separators."""
    return _col(c).cast("decimal(38,2)").cast("string")
