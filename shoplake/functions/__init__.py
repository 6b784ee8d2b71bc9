"""Column expressions shared by the jobs: all built from Spark built-ins."""

from shoplake.functions.money import (
    format_amount, parse_amount, parse_integer, parse_money,
)
from shoplake.functions.dates import parse_timestamp_strict, TIMESTAMP_TEXT_PATTERN
from shoplake.functions.draws import uniform, uniform_int, weighted_choice
from shoplake.functions.text import blank_to_null, is_blank, trim_spaces_tabs

__all__ = [
    "format_amount", "parse_amount", "parse_integer", "parse_money",
    "parse_timestamp_strict", "TIMESTAMP_TEXT_PATTERN",
    "uniform", "uniform_int", "weighted_choice",
    "blank_to_null", "is_blank", "trim_spaces_tabs",
]
