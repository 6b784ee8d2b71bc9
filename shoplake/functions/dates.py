"""Strict date-time text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_timestamp_strict(c: Column | str) -> Column:
    """Text written exactly as 'yyyy-MM-dd HH:mm:ss' to ``timestamp_ntz``.

    The text must match the layout and name a real date and time
    (2024-02-30 and 25:99:99 give NULL).  No other layout is accepted and no
    time zone is involved.
    """
    c = F.col(c) if isinstance(c, str) else c
    part = lambda start, length: F.substring(c, start, length).cast("int")
    return F.when(
        c.rlike(TIMESTAMP_TEXT_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                 part(12, 2), part(15, 2), part(18, 2)),
    )
