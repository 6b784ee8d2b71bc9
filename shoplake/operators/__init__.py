"""DataFrame-in, DataFrame-out building blocks of the sales lake."""

from shoplake.operators.curate import curate, upsert, upsert_newest_wins
from shoplake.operators.keys import dedup_by_key, latest_by_key
from shoplake.operators.sizing import broadcast_if_small, fits_in_rows

__all__ = ["curate", "upsert", "upsert_newest_wins", "dedup_by_key", "latest_by_key",
           "broadcast_if_small", "fits_in_rows"]
