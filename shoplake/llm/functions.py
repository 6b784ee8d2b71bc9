"""Functions on columns of texts that run in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F

SLICE_SIZE = 4 << 20


def text_function(function: Callable, returns: str) -> Callable:
    """An Arrow function that Spark runs once for each row.

    Spark would copy a deterministic function into every filter on its result
    and run it again there, with a second set of Python workers.
    """
    return F.arrow_udf(function, returns).asNondeterministic()


def texts_of(column: pa.Array) -> list[str | None]:
    """The texts of a column.  Bytes that aren't valid UTF-8, which Spark lets pass, are read as U+FFFD."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        return [t if t is None else t.decode(errors="replace") for t in column.cast(pa.binary()).to_pylist()]


def slices_of(texts: list, size: int = SLICE_SIZE) -> Iterator[list]:
    """Texts in slices of about ``size``, whatever a batch holds, so that work on one needs bounded memory."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part
