"""Credentials left in texts: known forms plus strings too random to be words.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings.  Other long strings are candidates: a window slides
over each, and the Shannon entropy of its characters is kept up to date from
the counts of the character that enters and the one that leaves.  A candidate
whose entropy is high for its class of characters is reported unless it is on
the list of harmless forms.  Everything runs inside Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = ("assign", "access", "hex", "entropy")
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Longer candidates, such as embedded files, are measured in pieces: finding a
# character by its place takes longer the further on it is.
PIECE = 500
# Classes of characters with the entropy in bits from which a window of 20 counts as random.
# Long words of one case, also capitalised, stay below 3.75, and most names of joined words below 3.9.
MIN_ENTROPY = {"[0-9+/_=-]+": 9.0, "[0-9a-f]+": 2.9, "[0-9A-F]+": 2.9, "[A-Za-z][a-z]+": 3.75, "[A-Z]+": 3.75,
               "[A-Za-z]+": 3.9, "[A-Za-z+/_=-]+": 4.1, ".+": 3.5}
HARMLESS = (
    r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",  # UUIDs
    r"(?i).*(example|placeholder|changeme|x{6}).*",
)
# What paths and names of words and short numbers never have: another start, a
# plus, letters beside digits, long numbers, single letters, a sign at the end,
# or no sign at all.  Repeated groups would overflow Java's stack on long paths.
UNLIKE_A_PATH = (r"^[^A-Za-z]|\+|[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{5}|(?<![A-Za-z])[A-Za-z](?![A-Za-z])"
                 r"|[/_=-]\z|^[A-Za-z]+\z")


def spans_of(text: Column, pattern: str) -> Column:
    """Start, stop and value of all matches of a pattern, leftmost first, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # A match starts after all earlier matches and the pieces of text between them.
    pairs = F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))
    none = F.array().cast("array<struct<start: bigint, stop: bigint, value: string>>")
    long = lambda p: F.length(p.gap) + F.length(p.value)
    start_of = lambda at: F.struct(at.cast("bigint").alias("at"), none.alias("spans"))
    step = lambda done, p: F.struct(
        (done.at + long(p)).alias("at"),
        F.array_append(done.spans, F.struct(
            (done.at + F.length(p.gap)).alias("start"), (done.at + long(p)).alias("stop"), p.value.alias("value"))).alias("spans"))
    walk = lambda part, at: F.aggregate(part, start_of(at), step, lambda done: done.spans)

    def in_blocks(pairs: Column) -> Column:
        # Appending copies a list, so long ones are put together from blocks of about the square root of their length.
        size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), size), lambda first: F.slice(pairs, first, size))
        join = lambda done, part: F.struct(
            (done.at + F.aggregate(part, F.lit(0).cast("bigint"), lambda n, p: n + long(p))).alias("at"),
            F.array_append(done.parts, walk(part, done.at)).alias("parts"))
        return F.aggregate(blocks, F.struct(F.lit(0).cast("bigint").alias("at"), F.array(none).alias("parts")), join,
                           lambda done: F.flatten(done.parts))

    # Bound to a name, so that the pattern runs once.
    return F.when(F.size(found) > 0, F.element_at(F.transform(F.array(pairs), in_blocks), 1)).otherwise(none)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row; NULL if shorter.

    For counts c that add up to w it is log2(w) - sum(c log2 c) / w, so each
    step only changes the terms of two characters.
    """
    terms = F.lit([c * math.log2(c) if c else 0.0 for c in range(window + 2)])
    count = lambda char, part: F.length(part) - F.length(F.replace(part, char))
    term = lambda c: F.element_at(terms, (c + 1).cast("int"))

    def slide(state: Column, i: Column) -> Column:
        entering = F.substring(value, i, F.lit(1))
        kept = F.substring(value, F.greatest(F.lit(1), i - window + 1), F.least(i - 1, F.lit(window - 1)))
        more = count(entering, kept)
        leaving = F.substring(value, i - window, F.lit(1))
        fewer = count(leaving, kept)
        total = (state.total + term(more + 1) - term(more)
                 - F.when(i > window, term(fewer + 1) - term(fewer)).otherwise(0.0))
        return F.struct(total.alias("total"),
                        F.when(i >= window, F.least(state.least, total)).otherwise(state.least).alias("least"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    return F.when(F.length(value) >= window, F.aggregate(
        F.sequence(F.lit(1), F.length(value)), start, slide, lambda s: math.log2(window) - s.least / window))


def looks_random(value: Column) -> Column:
    """Whether a candidate is too random for its class of characters and not of a harmless form."""
    limit = F.lit(99.0)
    for chars, bits in reversed(MIN_ENTROPY.items()):
        limit = F.when(value.rlike(f"^{chars}\\z"), F.lit(bits)).otherwise(limit)
    harmless = ~value.rlike(UNLIKE_A_PATH)
    for form in HARMLESS:
        harmless |= value.rlike(f"^{form}\\z")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(value) - WINDOW + 1), F.lit(PIECE - WINDOW + 1))
    pieces = F.transform(starts, lambda at: F.substring(value, at, F.lit(PIECE)))
    entropy = F.array_max(F.transform(pieces, lambda piece: highest_entropy(piece)))
    return ~harmless & (entropy >= limit)


def credential_spans(text: Column) -> Column:
    """An array of ``start``, ``stop``, ``kind`` (its place in ``KINDS``) and ``value``, in order of start and kind.

    A NULL text counts as empty and has none.  Random strings are only added
    where no known form overlaps them.
    """
    text = F.coalesce(text, F.lit(""))
    known = {
        "assign": F.filter(spans_of(text, ASSIGNED), lambda s: F.length(F.regexp_extract(s.value, ASSIGNED, 2)) >= 6),
        "access": spans_of(text, "AKIA[A-Z0-9]{16,}"), "hex": spans_of(text, "[0-9a-f]{24,}")}
    tagged = lambda spans, kind: F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s.stop.alias("stop"), s.value.alias("value")))
    forms = F.concat(*[tagged(spans, kind) for kind, spans in known.items()])
    random = F.filter(spans_of(text, CANDIDATE), lambda s: looks_random(s.value))
    apart = F.filter(tagged(random, "entropy"), lambda r: ~F.exists(
        forms, lambda k: (k.start < r.stop) & (k.stop > r.start)))
    return F.array_sort(F.concat(forms, apart))


def document_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the places of all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    rows = docs.select("doc_id", credential_spans(F.col("text")).alias("found"))
    name = lambda kind: F.element_at(F.lit(list(KINDS)), kind + 1)
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", name(s.kind), s.start, s.stop)), ",")
    known = F.filter("found", lambda s: s.kind < KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == KINDS.index(kind))).cast("bigint")
    return rows.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                       F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
