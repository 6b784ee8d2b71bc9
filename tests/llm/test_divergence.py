"""Differences between sources, on documents made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import divergence


def audit_by_hand(rows, min_documents, top):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))) for text, lang, source in rows]
    out = set()
    utf8 = lambda item: item[0].encode()
    for lang in {r[0] for r in rows}:
        held = Counter(t for la, _, terms in rows if la == lang for t in set(terms))
        kept = [t for t, n in held.items() if n >= min_documents]
        count = {s: Counter(t for la, so, terms in rows if (la, so) == (lang, s) for t in terms if t in set(kept))
                 for s in {r[1] for r in rows if r[0] == lang}}
        count[None] = sum(count.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (c.total() + 5 * len(kept)) for t in kept} for s, c in count.items()}
        for s in set(count) - {None}:
            pairs = [(o, sum(abs(share[s][t] - share[o][t]) for t in kept)) for o in count if o not in (s, None)]
            terms = [(t, share[s][t] - share[None][t]) for t in kept if count[s][t] and share[s][t] > share[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                for rank, (item, value) in enumerate(sorted(sorted(items, key=utf8), key=lambda i: -i[1]), 1):
                    if part == "pair" or rank <= top:
                        out.add((lang, s, part, item, value, rank))
    return out


@pytest.mark.parametrize("digests", [2**62, 3])
def test_audit_equals_one_by_hand(spark, monkeypatch, digests):
    # Small limits, so that every part of the work is dealt out; with three digests all terms share theirs.
    for name, value in {"HELD_COUNTS": 40, "TILE_SOURCES": 3, "BLOCK_CELLS": 50}.items():
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(8)
    words = ["Éa", "éa", "THE", "the1of", "of", "naïve", "zu", "q", "ab", "cd", "ef", "x" * 3000]
    rows = [(" ".join(rng.choices(words, range(1, 13), k=rng.randrange(9))), rng.choice(["en", "fr", None, "", "solo"]),
             rng.choice(["a", "b", "b", "b", "b", "ß", "c", "d", None])) for _ in range(300)]
    rows = [(t, la, s if la != "solo" else "only") for t, la, s in rows] + [(None, "none", "a"), ("1 2", "none", "b"), ("rare", "none", "c")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("clash"))
    found = divergence.source_audit(docs.repartition(5), min_documents=12, top_terms=4,
                                    digest=lambda term: F.pmod(F.xxhash64(term), F.lit(digests)))
    assert sorted(map(tuple, found.collect())) == sorted(audit_by_hand(rows, 12, 4))


def test_empty_table(spark):
    assert divergence.source_audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
