"""Drawing documents by their likeness to a target, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import importance


def words_by_hand(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def buckets_by_hand(text):
    words = words_by_hand(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def ranked_by_hand(docs, target):
    given, wanted = (Counter(b for text in texts for b in buckets_by_hand(text)) for texts in (docs.values(), target))
    s, t = given.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((given[b] + 1) * (t + 10_000))))
    rows = {}
    for name, text in docs.items():
        found = buckets_by_hand(text)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[name] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = [name for name, text in docs.items() if len(words_by_hand(text)) >= 20]
    for rank, name in enumerate(sorted(able, key=lambda d: (-rows[d][2], d))[:5 * len(able) // 100], 1):
        rows[name][3] = rank
    return {name: tuple(row) for name, row in rows.items()}


def test_draw_equals_one_by_hand(spark):
    rng = random.Random(5)
    words = ["Éa", "the", "x" * 70, "w" * 5000, "B2b", "naïve", "q", "of", "zu"]
    docs = {k: rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, [9, 9, 1, .1, 9, 9, 9, 9, 9], k=rng.randrange(60)))
            for k in range(400)}
    docs |= {400: None, 401: "", 402: "--- !", 403: "one", 404: "z " * 30_000}
    target = ["the of the of Éa", None, "q zu q zu the"]
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = importance.resample(rows.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == ranked_by_hand(docs, target)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    some = spark.createDataFrame([(None, "a b"), (1, "a " * 40), (1, "a " * 40)], none.schema)
    assert importance.resample(some, none, percent=50).where("rank IS NOT NULL").count() == 1


def test_shifts_equal_appended_zeros():
    crc, n = np.array([1, 0xDEADBEEF, 7, 2**32 - 1], np.uint32), np.array([0, 3, 64, 100_001])
    # CRCs are linear: what a text adds to that of as many zero bytes depends on the text alone.
    wanted = [zlib.crc32(bytes(k), int(c)) ^ zlib.crc32(bytes(k)) for c, k in zip(crc, n, strict=True)]
    assert importance.Shifts()(crc, n).tolist() == wanted
