"""Choosing the documents that look most like a target text collection.

Each run of one to three words is hashed into a bucket by its CRC-32.  Buckets
that are more frequent in the target than in the documents have a positive
gain; a document's weight is the sum of its gains.  Adding a random draw of
Gumbel's distribution to each weight and taking the highest scores is the same
as drawing documents in proportion to the exponential of their weights.

A text is scanned once, with the running CRC noted after each word.  The CRC of
any run of words follows from the two at its ends: shifting the earlier one by
the length of the run cancels all that came before.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.functions import slices_of
from shoplake.session import stage

LONGEST_RUN = 3
N_BUCKETS = 10_000
PERCENT = 5
MIN_WORDS = 20
SEED = 42

# The reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
# Shifts by fewer bytes than this have tables of their own.
SHORT = 64

# Letters in lower case, digits and all bytes beyond ASCII make up words.
_WORDS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
               for b in range(256))


class Shifts:
    """What happens to a CRC-32 when zero bytes follow: a linear map, kept as tables for each of its four bytes."""

    def __init__(self):
        after_byte = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            after_byte = np.where(after_byte & 1, after_byte >> 1 ^ np.uint32(POLYNOMIAL), after_byte >> 1)
        table = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        tables = []
        for _ in range(SHORT):
            tables.append(table)
            table = after_byte[table & 255] ^ table >> 8
        self.short = np.stack(tables).ravel()
        # Shifts by SHORT, 2 * SHORT, 4 * SHORT and so on.
        self.long = [table]

    def __call__(self, crc: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Each CRC after ``n`` more zero bytes."""
        at = (n % SHORT) * 1024
        out = self.short[at + (crc & 255)]
        for k in (1, 2, 3):
            out ^= self.short[at + 256 * k + (crc >> 8 * k & 255)]
        rest, power = n // SHORT, 0
        while rest.any():
            if power == len(self.long):
                last = self.long[-1]
                self.long.append(self.by_table(last, last))
            odd = np.flatnonzero(rest & 1)
            out[odd] = self.by_table(self.long[power], out[odd])
            rest, power = rest >> 1, power + 1
        return out

    @staticmethod
    def by_table(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def word_runs(texts: list[bytes | None], shifts: Shifts,
              longest: int = LONGEST_RUN) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of run, the text that each run is from and the CRC-32 of its words joined by spaces."""
    split = [(text or b"").translate(_WORDS).split() for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(words) for words in split])
    words = [word for part in split for word in part]
    # Each word is led by a space, so that one running CRC serves all texts.
    after = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(b" " + word, crc), initial=0),
                        np.uint32, len(words) + 1)
    end = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    start = end[:-1] + 1
    before = shifts(after[:-1], np.ones(len(words), np.int64)) ^ np.uint32(zlib.crc32(b" "))
    for n in range(1, longest + 1):
        runs = max(0, len(words) - n + 1)
        inside = np.flatnonzero(owner[:runs] == owner[n - 1:n - 1 + runs])
        length = end[inside + n] - start[inside]
        yield owner[inside], after[inside + n] ^ shifts(before[inside], length)


def bucket_counts(rows: DataFrame, text: str = "text", buckets: int = N_BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket.

    Each task adds up its own texts, so at most ``buckets`` numbers leave it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts, total = Shifts(), np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slices_of([t or b"" for t in batch["text"].to_pylist()]):
                for _, crcs in word_runs(texts, shifts):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = rows.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(wanted: np.ndarray, given: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in ``wanted``, rounded down."""
    buckets = len(given)
    ratio = (wanted + 1.0) * (given.sum() + float(buckets)) / ((given + 1.0) * (wanted.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def text_weights(rows: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""
    kind = rows.schema[doc_id].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = Shifts()
        for batch in batches:
            figures = [np.zeros((3, 0), np.int64)]
            for texts in slices_of([t or b"" for t in batch["text"].to_pylist()]):
                n_words, n_runs, weight = np.zeros((3, len(texts)), np.int64)
                for n, (owner, crcs) in enumerate(word_runs(texts, shifts)):
                    found = np.bincount(owner, minlength=len(texts))
                    n_words += found if n == 0 else 0
                    n_runs += found
                    # Exact: sums of whole numbers stay far below 2**53.
                    weight += np.bincount(owner, gains[crcs % len(gains)], len(texts)).astype(np.int64)
                figures.append(np.stack([n_words, n_runs, weight]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, np.concatenate(figures, axis=1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return rows.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(rows: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED, doc_id: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the rows that have ``min_words`` words, preferring those like the target's texts.

    Returns every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, ... from the highest score among the rows drawn, NULL for
    the others.  Ties go to the smaller id.  A text that is NULL or has no word
    has weight 0.  The draw depends on ``seed`` and the id alone; rows without
    an id share one draw.  Columns of other names are ignored.
    """
    gains = bucket_gains(bucket_counts(target, target_text), bucket_counts(rows, text))
    weighed = text_weights(rows, gains, doc_id, text)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage(weighed.withColumn("score", score).withColumn("long_enough", F.col("n_words") >= min_words), "scores")
    # Sorted into ranges of about equal size and stored, so that places can't change any more.
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = stage(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "ranked-scores").withColumn("part", F.shiftright("at", 33))
    # One row for each range.
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    drawn = scored.where("long_enough").count() * percent // 100
    place = F.col("before") + F.col("at") - F.col("first") + 1
    return placed.join(F.broadcast(sizes), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, with the rank of those drawn for their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(f"{source_dir}/documents.parquet"),
                    spark.read.parquet(f"{source_dir}/benchmark.parquet"))
