"""Finding benchmark items inside training documents.

All word n-grams of the benchmark are counted in the documents.  Those that are
rare there serve as seeds: each place in a document with a seed is joined to
the items that hold it, and the words around it are aligned with the item by
Smith-Waterman, which also scores copies in which words were changed, added or
left out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.functions import text_function
from shoplake.session import stage

SEED_WORDS = 3
# An n-gram is rare if it occurs this often at most, or in one of so many documents.
RARE_COUNT = 50
RARE_SHARE = 1 / 1000
# So many n-grams in a row have a seed among them, be they rare or not, if any of them occurs.
STRETCH = 3
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Items are looked for in blocks of at most this many words.
BLOCK_WORDS = 1_000_000

# Words in lower case; ASCII signs count as white space.
_WORDS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
               for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class Items:
    """Benchmark items as word numbers, with an index of their n-grams."""

    def __init__(self, texts: list[str | None]):
        self.numbers: dict[bytes, int] = {}
        self.words = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of((t or "").encode())],
                               np.int64) for t in texts]
        # The n-grams of each item, as places in the sorted list of all.
        own = [self.grams(words) for words in self.words]
        self.keys, places = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_inverse=True)
        self.places = np.split(places, np.cumsum([len(g) for g in own])[:-1]) if own else []

    def grams(self, words: np.ndarray) -> np.ndarray:
        """A number for each n-gram of known words, and 0 where a word is unknown."""
        n = max(0, len(words) - SEED_WORDS + 1)
        key, known = np.zeros(n, np.int64), np.ones(n, bool)
        for k in range(SEED_WORDS):
            part = words[k:k + n]
            key = key * (len(self.numbers) + 1) + part
            known &= part > 0
        return np.where(known, key, 0)

    def number(self, text: bytes | None) -> np.ndarray:
        """A document's words as the items' word numbers, 0 for others."""
        words = words_of(text)
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    def found(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in a document n-grams of the items stand, and which."""
        grams = self.grams(words)
        at = np.flatnonzero(grams)
        if not len(self.keys):
            return at[:0], at[:0]
        which = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        hit = self.keys[which] == grams[at]
        return at[hit], which[hit]

    def margins(self, item: int) -> tuple[int, int]:
        """How far a copy of an item may begin from where a seed puts it, and words that a window has beside the item's."""
        slack = max(4, len(self.words[item]) // 2)
        return slack, 2 * slack


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of an item with each row of words: score and last word.

    Words numbered 0 match nothing.
    """
    rows, width = windows.shape
    slope = -GAP * np.arange(width)
    above = np.zeros((rows, width + 1), np.int64)
    best, last = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    for word in item:
        score = np.maximum(above[:, :-1] + np.where(windows == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        # A gap along the row costs the same for every word skipped.
        score = np.maximum.accumulate(np.maximum(score, 0) + slope, axis=1) - slope
        above[:, 1:] = score
        top = score.argmax(axis=1)
        value = score[np.arange(rows), top]
        last = np.where(value > best, top, last)
        best = np.maximum(best, value)
    return best, last


def most(shared: np.ndarray) -> np.ndarray:
    """The score that no alignment of a row can exceed, by which of its words the item has.

    Each word of the aligned stretch adds a match at best, and costs at least
    a gap or mismatch if the item lacks it.
    """
    total = np.where(shared, MATCH, max(MISMATCH, GAP)).cumsum(axis=1)
    return (total - np.minimum(np.minimum.accumulate(total, axis=1), 0)).max(axis=1)


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                     block_words: int = BLOCK_WORDS) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the benchmark in blocks that fit in every task."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_id), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len((row[1] or "").split())
        if size >= block_words:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def gram_counts(texts: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """How often each n-gram of the items occurs in all texts, and the number of texts.

    Each task adds up its own texts first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(items.keys) + 1, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                which = items.found(items.number(text.as_py()))[1]
                np.add.at(total, which, 1)
        total[-1] = rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["which", "n"])

    counts = np.zeros(len(items.keys) + 1, np.int64)
    for which, n in texts.select("text").mapInArrow(count, "which bigint, n bigint").groupBy("which").agg(F.sum("n")).collect():
        counts[which] = n
    return counts[:-1], int(counts[-1])


def choose_seeds(items: Items, counts: np.ndarray, n_texts: int) -> list[tuple[int, int, int]]:
    """N-gram, item and place in the item of each seed.

    N-grams that are absent from the documents can't find anything.  Where a
    stretch of an item has only common ones, the rarest of them is taken.
    """
    limit, seeds = max(RARE_COUNT, n_texts * RARE_SHARE), []
    for item, grams in enumerate(items.places):
        own = counts[grams]
        chosen = (own > 0) & (own <= limit)
        for first in range(0, max(1, len(own) - STRETCH + 1)):
            part = slice(first, first + STRETCH)
            if len(own) and own[part].any() and not chosen[part].any():
                chosen[first + int(np.where(own[part] > 0, own[part], own.max() + 1).argmin())] = True
        seeds += [(int(grams[place]), item, int(place)) for place in np.flatnonzero(chosen)]
    return seeds


SEEDED = "array<struct<gram: bigint, at: bigint, passage: binary>>"


def seeded_passages(items: Items, seeds: list[tuple[int, int, int]]):
    """A function of a text column: every place with a seed, and the numbers of the words around it.

    A passage reaches as far as any item with that seed could; 0 stands for
    words that no item has, and beyond the ends of the text.
    """
    before, after = np.zeros((2, len(items.keys)), np.int64)
    for gram, item, place in seeds:
        slack = items.margins(item)[0]
        before[gram] = max(before[gram], place + slack)
        after[gram] = max(after[gram], len(items.words[item]) - place + slack)
    edge = int(np.concatenate([[0], before, after]).max())

    def find(texts: pa.Array) -> pa.Array:
        ends, places, names, passages = [0], [], [], []
        for text in texts.cast(pa.binary()):
            words = items.number(text.as_py())
            at, grams = items.found(words)
            seeded = after[grams] > 0
            if seeded.any():
                at, grams = at[seeded], grams[seeded]
                padded = np.concatenate([np.zeros(edge, "<i4"), words.astype("<i4"), np.zeros(edge, "<i4")]).tobytes()
                first, last = 4 * (at + edge - before[grams]), 4 * (at + edge + after[grams])
                passages += [padded[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                places.append(at)
                names.append(grams)
            ends.append(len(passages))
        whole = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [whole(names), whole(places), pa.array(passages, pa.binary())], ["gram", "at", "passage"]))

    return text_function(find, SEEDED), before


def alignments(items: Items, min_score: float):
    """A function of item numbers and windows of word numbers: score and first and last word in the window; NULL if too low.

    The score is that of the alignment as a share of an exact copy's.
    """
    kind = pa.struct([("score", pa.float64()), ("first", pa.int64()), ("last", pa.int64())])

    def score(numbers: pa.Array, windows: pa.Array) -> pa.Array:
        # Seeds of one copy agree on where it begins, so most of its windows are equal.
        rows = defaultdict(lambda: defaultdict(list))
        for k, (item, window) in enumerate(zip(numbers.to_pylist(), windows.to_pylist(), strict=True)):
            rows[item][window].append(k)
        found = [None] * len(numbers)
        shared = np.zeros(len(items.numbers) + 1, bool)
        for item, own in rows.items():
            words, names = items.words[item], list(own.values())
            part = np.frombuffer(b"".join(own), "<i4").reshape(len(own), -1)
            # Windows with too few of the item's words can't reach the score.
            shared[words] = True
            enough = np.flatnonzero(most(shared[part]) >= min_score * MATCH * len(words))
            shared[words] = False
            for at in range(0, len(enough), 256):
                some = part[enough[at:at + 256]]
                best, last = align(words, some)
                for k in np.flatnonzero(best >= min_score * MATCH * len(words)):
                    length = align(words[::-1], some[k:k + 1, :last[k] + 1][:, ::-1])[1][0]
                    for row in names[enough[at + k]]:
                        found[row] = {"score": best[k] / (MATCH * len(words)), "first": last[k] - length, "last": last[k]}
        return pa.array(found, kind)

    return text_function(score, "struct<score: double, first: bigint, last: bigint>")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``score`` (1 for an exact copy), and the
    first and last word of the best passage, counted from 0.  Items of fewer
    than ``SEED_WORDS`` words are too short to tell from chance and never
    match; NULL and empty texts hold none.  Repeated rows each have their own results.
    """
    spark, kind = docs.sparkSession, benchmark.schema[item_id].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                        F.col(text).cast("binary").alias("text"))
    found = texts.select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(0.0).alias("score"),
                         *[F.lit(0).cast("bigint").alias(c) for c in ("first_word", "last_word")]).limit(0)
    for ids, item_texts in benchmark_blocks(benchmark, item_id, item_text):
        items = Items(item_texts)
        seeds = choose_seeds(items, *gram_counts(texts, items))
        passages, before = seeded_passages(items, seeds)
        # At most one row per word of the block.
        table = spark.createDataFrame(
            [(g, k, ids[k], p, int(before[g]), len(items.words[k]), *items.margins(k)) for g, k, p in seeds],
            f"gram bigint, item int, item_id {kind}, place int, before int, size int, slack int, extra int")
        rows = texts.select("row", "doc_id", F.explode(passages("text")).alias("s")).select("row", "doc_id", "s.*").join(
            F.broadcast(table), "gram")
        window = F.substring("passage", 4 * (F.col("before") - F.col("place") - F.col("slack")) + 1,
                             4 * (F.col("size") + F.col("extra")))
        # Stored in between, as each function in one task needs Python workers of its own.
        rows = stage(rows.select("row", "doc_id", "item", "item_id", window.alias("window"), (
            F.col("at") - F.col("place") - F.col("slack")).alias("start")), "seeded-passages")
        scored = rows.select("row", "doc_id", "item", "item_id", "start",
                             alignments(items, min_score)("item", "window").alias("m")).where("m IS NOT NULL")
        # Of equally good copies the first.
        best = F.max(F.struct("m.score", (-F.col("start") - F.col("m.first")).alias("back"),
                              (F.col("start") + F.col("m.last")).alias("last")))
        found = found.unionByName(scored.groupBy("row", "doc_id", "item", "item_id").agg(best.alias("m")).select(
            "doc_id", "item_id", "m.score", (-F.col("m.back")).alias("first_word"), F.col("m.last").alias("last_word")))
    return found


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        spark.read.parquet(f"{source_dir}/benchmark.parquet"))
