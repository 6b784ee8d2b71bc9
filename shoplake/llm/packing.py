"""Packing tokenised documents into sequences of fixed length.

Patterns of a few documents whose lengths add up to a full sequence are
enumerated, and non-negative least squares finds how often to repeat each so
that together they use up the histogram of lengths.  Repeats are rounded down,
and what is left over goes, longest first, into the tightest gap that holds it.

Only the histogram is worked on in one place, and its size depends on the
sequence length alone.  Documents then find their places by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.functions import text_function
from shoplake.session import stage

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Lengths are rounded up to this many steps for the least-squares fit.
STEPS = 64
MAX_CACHED_WORDS = 300_000
# Texts that are encoded before their pieces are passed on.
TEXTS_AT_ONCE = 500

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"


class WordIds(dict):
    """Token ids of words between white space, as little-endian 32-bit numbers.

    The tokenizer never joins anything across white space, so a text's ids are
    those of its words one after another, and each word is encoded once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.split = tokenizer, tokenizer.model.tokenize
        # Byte-level models spell bytes that don't print as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self.spelling = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        letters = text.rstrip(".,")
        plain = word.isascii()
        lower = letters.lower() if plain else "".join(map(str.lower, letters))
        if not (lower.isalpha() and (plain or letters.isalpha() and unicodedata.is_normalized("NFC", letters))):
            value = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif lower != text:
            # Signs after a word are tokens of their own.
            value = self[lower.encode()]
            if letters != text:
                value += self[word[len(letters) - len(text):]]
        else:
            spelled = lower if plain else "".join(map(self.spelling.__getitem__, word))
            value = self.packed([token.id for token in self.split(spelled)])
        self[word] = value
        return value


def tokenised_pieces(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text",
                     sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Token ids of each document and a closing 0, cut into pieces of at most a sequence.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, with
    ``keep_ids`` the ids as little-endian 32-bit numbers, and ``part`` and
    ``nth``, which number the pieces of one length in one task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(Tokenizer.from_str(tokenizer_json))
        part, seen = TaskContext.get().partitionId(), Counter()
        # Few texts at a time, as their words, ids and pieces are all in memory together.
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            if len(words) > MAX_CACHED_WORDS:
                words.clear()
            rows, kept = [], []
            for name, content in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = b"".join(map(words.__getitem__, (content or b"").split())) + END_OF_TEXT.to_bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    own = ids[at:at + 4 * sequence_tokens]
                    length = len(own) // 4
                    rows.append((name, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
                    if keep_ids:
                        kept.append(own)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(kept, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(cut, PIECES + (", ids binary" if keep_ids else ""))


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        if used.sum() >= a.shape[0] or slope.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[slope.argmax()] = True
        while used.any():
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if best[used].min() > 0:
                x = best
                break
            low = used & (best <= 0)
            step = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def length_patterns(steps: int) -> list[tuple[int, ...]]:
    """Up to three lengths, longest first, that add up to ``steps``."""
    return [(steps,), *((a, steps - a) for a in range(steps - 1, (steps - 1) // 2, -1)),
            *((a, b, steps - a - b) for a in range(steps - 2, 0, -1)
              for b in range(min(a, steps - a - 1), 0, -1) if steps - a - b <= b)]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of all sequences: tuples of lengths and how often each is repeated."""
    left = Counter({n: c for n, c in histogram.items() if c})
    open_: dict[int, Counter] = defaultdict(Counter)  # by free room
    done = Counter()

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = capacity - sum(lengths)
        (open_[room] if room else done)[lengths] += times

    steps = min(STEPS, capacity)
    step_of = lambda n: -(-n * steps // capacity)
    demand = np.zeros(steps)
    by_step: dict[int, list[int]] = defaultdict(list)
    for n in sorted(left):
        demand[step_of(n) - 1] += left[n]
        by_step[step_of(n)].append(n)
    patterns = length_patterns(steps)
    uses = np.zeros((steps, len(patterns)))
    for k, pattern in enumerate(patterns):
        for s in pattern:
            uses[s - 1, k] += 1
    repeats = np.floor(non_negative_fit(uses, demand) + 1e-6).astype(np.int64)
    lengths = sorted(left)
    for k in np.argsort(-repeats, kind="stable"):
        todo = int(repeats[k])
        while todo > 0:
            chosen: list[int] = []
            for place, step in enumerate(patterns[k]):
                free = lambda n: left[n] - chosen.count(n)
                if place and place == len(patterns[k]) - 1:
                    # The last document is the longest that fits exactly, not just by steps.
                    room = capacity - sum(chosen)
                    at = bisect_right(lengths, room) - 1
                    while at >= 0 and free(lengths[at]) <= 0 and step_of(lengths[at]) >= step:
                        at -= 1
                    found = lengths[at] if at >= 0 and free(lengths[at]) > 0 else None
                else:
                    found = max(by_step[step], key=free, default=None)
                if found is None or free(found) <= 0:
                    break
                chosen.append(found)
            if len(chosen) < len(patterns[k]):
                break
            times = min(todo, *(left[n] // chosen.count(n) for n in chosen))
            for n in chosen:
                left[n] -= times
            put(tuple(chosen), times)
            todo -= times
    for n in sorted(left, reverse=True):
        while left[n] > 0:
            room = min((r for r, group in open_.items() if r >= n and group), default=None)
            if room is None:
                fits = min(left[n], capacity // n)
                times = left[n] // fits
                put((n,) * fits, times)
                left[n] -= fits * times
            else:
                held, count = open_[room].popitem()
                times = min(left[n], count)
                if count > times:
                    open_[room][held] = count - times
                put((*held, n), times)
                left[n] -= times
    for group in open_.values():
        done.update(group)
    return sorted(done.items(), reverse=True)


def sequence_places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset: where pieces of a length go, by rank."""
    places, taken, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            places.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Place every document in a sequence: pieces with ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are cut.  A NULL or empty text is
    its closing token alone.  Repeated rows are packed as often as they occur.
    Bytes that aren't valid UTF-8 are read as U+FFFD.
    """
    pieces = stage(tokenised_pieces(docs, tokenizer_json, doc_id, text, sequence_tokens, keep_ids), "pieces")
    counts = stage(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = sequence_places(plan_sequences(histogram, sequence_tokens))
    key = (places[:, 0] << 44) + places[:, 1]

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = places[np.searchsorted(key, (length << 44) + rank, side="right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(offsets, ["length", "part"]).withColumn(
        "place", text_function(place, "struct<sequence_id: bigint, offset: bigint>")(
            "length", F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "place.*")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, read_tokenizer(tokenizer_dir))
