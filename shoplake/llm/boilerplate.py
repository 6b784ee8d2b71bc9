"""Text quality from labelled lines.

A linear-chain conditional random field reads a document line by line and
marks each line as content or boilerplate (symbol litter, menus, shouting).
The share of characters in content lines decides whether the document stays.
Plain figures about words and repetition are returned beside it, and a
document that fails on those is dropped whatever its lines look like.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm import crf
from shoplake.llm.functions import slices_of, text_function
from shoplake.llm.sampling import labelled_texts, thin_out

CONTENT, BOILERPLATE = 0, 1
SAMPLE_TEXTS = 1500
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5

FIGURES_TYPE = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
                "n_repeat_words: bigint, content_share: double>")


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars)] = 1
    return table


_SPACE = _bytes_in(b" \t\n\v\f\r")
_SYMBOL = _bytes_in(b"#*$%&|<>")
_UPPER = _bytes_in(bytes(range(65, 91)))
_DIGIT = _bytes_in(b"0123456789")
_MARK = _bytes_in(b"!?=_/\\{}[]~^@+")
# First bytes of characters: continuation bytes of UTF-8 don't count.
_CHAR = np.array([b & 0xC0 != 0x80 for b in range(256)], np.uint8)
_LETTER = _bytes_in(bytes([*range(65, 91), *range(97, 123), *range(0xC0, 256)]))

# Lines in a row of one kind in joined texts: short, so that single lines can change the label.
# An odd number of sizes gives each of them to both kinds.
TURNS = (1, 2, 5)

SHARE_STEPS = 12
N_SLOTS = 8
N_FEATURES = N_SLOTS * SHARE_STEPS


def _repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur more than once."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(end, i)
            end = i + width
    return covered


def read_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, ...]]]:
    """Line features, lines per text, characters per line, and figures per text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    per_line = lambda table: np.add.reduceat(table[data], starts, dtype=np.int64)
    chars, spaces, symbols, letters = (per_line(t) for t in (_CHAR, _SPACE, _SYMBOL, _LETTER))
    chars, spaces = chars - 1, spaces - 1  # without the line break
    lengths, figures, repeats = [], [], []
    first = 0
    for text in texts:
        lines, words = text.split(b"\n"), text.split()
        span = slice(first, first := first + len(lines))
        full = [line for line in lines if line and not line.isspace()]
        lengths.append(len(lines))
        seen: set[bytes] = set()
        repeats += [line in seen or bool(seen.add(line)) for line in lines]
        figures.append((len(words), int((chars[span] - spaces[span]).sum()), int(symbols[span].sum()),
                        len(full) - len(set(full)), _repeated_words(words)))
    level = lambda part, whole: np.minimum(np.ceil(part * 20 / np.maximum(whole, 1)), SHARE_STEPS - 1)
    slots = [level(symbols, chars), level(per_line(_MARK), chars), level(per_line(_UPPER), letters),
             level(per_line(_DIGIT), chars), np.minimum(np.log2(chars + 1), SHARE_STEPS - 1),
             np.minimum((chars - spaces) / (spaces + 1), SHARE_STEPS - 1),
             _SYMBOL[data[np.maximum(ends - 1, 0)]] * 2 + (data[np.maximum(ends - 1, 0)] == 46),
             np.array(repeats) & (chars > 0)]
    features = np.stack([s.astype(np.int64) + SHARE_STEPS * k for k, s in enumerate(slots)], axis=1)
    return features, np.array(lengths), chars, figures


def join_kinds(content: list[bytes], boilerplate: list[bytes]) -> tuple[list[bytes], list[int]]:
    """Pairs of texts of both kinds, joined in turns of a few lines each, and the labels of all lines."""
    texts, labels = [], []
    for k, pair in enumerate(zip(content, boilerplate, strict=False)):
        left = [text.split(b"\n") for text in pair]
        lines: list[bytes] = []
        kind, turn = k % 2, k
        while left[CONTENT] or left[BOILERPLATE]:
            size = TURNS[turn % len(TURNS)]
            taken, left[kind] = left[kind][:size], left[kind][size:]
            lines += taken
            labels += [kind] * len(taken)
            kind, turn = 1 - kind, turn + 1
        texts.append(b"\n".join(lines))
    return texts, labels


def fit_lines(content: list[bytes], boilerplate: list[bytes]) -> crf.LinearChainCrf:
    """Fit the line labels on texts of one kind each and on the same texts joined."""
    joined, labels = join_kinds(content, boilerplate)
    texts = content + boilerplate + joined
    if not texts:
        return crf.LinearChainCrf(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)), np.zeros(2))
    features, lengths, _, _ = read_lines(texts)
    kinds = np.repeat([CONTENT, BOILERPLATE], [len(content), len(boilerplate)])
    labels = np.concatenate([np.repeat(kinds, lengths[:len(kinds)]), np.array(labels, np.int64)])
    return crf.fit(features, labels, lengths, N_FEATURES, 2)


def learn_lines(rows: DataFrame, quality: str = "quality", text: str = "text",
                sample_texts: int = SAMPLE_TEXTS) -> crf.LinearChainCrf:
    """Fit the line labels on texts labelled good (1) or poor (0).

    The lines of a poor text count as boilerplate, those of a good one as
    content.  The texts are also used joined with those of the other kind, which
    shows how labels change within a text.  At most ``sample_texts`` texts of
    each kind are used, chosen by hash.  Texts that fail on repetition teach
    nothing about single lines and are left out.  Without labels every line is
    content.
    """
    kinds: dict[int, list[bytes]] = {CONTENT: [], BOILERPLATE: []}
    for good, texts in labelled_texts(rows.where(F.col(quality).isin(0, 1)), quality, text, sample_texts).items():
        for data in (t.encode() for t in texts):
            words = data.split()
            if 100 * _repeated_words(words) <= MAX_REPEATED_PERCENT * len(words):
                kinds[CONTENT if good else BOILERPLATE].append(data)
    return fit_lines(kinds[CONTENT], kinds[BOILERPLATE])


def text_figures(text: Column | str, model: crf.LinearChainCrf) -> Column:
    """A struct column with the word and line figures and the content share of a text.

    A NULL text counts as empty.  The content share is the share of characters
    that lie in content lines, and 0 where there are no characters.
    """
    def measure(column: pa.Array) -> pa.Array:
        rows = []
        for texts in slices_of([t or b"" for t in column.cast(pa.binary()).to_pylist()]):
            features, lengths, chars, figures = read_lines(texts)
            content = np.where(model.decode(features, lengths) == CONTENT, chars, 0)
            first = np.cumsum(lengths) - lengths
            shares = np.add.reduceat(content, first) / np.maximum(np.add.reduceat(chars, first), 1)
            rows += [(*figure, share) for figure, share in zip(figures, shares.tolist(), strict=True)]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        types = [pa.int64()] * 5 + [pa.float64()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])

    return text_function(measure, FIGURES_TYPE)(text)


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Texts of a bounded number of labelled documents with their quality."""
    draw = F.xxhash64("doc_id")
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    few, _ = thin_out(known, "quality", draw, 3 * sample_texts)
    few = few.distinct().withColumn("nth", F.row_number().over(Window.partitionBy("quality").orderBy(draw, "doc_id")))
    few = few.where(F.col("nth") <= 2 * sample_texts).drop("nth")
    return docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("quality", "text")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word figures and the verdict on every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = learn_lines(labelled_documents(docs, labels))
    rows = docs.select("doc_id", text_figures("text", model).alias("f")).select("doc_id", "f.*")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))
