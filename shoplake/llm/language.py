"""Language identification by compression.

A text is encoded once per language with a zstandard dictionary made of raw
text in that language; the language whose dictionary gives the smallest
encoding wins.  When the runner-up is nearly as small, the guess is marked as
not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.functions import text_function, texts_of
from shoplake.llm.sampling import labelled_texts

UNDETERMINED = "und"
DICTIONARY_BYTES = 64 * 1024
SAMPLE_TEXTS = 200
MIN_MARGIN = 0.005
LEVEL = 6
# Long texts are encoded in blocks, or else their own earlier parts would
# serve as the dictionary and the languages would look alike.
BLOCK_BYTES = 4096

GUESS_TYPE = "struct<lang: string, score: double, accepted: boolean>"

# Only letters tell languages apart: every other ASCII byte becomes a space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letters_of(text: str) -> bytes:
    """Lower-cased words of a text without digits and ASCII signs, in UTF-8."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def learn_languages(rows: DataFrame, text: str = "text", lang: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS,
                    dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A raw-content dictionary for each language of labelled rows.

    Fitted on at most ``sample_texts`` texts per language, chosen by hash.
    Rows without text or language are ignored; languages come by name.
    """
    learned: dict[str, bytes] = {}
    for name, texts in labelled_texts(rows, lang, text, sample_texts).items():
        kept, room = [], dictionary_bytes
        for words in map(letters_of, texts):
            if words and len(words) < room:
                kept.append(words)
                room -= len(words) + 1
        if kept:
            # The end of a dictionary is the cheapest to refer to.
            learned[name] = b"\n".join(reversed(kept))
    return learned


Encoders = list[tuple[str, zstandard.ZstdCompressor]]


def encoders_of(learned: dict[str, bytes]) -> Encoders:
    """A compressor for each language, by name."""
    encoders = []
    for name, content in sorted(learned.items()):
        prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prepared.precompute_compress(level=LEVEL)
        encoders.append((name, zstandard.ZstdCompressor(
            level=LEVEL, dict_data=prepared, write_content_size=False, write_checksum=False, write_dict_id=False)))
    return encoders


def guess_language(text: str | None, encoders: Encoders, min_margin: float = MIN_MARGIN) -> tuple[str, float, bool]:
    """Language, score and acceptance of one text.

    The score is the share by which the best encoding is smaller than the
    second best, from 0 to 1; with a single language to choose from it is 1.
    A text that is NULL or has no letter is undetermined, with score 0.
    """
    if not text or not encoders or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, False
    words = letters_of(text) or text.encode()
    blocks = [words[i:i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
    sizes = sorted((sum(len(encoder.compress(block)) for block in blocks), name)
                   for name, encoder in encoders)
    score = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], score, score >= min_margin


def language_of(text: Column | str, learned: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct column of ``lang``, ``score`` and ``accepted`` for a text column.

    See ``guess_language`` for NULL, empty and letterless texts.
    """
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = encoders_of(learned)
        for texts in batches:
            rows = [guess_language(t, encoders, min_margin) for t in texts_of(texts)]
            langs, scores, accepted = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang", "score", "accepted"])

    return text_function(guess, GUESS_TYPE)(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that is kept from fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    learned = learn_languages(docs.where(~held_out()))
    guess = docs.select("doc_id", held_out().alias("held_out"), language_of("text", learned).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"),
                        F.col("guess.score").alias("score"), F.col("guess.accepted").alias("accepted"))
