"""How the vocabulary of each source differs from that of its language and of the other sources.

Terms are counted under digests of fixed width, and only these are shuffled.
The spelling of each term stays in a stored table beside its digest.  It is
read again twice: for frequent terms, to see by their smallest and greatest
spelling whether two of them share a digest, and for the few terms that are
reported.  Terms that share a digest are then counted by their spelling.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.operators.sizing import broadcast_if_small
from shoplake.session import stage

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# A term is counted as if each group held it this much more often.
SMOOTHING = 5
SCALE = 1_000_000_000
# Counts that a task holds before it hands them on.
HELD_COUNTS = 400_000
# Sources and counts compared at once.
TILE_SOURCES = 256
BLOCK_CELLS = 200_000

# Letters in lower case and all bytes beyond ASCII make up terms.
_TERMS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def counted_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term in each source and language, added up within a task.

    Each group of documents also has a row with an empty term, so that groups
    without terms aren't lost.  One pair of group and term may have several rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, source), held in documents.items():
                own = times[lang, source]
                columns = [[lang] * len(held), [source] * len(held), list(held)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.binary()) for c in columns), pa.array([own[t] for t in held], pa.int64()),
                     pa.array(list(held.values()), pa.int64())], ["lang", "source", "term", "n", "docs"])
            times.clear()
            documents.clear()

        size = 0
        for batch in batches:
            for lang, source, content in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms, held = content.translate(_TERMS).split(), documents[lang, source]
                size -= len(held)
                held.update({b"", *terms})
                size += len(held)
                times[lang, source].update(terms)
                if size > HELD_COUNTS:
                    yield from counts()
                    size = 0
        yield from counts()

    plain = lambda name, c: F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(name)
    found = docs.select(plain("lang", lang), plain("source", source), plain("text", text)).mapInArrow(
        count, "lang binary, source binary, term binary, n bigint, docs bigint")
    return found.withColumns({c: F.col(c).cast("string") for c in ("lang", "source", "term")})


def digest_of(term: Column) -> Column:
    return F.xxhash64(term)


def kept_terms(words: DataFrame, min_documents: int = MIN_DOCUMENTS,
               digest: Callable[[Column], Column] = digest_of) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that at least ``min_documents`` documents of a language hold, and their spellings.

    ``words`` is a stored table as ``counted_terms`` gives it.  The first result has ``lang``, ``source``, ``term_id``,
    ``n`` and ``whole`` (the count in the language), the second ``term_id`` and ``term``.
    """
    words = words.where("term <> ''").withColumn("digest", digest(F.col("term")))
    add = [F.sum("n").alias("n"), F.sum("docs").alias("docs")]
    counts = stage(words.groupBy("lang", "source", "digest").agg(*add), "digest-counts")
    # A digest is at least as frequent as each of its terms, so none that is kept is missing here.
    few = stage(counts.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_documents).select("digest").distinct(), "frequent-digests")
    # Only numbers, so most vocabularies fit in every task and no spelling is moved to find its digest.
    frequent = broadcast_if_small(few)
    spelled = stage(words.join(frequent, "digest", "left_semi").groupBy("digest").agg(
        F.min("term").alias("term"), F.max("term").alias("last")), "spellings")
    shared = spelled.where("term <> last").select("digest")
    counts = counts.join(frequent, "digest", "left_semi").withColumn("shared_by", F.lit(""))
    if not shared.isEmpty():
        apart = words.join(shared, "digest", "left_semi").groupBy(
            "lang", "source", "digest", F.col("term").alias("shared_by")).agg(*add)
        counts = counts.join(shared, "digest", "left_anti").unionByName(apart)
    key = ["lang", "digest", "shared_by"]
    # Stored, so that the ids stay what they are.
    kept = stage(counts.groupBy(*key).agg(F.sum("docs").alias("docs"), F.sum("n").alias("whole")).where(
        F.col("docs") >= min_documents).withColumn("term_id", F.monotonically_increasing_id()), "kept-terms")
    spellings = kept.join(spelled, "digest").select(
        "term_id", F.when(F.col("shared_by") == "", F.col("term")).otherwise(F.col("shared_by")).alias("term"))
    return counts.join(kept.select(*key, "whole", "term_id"), key).select("lang", "source", "term_id", "n", "whole"), spellings


def share_of(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among the kept terms of a group, in billionths and never 0.

    Decimal numbers keep it exact for counts of any size.
    """
    whole = lambda c: c.cast("decimal(20,0)")
    above, below = (whole(count) + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)"), whole(total) + whole(terms) * SMOOTHING
    return F.call_function("div", above, below) + 1


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, numbers of two sources ``a`` < ``b``, and ``value``, a part of the difference between their shares.

    ``shares`` has ``lang``, ``number`` (of the source), ``term_id`` and ``p``
    for the terms that a source holds, and ``groups`` has ``none``, its share
    of each other term.  The parts of two sources add up to the whole.  Terms
    are dealt into blocks; a task compares up to ``TILE_SOURCES`` sources with
    as many others over one block, so its work is bounded.
    """
    blocks = shares.count() // BLOCK_CELLS + 1
    last_tile = groups.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] // TILE_SOURCES
    block = F.pmod(F.xxhash64("term_id"), F.lit(blocks))
    # Every block also gets each source's share of the terms that it lacks.
    absent = groups.select("lang", "number", F.lit(None).cast("bigint").alias("term_id"), F.col("none").alias("p"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))
    tile = F.floor(F.col("number") / TILE_SOURCES)
    dealt = shares.select("lang", "number", "term_id", "p", block.alias("block")).unionByName(absent).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last_tile).cast("bigint")))).withColumns(
        {"low": F.least(tile, F.col("other")), "high": F.greatest(tile, F.col("other"))}).drop("other")

    def compare(table: pa.Table) -> pa.Table:
        lang, low, high = (table[c][0].as_py() for c in ("lang", "low", "high"))
        term = table["term_id"]
        lacking = table.filter(term.is_null()).sort_by("number")
        held = table.filter(term.is_valid()).sort_by("term_id")
        numbers, none = lacking["number"].to_numpy(), lacking["p"].to_numpy()
        row = np.unique(held["term_id"].to_numpy(), return_inverse=True)[1]
        column, p = np.searchsorted(numbers, held["number"].to_numpy()), held["p"].to_numpy()
        total, step = np.zeros((len(numbers), len(numbers)), np.int64), max(1, (1 << 21) // len(numbers))
        for first in range(0, int(row[-1]) + 1 if len(row) else 0, step):
            at = slice(*np.searchsorted(row, [first, first + step]))
            cells = np.tile(none, (int(row[at][-1]) - first + 1, 1))
            cells[row[at] - first, column[at]] = p[at]
            for k in range(len(numbers) - 1):
                total[k, k + 1:] += np.abs(cells[:, k + 1:] - cells[:, k:k + 1]).sum(axis=0)
        # Pairs within one of two tiles belong to another task.
        tile = numbers // TILE_SOURCES
        a, b = np.nonzero(np.triu((tile[:, None] == low) & (tile == high), 1))
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": numbers[a], "b": numbers[b], "value": total[a, b]})

    return dealt.groupBy("lang", "block", "low", "high").applyInArrow(compare, "lang string, a bigint, b bigint, value bigint")


def source_audit(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                 min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS,
                 digest: Callable[[Column], Column] = digest_of) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part ``pair`` the item is another source of the language and the value
    the sum of the differences between both shares of every kept term, in
    billionths.  In part ``term`` the items are the up to ``top_terms`` terms
    whose share in the source exceeds that in the language most, and the value
    is the excess.  Ties go to the smaller item in UTF-8.  NULL texts,
    languages and sources count as empty; other columns are ignored.
    """
    words = stage(counted_terms(docs, text, lang, source), "source-terms")
    terms, spellings = kept_terms(words, min_documents, digest)
    terms = stage(terms, "source-counts")
    by_lang = Window.partitionBy("lang")
    # One row for each source of a language, however many documents it has.
    groups = words.groupBy("lang", "source").agg(F.lit(0).alias("_")).join(
        terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(
        terms.select("lang", "term_id").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    groups = groups.select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"),
        (F.row_number().over(by_lang.orderBy("source")) - 1).cast("bigint").alias("number"))
    groups = groups.withColumn("lang_total", F.sum("total").over(by_lang))
    # Without kept terms there is nothing to share out.
    groups = stage(groups.withColumn("none", F.when(F.col("terms") > 0, share_of(
        F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)), "sources")
    shares = stage(terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term_id", share_of(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share_of(F.col("whole"), F.col("lang_total"), F.col("terms")).alias("q")), "shares")

    distances = source_distances(shares, groups).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = distances.unionByName(distances.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    named = lambda number, name: groups.select("lang", F.col("number").alias(number), F.col("source").alias(name))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = named("a", "source").join(named("b", "item"), "lang").where("a <> b").join(both, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    excess = shares.where("p > q").select("lang", "source", "term_id", (F.col("p") - F.col("q")).alias("value"))
    # With all ties, as spellings decide between them.
    highest = excess.withColumn("place", F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))).where(
        F.col("place") <= top_terms)
    reported = highest.join(spellings, "term_id").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return pairs.select("*", ranked).unionByName(reported.select("*", ranked).where(F.col("rank") <= top_terms))


def audited_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of all documents differ."""
    return source_audit(spark.read.parquet(f"{source_dir}/documents.parquet"))
