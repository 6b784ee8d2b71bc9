"""From raw documents to packed training sequences.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before kept, and the folder of source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import contamination, language, packing, personal, simhash
from shoplake.operators.sizing import broadcast_if_small
from shoplake.session import stage


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in the language they claim; those that claim none get the one that their text tells.

    Dropped are documents whose text is clearly in another language than the
    given one, and those without a language if it can't be told.  A given
    language stays where the text can't tell, or where no example of it was
    learned.  If no document has a language, all stay as they are.
    """
    # Each half of the texts is judged by examples from the other, or else a
    # text with a wrong language could be the example that confirms it.
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    halves = [docs.where(half == k) for k in (0, 1)]
    learned = [language.learn_languages(part) for part in halves]
    if not any(learned):
        return docs
    # Languages that only one half has are known to both.
    return in_known_languages(halves[0], learned[0] | learned[1]).unionByName(
        in_known_languages(halves[1], learned[1] | learned[0]))


def in_known_languages(docs: DataFrame, learned: dict[str, bytes]) -> DataFrame:
    """Documents whose given or guessed language holds, with that language."""
    rows = docs.select(F.struct("*").alias("doc"), language.language_of("text", learned).alias("guess"))
    given, told = F.col("doc.lang"), F.col("guess.accepted")
    wrong = told & given.isin(*learned) & (given != F.col("guess.lang"))
    named = F.col("doc").withField("lang", F.coalesce(given, "guess.lang"))
    return rows.where(F.when(given.isNull(), told).otherwise(~wrong)).select(named.alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id.

    Different texts may share an id; then each group still keeps one of its
    own.  Of documents without an id one stays for each group in which no
    document has an id.
    """
    everything = simhash.near_duplicates(docs)
    groups = everything.where(F.col("doc_id").isNotNull())
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
    # Stored first, so that Spark knows their sizes and moves texts only if they are large.
    known = stage(ids.where("doc_id <> component_id OR n > 1"), "duplicates")
    # Documents are carried whole, so that their columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    single = rows.where(F.col("doc_id").isNotNull()).join(known.select("doc_id"), "doc_id", "left_anti")
    # Rows that share an id are told apart by their fingerprints.
    shared = known.where("n > 1").select("doc_id")
    first = stage(groups.where("doc_id = component_id").join(shared, "doc_id", "left_semi").select(
        "doc_id", "print", "root").distinct(), "shared-ids")
    printed = rows.withColumn("print", simhash.fingerprint_of("doc.text"))
    repeated = printed.join(shared, "doc_id", "left_semi").join(first, ["doc_id", "print"]).dropDuplicates(["doc_id", "root"])
    # Where no document of a group has an id, its smallest fingerprint names the one that stays.
    unnamed = stage(everything.where("doc_id IS NULL AND component_id IS NULL").groupBy("root").agg(
        F.min("print").alias("print")).select("print"), "groups-without-ids")
    nameless = printed.where(F.col("doc_id").isNull()).join(unnamed, "print").dropDuplicates(["print"])
    kept = [part.select("doc") for part in (single, repeated, nameless)]
    return kept[0].unionByName(kept[1]).unionByName(kept[2]).select("doc.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, word for word or edited."""
    # Texts are told apart by a digest, as ids may be missing or repeated.
    digest = lambda text: F.md5(F.col(text).cast("binary"))
    texts = docs.select(digest("text").alias("key"), "text")
    found = contamination.contaminated(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id="key")
    leaked = stage(found.select("doc_id").distinct(), "leaked-texts")
    rows = docs.select(F.struct("*").alias("doc"), digest("text").alias("doc_id"))
    return rows.join(broadcast_if_small(leaked), "doc_id", "left_anti").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; ``n_chars`` follows where it was the text's length."""
    tagger = personal.train_tagger(personal.labelled_lines(docs))
    rows = docs.select(F.struct("*").alias("doc"), personal.redacted("text", tagger).alias("clean"))
    doc = F.col("doc").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        counted = F.col("doc.n_chars").eqNullSafe(F.length("doc.text"))
        doc = doc.withField("n_chars", F.when(counted, F.length("clean")).otherwise(F.col("doc.n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return rows.select(doc.alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the tokenised documents into training sequences, with their token ids."""
    return packing.pack_documents(docs, packing.read_tokenizer(), keep_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("PII", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
