"""Stages of the corpus pipeline, on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplake.llm import packing


def test_one_document_of_each_group_stays(spark):
    one, two, three, four = ("one two three four five six", "red green blue black white grey",
                             "up down left right in out", "north south east west here there")
    rows = [(3, one), (5, one), (5, two), (5, two), (7, two), (8, three), (None, one), (9, None), (10, ""),
            (None, four), (None, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, one), (5, two), (8, three), (9, None), (None, four)], key=str)


def test_language_stage_keeps_what_it_cannot_judge(spark):
    # Words of two languages, made up for the test.
    words = {"xa": "oka mira tolu benta osi karu", "xb": "strupf gnatz welk drong pflim zwurt"}
    text = lambda lang, k: " ".join(words[lang].split()[(k * 7 + j * j) % 6] for j in range(40))
    rows = [(k, text(lang, k), lang, "clash") for k in range(30) for lang in words]
    odd = [(90, text("xb", 3), None, "a"), (91, "12 34", None, "b"), (92, "12 34", "xa", None), (93, None, "xb", "c")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, guess string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.where("doc_id >= 90").collect())) == [(90, text("xb", 3), "xb", "a"), odd[2], odd[3]]
    assert kept.count() == len(rows) + 3
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows) + 4


def test_language_stage_drops_texts_in_another_language(spark):
    # Words of two languages, made up for the test.
    words = {"xa": "oka mira tolu benta osi karu", "xb": "strupf gnatz welk drong pflim zwurt"}
    text = lambda lang, k: " ".join(words[lang].split()[(k * 7 + j * j) % 6] for j in range(40))
    rows = [(k, text(lang, k), lang) for k in range(30) for lang in words]
    # No example of "xc" can be learned, so its only text isn't doubted.
    odd = [(90, text("xb", 3), "xa"), (91, text("xa", 3), "xa"), (92, text("xa", 4) * 999, "xc")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.where("doc_id >= 90").collect()) == [91, 92]
    assert kept.count() == len(rows) + 2


def test_benchmark_stage_drops_copies(spark, tmp_path):
    item = "the quick brown fox jumps over a lazy dog while seven old ships leave the harbour"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"Well: {item}!", "a"), (None, item.replace("lazy", "sleepy"), "b"), (1, "another text altogether", "c"), (2, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    assert sorted(corpus_pipeline.drop_benchmark_copies(spark, docs, str(tmp_path)).collect()) == sorted(map(tuple, rows[2:]))


def test_redaction_keeps_other_columns(spark):
    # Addresses made up for the test.
    rows = [(1, "Write to a.b@example.com now", 28, "x"), (2, "Write to a.b@example.com now", -5, None), (3, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, clean string")
    found = corpus_pipeline.redact_personal_data(spark, docs, "").collect()
    assert sorted(map(tuple, found)) == [(1, "Write to [EMAIL] now", 20, "x"), (2, "Write to [EMAIL] now", -5, None), (3, None, None, "y")]


def test_whole_run_on_odd_texts(spark, tmp_path):
    # One text isn't valid UTF-8; the columns have the names of the stages' own.
    rows = [(k, f"text number {k} " * 9, "en" if k % 2 else None, k) for k in range(20)] + [(20, None, None, 0), (21, "", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, print long").withColumns(
        {"root": F.lit(1), "doc": F.lit("x"), "text": F.when(F.col("doc_id") == 3, F.expr("cast(X'61FF20C3' as string)")).otherwise(F.col("text"))})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {3, 21} <= {r.doc_id for r in packed} and all(r.length * 4 == len(r.ids) for r in packed)


def test_sequences_hold_the_token_ids(spark):
    text = "one two three"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    [row] = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    ids = Tokenizer.from_str(packing.read_tokenizer()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, packing.END_OF_TEXT]
