"""Filtering web pages by their addresses alone.

Listed rules decide first.  For all other pages the names in the host are
split into words by the most probable path through a table of word
frequencies, and a multinomial naive Bayes model scores the words of host and
path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.functions import text_function, texts_of

# Rules as (verdict, host, start of the path).
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]

# Words that name unwanted kinds of sites: gambling, adult pages, dubious pharmacies, link farms and advertising.
UNWANTED = ["ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "pharma",
            "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "warez", "xxx"]

# Words rarer than this are left out of the models, which bounds their size whatever they are fitted on.
MIN_SHARE = 1e-5
# A label of a host name has at most 63 characters.
LONGEST_WORD = 63


def parts_of(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of a URL; both empty if it is NULL or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    A rule fits its host and all subdomains of it where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def word_costs(texts: DataFrame, text: str, names: Sequence[str] = UNWANTED, min_share: float = MIN_SHARE) -> dict[str, float]:
    """Negative logarithm of the share of each word in the visible text of all pages.

    Words with a share of at least ``min_share`` are kept, so there are at
    most ``1 / min_share`` of them.  ``names`` count as that frequent at least.
    """
    visible = F.lower(F.regexp_replace(F.col(text), r"(?s)<[^>]*>", " "))
    words = texts.select(F.explode(F.split(visible, r"[^a-z\x{80}-\x{10FFFF}]+")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.rlike("word", F.lit(f"^[a-z]{{2,{LONGEST_WORD}}}$")))
    total = words.agg(F.sum("n")).scalar()
    frequent = words.where(F.col("n") >= total * min_share).select("word", (F.col("n") / total).alias("share")).collect()
    return dict.fromkeys(names, -math.log(min_share)) | {r["word"]: -math.log(r["share"]) for r in frequent}


def split_name(name: str, costs: dict[str, float]) -> list[str]:
    """The most probable way to write ``name`` as words without spaces.

    Stretches without a known word stay whole; they cost more for each letter
    than the rarest words.  Of equally probable ways, that with the longer
    first words is taken.
    """
    # Read from the end, so that ties are settled from the front.
    best, step = [0.0] * (len(name) + 1), [1] * len(name)
    unknown = math.log(1 / MIN_SHARE)
    for at in range(len(name) - 1, -1, -1):
        best[at] = math.inf
        for n in range(min(LONGEST_WORD, len(name) - at), 0, -1):
            cost = costs.get(name[at:at + n], unknown if n == 1 else math.inf) + best[at + n]
            if cost < best[at]:
                best[at], step[at] = cost, n
    words, at, open_ = [], 0, False
    while at < len(name):
        word = name[at:at + step[at]]
        if word in costs:
            words.append(word)
        elif open_:
            words[-1] += word
        else:
            words.append(word)
        open_ = word not in costs
        at += step[at]
    return words


def url_words(costs: dict[str, float]):
    """A function from host and path to their words: names of the host split up, numbers left out."""
    split = lru_cache(100_000)(lambda name: split_name(name, costs))
    letters = re.compile(r"[a-z]+")

    def words(host: str, path: str) -> list[str]:
        return [w for name in letters.findall(host) for w in split(name)] + [f"/{w}" for w in letters.findall(path.lower())]

    return words


def words_of_urls(host: Column, path: Column, costs: dict[str, float]) -> Column:
    """An array column of the words of each URL; those of the path are led by a slash."""
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words = url_words(costs)
        for hosts, paths in batches:
            yield pa.array([words(h, p) for h, p in zip(texts_of(hosts), texts_of(paths), strict=True)],
                           pa.list_(pa.string()))

    return text_function(find, "array<string>")(host, path)


def learn_words(labelled: DataFrame, words: str, unwanted: str, min_share: float = MIN_SHARE) -> tuple[float, dict[str, float]]:
    """Multinomial naive Bayes with add-one smoothing: a prior and a weight for each word, positive for unwanted ones.

    Counts cover all rows.  Words with a share of less than ``min_share`` in
    both classes have no weight.  Without rows of both classes the prior
    decides alone.
    """
    rows = labelled.select(F.col(words).alias("words"), F.coalesce(F.col(unwanted), F.lit(False)).alias("bad"))
    bad, good = rows.agg(F.count_if("bad"), F.count_if(~F.col("bad"))).first()
    prior = math.log((bad + 1) / (good + 1))
    counts = rows.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    n_bad, n_good, n_words = counts.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    if not (n_bad and n_good):
        return prior, {}
    kept = counts.where((F.col("bad") >= n_bad * min_share) | (F.col("good") >= n_good * min_share)).collect()
    return prior, {r["word"]: math.log((r["bad"] + 1) / (n_bad + n_words)) - math.log((r["good"] + 1) / (n_good + n_words))
                   for r in kept}


def score_of(words: Column, prior: float, weights: dict[str, float]) -> Column:
    """The logarithm of the odds that a URL with these words is unwanted."""
    def score(rows: pa.Array) -> pa.Array:
        return pa.array([prior + sum(weights.get(w, 0.0) for w in row or ()) for row in rows.to_pylist()], pa.float64())

    return text_function(score, "double")(words)


def judge_urls(pages: DataFrame, costs: dict[str, float], prior: float, weights: dict[str, float], page_id: str = "page_id",
               url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page.

    The verdict is ``allow`` or ``block``: that of the longest fitting rule,
    else by whether the score is positive.  A NULL URL, or one without
    ``://``, has no words, and the prior alone decides.
    """
    host, path = parts_of(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("score", score_of(words_of_urls(F.col("host"), F.col("path"), costs), prior, weights))
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page by its URL.

    URLs with a word for an unwanted kind of site serve as examples of such
    sites, and all others as examples of wanted ones; from these the model
    learns which other words go with unwanted sites.
    """
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    costs = word_costs(pages, "html")
    host, path = parts_of(F.col("url"))
    words = pages.select(words_of_urls(host, path, costs).alias("words"))
    listed = F.lit([*UNWANTED, *(f"/{w}" for w in UNWANTED)])
    prior, weights = learn_words(words.withColumn("unwanted", F.arrays_overlap("words", listed)), "words", "unwanted")
    return judge_urls(pages, costs, prior, weights)
