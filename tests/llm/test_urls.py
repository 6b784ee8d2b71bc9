"""Judging pages by their URLs, on addresses made up for the tests."""

import random

from pyspark.sql import functions as F

from shoplake.llm import urls


def test_parts_and_rules(spark):
    # Host, path and rule by the text of the URL.
    wanted = {
        None: ("", "", None), "": ("", "", None), "no scheme.com/en/": ("", "", None), "://": ("", "", None),
        "http://A.Example.COM/EN/x?y#z": ("a.example.com", "/EN/x", "com/"),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/"),
        "http://m.www.example.com/en/1": ("m.www.example.com", "/en/1", "www.example.com/en/"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/"), "http://com": ("com", "", None),
        "ftp://x.net/es/?http://y.com/": ("x.net", "/es/", "net/es/"), "http://x.net?/fr/": ("x.net", "", None),
        "http://É.net/fr/\n#": ("É.net", "/fr/\n", "net/fr/"), "http://x.org/" + "a" * 70_000: ("x.org", "/" + "a" * 70_000, None)}
    rows = spark.createDataFrame([(u,) for u in wanted], "url string").withColumn("host", F.lit("clash"))
    verdicts = {name + start: verdict for verdict, name, start in urls.RULES} | {None: "allow"}
    found = urls.judge_urls(rows.withColumn("page_id", F.col("url")), {}, -1.0, {}).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in found} == wanted
    assert all(r.verdict == verdicts[r.rule] for r in found)


def test_names_are_split_at_the_best_places():
    costs = {"free": 5.0, "bets": 8.0, "be": 4.0, "ts": 9.0, "fr": 6.0, "now": 5.0, "no": 4.0}
    assert urls.split_name("freebetsnow", costs) == ["free", "bets", "now"]
    assert urls.split_name("qqqbetsww", costs) == ["qqq", "bets", "ww"]
    assert urls.split_name("", costs) == [] and urls.split_name("zz" * 500, costs) == ["zz" * 500]


def test_held_out_names_are_told_apart(spark):
    rng = random.Random(7)
    good, bad = ["garden", "music", "school", "river", "history"], ["casino", "pills", "jackpot", "cheap", "bonus"]
    text = spark.createDataFrame([(f"<p class='hidden'>{' '.join(good + bad)} my best</p>",)], "html string")
    costs = urls.word_costs(text, "html")
    assert "hidden" not in costs and "garden" in costs
    rows = [(f"http://{rng.choice(['my', 'best', ''])}{''.join(rng.sample(kind, 2))}.org/{k}", kind is bad)
            for k in range(600) for kind in (good, bad)]
    table = spark.createDataFrame(rows, "url string, bad boolean")
    host, path = urls.parts_of(F.col("url"))
    split = table.select("url", "bad", urls.words_of_urls(host, path, costs).alias("words"))
    held_out = F.crc32(F.regexp_extract("url", r"//(\w+)", 1).cast("binary")) % 3 == 0
    prior, weights = urls.learn_words(split.where(~held_out), "words", "bad")
    judged = urls.judge_urls(table.where(held_out), costs, prior, weights, page_id="url").collect()
    labels = dict(rows)
    assert len(judged) > 100 and all((r.verdict == "block") == labels[r.page_id] for r in judged)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "words array<string>, bad boolean")
    assert urls.learn_words(none, "words", "bad") == (0.0, {})
    assert urls.word_costs(spark.createDataFrame([], "html string"), "html", []) == {}
