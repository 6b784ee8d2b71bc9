"""Updating stored tables partition by partition."""

import random

from pyspark.sql import functions as F

from shoplake.sources import stored

SCHEMA = "id bigint, v string, part string, n int"


def test_merges_equal_a_dictionary(spark):
    table = "merged_by_test"
    places = ["", "a b", "it's", "x=1/2", "%20", "ä", "__x", "c\\d"]
    stored.create_stored_table(spark, table, spark.createDataFrame([], SCHEMA).schema, ["part", "n"])
    rng, held = random.Random(1), {}
    for batch in range(5):
        rows = {k: (k, f"{batch}-{k}", rng.choice(places), rng.randrange(2)) for k in rng.sample(range(40), 8 if batch != 3 else 0)}
        gone = rng.sample(range(45), 6)
        merged = stored.merge_rows(spark, table, spark.createDataFrame(list(rows.values()), SCHEMA), ["id"], ["part", "n"],
                                   gone=spark.createDataFrame([(k,) for k in gone * 2], "id bigint"))
        removed = {k for k in gone if k in held and k not in rows}
        assert (merged.inserted, merged.replaced, merged.removed) == (
            len(rows.keys() - held.keys()), len(rows.keys() & held.keys()), len(removed))
        held = {k: v for k, v in {**held, **rows}.items() if k not in removed}
        found = spark.table(table).withColumn("part", F.coalesce("part", F.lit(""))).collect()
        assert sorted(map(tuple, found)) == sorted(held.values())


def test_only_touched_partitions_are_written_again(spark):
    table = "touched_by_test"
    stored.create_stored_table(spark, table, spark.createDataFrame([], SCHEMA).schema, ["n"])
    rows = spark.createDataFrame([(k, "old", "p", k % 3) for k in range(9)], SCHEMA)
    stored.merge_rows(spark, table, rows, ["id"], ["n"])
    files = lambda: {r.n: r.f for r in spark.table(table).select("n", F.input_file_name().alias("f")).collect()}
    before = files()
    # Row 0 moves from partition 0 to 1; partition 2 isn't touched.
    merged = stored.merge_rows(spark, table, spark.createDataFrame([(0, "new", "p", 1)], SCHEMA), ["id"], ["n"])
    after = files()
    assert merged.touched == [("0",), ("1",)]
    assert before[2] == after[2] and before[0] != after[0] and before[1] != after[1]


def test_table_without_partitions(spark):
    table = "whole_by_test"
    stored.create_stored_table(spark, table, spark.createDataFrame([], SCHEMA).schema)
    one, two = (spark.createDataFrame([(k, v, "p", 1) for k in ids], SCHEMA) for v, ids in (("one", [1, 2]), ("two", [2, 3])))
    assert stored.merge_rows(spark, table, one, ["id"]).inserted == 2
    merged = stored.merge_rows(spark, table, two, ["id"])
    assert (merged.inserted, merged.replaced) == (1, 1)
    assert {r.id: r.v for r in spark.table(table).collect()} == {1: "one", 2: "two", 3: "two"}


def test_stored_rows_are_joined_only_to_be_replaced(spark, monkeypatch):
    table, plans, replace = "joined_by_test", [], stored.replace_partitions
    stored.create_stored_table(spark, table, spark.createDataFrame([], SCHEMA).schema)

    def watched(spark, name, rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(spark, name, rows, *args)

    monkeypatch.setattr(stored, "replace_partitions", watched)
    for ids in ([1, 2], [3, None], [3, 4]):
        stored.merge_rows(spark, table, spark.createDataFrame([(k, "v", "p", 1) for k in ids], SCHEMA), ["id"])
    assert ["Join LeftAnti" in plan for plan in plans] == [False, False, True]
    assert sorted(str(r.id) for r in spark.table(table).collect()) == ["1", "2", "3", "4", "None"]
