"""Linking the tool calls of conversations to their results.

Calls and results are joined by their id, calls are put in an order in which
each comes after those whose results it uses, their arguments are checked
against the tools' schemas, and each call becomes one line of canonical JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import stage

# Types of JSON schemas with the types that Spark reports for such values.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
    "null": "VOID", "array": "ARRAY<.*", "object": "OBJECT<.*",
}

# Uses among the calls of one conversation that are ordered within one row.
MAX_EDGES_WITHIN = 1_000


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no white space; NULL if the text isn't valid JSON."""
    return F.to_json(F.try_parse_json(text))


def levels_within(edges: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of calls that use others, each conversation ordered within one row.

    Every call starts at level 1 and moves above those it uses until nothing
    moves.  Calls that still move after as many passes as there are calls are
    on a cycle, or use one that is, and get no row.
    """
    graphs = edges.groupBy("conv_id", "call_id").agg(F.collect_list("used").alias("used")).groupBy("conv_id").agg(
        F.collect_list("call_id").alias("names"), F.collect_list("used").alias("uses"))
    # Places of the used calls; 0 for those that use none themselves.
    places = F.transform("uses", lambda used: F.transform(used, lambda u: F.array_position("names", u).cast("int")))
    above = lambda levels, used: F.reduce(used, F.lit(1), lambda top, i: F.greatest(
        top, F.when(i > 0, F.get(levels, i - 1) + 1).otherwise(1)))
    moved = lambda s: F.transform(F.array(F.transform(s.places, lambda used: above(s.levels, used))), lambda levels: F.struct(
        s.places.alias("places"), levels.alias("levels"), (levels != s.levels).alias("moving")))[0]
    start = F.struct(places.alias("places"), F.transform("names", lambda _: F.lit(1)).alias("levels"), F.lit(True).alias("moving"))
    settled = F.reduce(F.sequence(F.lit(1), F.size("names")), start, lambda s, _: F.when(s.moving, moved(s)).otherwise(s),
                       lambda s: s.levels)
    found = graphs.select("conv_id", F.size("names").alias("n"), F.explode(F.arrays_zip("names", settled.alias("levels"))).alias("call"))
    return found.select("conv_id", F.col("call.names").alias("call_id"), F.col("call.levels").alias("level"), "n").where(
        "level <= n").drop("n")


def levels_in_rounds(edges: DataFrame) -> DataFrame:
    """The same as ``levels_within`` for conversations of any size; takes one round of jobs for each level."""
    key = ["conv_id", "call_id"]
    used = edges.select("conv_id", F.col("used").alias("call_id")).distinct()
    done = stage(used.join(edges, key, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    newest, level = done, 0
    while newest.count():
        level += 1
        # Calls that use one of the last level and nothing that is still open.
        reached = edges.join(newest.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_semi")
        open_ = edges.join(done.select("conv_id", F.col("call_id").alias("used")), ["conv_id", "used"], "left_anti")
        newest = stage(reached.select(*key).distinct().join(open_, key, "left_anti")
                       .withColumn("level", F.lit(level)), "call-levels")
        done = done.unionByName(newest)
    return done.where("level > 0")


def call_levels(calls: DataFrame, max_edges: int = MAX_EDGES_WITHIN) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 for calls that use no other, else one more than the highest they use.

    ``calls`` has ``uses``, an array of call ids of the same conversation; ids
    without a call are ignored.  Calls on a cycle, and those that use them,
    get no row.  Conversations in which calls use others more than
    ``max_edges`` times are ordered in rounds.
    """
    key = ["conv_id", "call_id"]
    known = calls.select(*key).distinct()
    edges = stage(calls.select("conv_id", "call_id", F.explode("uses").alias("used")).distinct().join(
        known.withColumnRenamed("call_id", "used"), ["conv_id", "used"]), "call-edges")
    large = stage(edges.groupBy("conv_id").count().where(F.col("count") > max_edges).select("conv_id"), "large-conversations")
    levels = known.join(edges, key, "left_anti").withColumn("level", F.lit(0)).unionByName(
        levels_within(edges.join(large, "conv_id", "left_anti")))
    if large.isEmpty():
        return levels
    return levels.unionByName(levels_in_rounds(stage(edges.join(large, "conv_id", "left_semi"), "call-edges")))


def argument_faults(schemas: DataFrame) -> tuple[DataFrame, Column]:
    """Schemas by tool, and a column that lists what is wrong with ``arguments`` under them."""
    tools = schemas.where(F.col("tool").isNotNull() & F.col("parameter").isNotNull()).groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", "type"))).alias("_types"),
        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("_required"))
    given = F.from_json("arguments", "map<string, variant>")
    kind = lambda name: F.element_at("_types", name)
    matches = lambda name, value: F.coalesce(F.reduce(
        F.array(*[F.struct(F.lit(t).alias("t"), F.lit(p).alias("p")) for t, p in JSON_TYPES.items()]),
        F.lit(False), lambda ok, x: ok | ((x.t == kind(name)) & F.rlike(F.schema_of_variant(value), F.concat(
            F.lit("^("), x.p, F.lit(")$"))))), F.lit(False))
    entries = F.map_entries(given)
    names = F.map_keys(given)
    missing = F.transform(F.filter("_required", lambda r: ~F.array_contains(names, r)),
                          lambda r: F.concat(F.lit("missing "), r))
    unknown = F.transform(F.filter(names, lambda n: kind(n).isNull()), lambda n: F.concat(F.lit("unknown "), n))
    wrong = F.transform(F.filter(entries, lambda e: kind(e.key).isNotNull() & ~matches(e.key, e.value)),
                        lambda e: F.concat(F.lit("wrong type "), e.key))
    faults = (F.when(F.col("_types").isNull(), F.array(F.lit("unknown tool")))
              .when(given.isNull() | canonical_json(F.col("arguments")).isNull(), F.array(F.lit("not a JSON object")))
              .otherwise(F.array_sort(F.concat(missing, unknown, wrong))))
    return tools, faults


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call and for each result without a call.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``tool``, ``arguments`` (a
    JSON object as text) and ``uses`` (ids of the calls whose results it needs).
    ``results``: ``conv_id``, ``call_id``, ``content``.  ``schemas``: ``tool``,
    ``parameter``, ``type``, ``required``.

    Returns ``conv_id``, ``level``, ``turn``, ``call_id``, ``status``,
    ``faults`` and ``message``; within a conversation, order by ``level``,
    ``turn`` and ``call_id`` to have each call after those it uses.  The status
    is ``ok``, ``invalid`` (see ``faults``), ``no result``, ``no call``,
    ``cycle`` or ``no id``.  Of calls or results that share an id the earliest
    turn or smallest content counts, the others are ``repeated``.
    """
    first = lambda *order: F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order))
    has_key = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments", "uses")
    results = results.select("conv_id", "call_id", "content")
    # Rows without a key can't be linked, and must not gather in one window.
    ranked = calls.where(has_key).withColumn("_nth", first("turn", "tool", "arguments"))
    ranked = stage(ranked.unionByName(calls.where(~has_key).withColumn("_nth", F.lit(None).cast("int"))), "calls")
    answers = results.where(has_key).withColumn("_nth", first("content"))
    answers = answers.unionByName(results.where(~has_key).withColumn("_nth", F.lit(None).cast("int")))
    answers = answers.withColumn("_answered", F.lit(True))
    joined = ranked.withColumn("_called", F.lit(True)).join(
        answers.hint("shuffle_hash"), ["conv_id", "call_id", "_nth"], "full")
    levels = call_levels(ranked.where("_nth = 1"))
    tools, faults = argument_faults(schemas)
    rows = joined.join(levels, ["conv_id", "call_id"], "left").join(tools, "tool", "left").withColumn(
        "faults", F.when(F.col("_called"), faults).otherwise(F.array().cast("array<string>")))
    status = (F.when(~has_key, "no id").when(F.col("_nth") > 1, "repeated").when(F.col("_called").isNull(), "no call")
              .when(F.col("level").isNull(), "cycle").when(F.size("faults") > 0, "invalid")
              .when(F.col("_answered").isNull(), "no result").otherwise("ok"))
    as_json = lambda c: F.coalesce(F.try_parse_json(c), F.parse_json(F.to_json(F.array(c))))
    fields = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("tool").alias("name")))
    message = canonical_json(F.concat(
        F.lit('{"call":'), fields, F.lit(',"arguments":'), F.coalesce(canonical_json(F.col("arguments")), F.lit("null")),
        F.lit(',"result":'), F.coalesce(F.to_json(as_json(F.col("content"))), F.lit("null")), F.lit("}")))
    return rows.select("conv_id", "level", "turn", "call_id", status.alias("status"), "faults",
                       message.alias("message"))
