"""Join tool calls with their results, order them, check their arguments and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import materialize

#: JSON Schema type names and what Spark calls such a value.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
    "null": "VOID",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """Return ``conv_id, call_id, level``: how many calls a call builds on, through ``parent_id``.

    Level 0 has no parent, or one that is not among the calls.  Calls on a cycle, and
    those that build on one, get a null level.  Every round doubles the number of
    steps each call has looked up, so a chain of n calls takes about log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known")).dropna()
    paths = materialize(calls.select("conv_id", "call_id", F.col("parent_id").alias("up")).join(known, ["conv_id", "up"], "left").select(
        "conv_id", "call_id", F.when(F.col("known"), F.col("up")).alias("up"), F.when(F.col("known"), 1).otherwise(0).alias("level")), "paths")
    rounds = paths.count().bit_length() + 1  # beyond that, only cycles go on
    while rounds and not paths.where("up is not null").isEmpty():
        above = paths.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        paths = materialize(paths.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"),
            F.expr("try_add(level, coalesce(more, 0))").alias("level")), "paths")
        rounds -= 1
    return paths.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (a map of variants) under ``parameters`` (``parameter, type, required``), sorted."""
    types = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def problem(p: Column) -> Column:
        value = F.get(F.transform(F.filter(F.map_entries(arguments), lambda e: e["key"] == p["parameter"]), lambda e: e["value"]), F.lit(0))
        fits = F.call_function("regexp_like", F.schema_of_variant(value), F.concat(F.lit("^("), types[p["type"]], F.lit(")$")))
        return F.when(value.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))).when(
            ~fits, F.concat(p["parameter"], F.lit(" is not of type "), p["type"]))

    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["parameter"]))
    return F.array_sort(F.concat(F.array_compact(F.transform(parameters, problem)),
                                 F.transform(unknown, lambda name: F.concat(F.lit("unknown "), name))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call: ``conv_id, level, turn, call_id, name, valid, problems, json``.

    ``calls(conv_id, turn, call_id, parent_id, name, arguments)``, ``results(conv_id,
    call_id, content)`` and ``schemas(name, parameter, type, required)``; arguments are JSON
    text.  Sorting a conversation by ``level, turn, call_id`` puts every call after the
    ones it builds on; results stand with their call.  ``json`` has sorted keys at
    every depth and no blanks.  ``problems`` names whatever is wrong: arguments that are
    no JSON object or break the schema, an unknown tool, a missing result or call, a cycle.

    Repeated calls of one id count once (the first by turn), as do repeated results.
    A row without ``conv_id`` or ``call_id`` can't be linked or told to be repeated: each such
    call is kept, without level or result, and so is each such result, without a call.
    """
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    loose_calls = calls.where(~known).select("conv_id", "call_id", "turn", "parent_id", "name", "arguments", F.lit(True).alias("called"))
    loose_results = results.where(~known).select("conv_id", "call_id", F.coalesce("content", F.lit("")).alias("content"))
    calls, results = calls.where(known), results.where(known)
    # levels need no arguments, so these are kept out of their shuffles
    parents = calls.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "parent_id")).alias("c")).select("conv_id", "call_id", "c.parent_id")
    first = F.struct("turn", "parent_id", "name", "arguments")
    calls = calls.groupBy("conv_id", "call_id").agg(F.min(first).alias("c")).select("conv_id", "call_id", "c.*")
    results = results.groupBy("conv_id", "call_id").agg(
        F.min(F.coalesce("content", F.lit(""))).alias("content"))
    tools = schemas.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("parameter", "type", "required"))).alias("parameters"))
    linked = calls.withColumn("called", F.lit(True)).join(results, ["conv_id", "call_id"], "full").join(
        call_levels(parents), ["conv_id", "call_id"], "left")
    for loose in (loose_calls, loose_results):
        linked = linked.unionByName(loose, allowMissingColumns=True)
    linked = linked.join(F.broadcast(tools), "name", "left")  # one row per tool
    linked = linked.withColumn("parsed", F.try_parse_json("arguments")).withColumn(
        "given", F.expr("try_cast(parsed as map<string, variant>)"))
    because = lambda text, wrong: F.when(wrong, F.lit(text))
    problems = F.when(F.col("called").isNull(), F.array(F.lit("no call"))).otherwise(F.concat(
        F.array_compact(F.array(
            because("no result", F.col("content").isNull()),
            because("cycle", F.col("level").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()),
            because("unknown tool", F.col("parameters").isNull()),
            because("arguments are no JSON object", F.col("given").isNull()))),
        F.coalesce(argument_problems(F.col("given"), F.col("parameters")), F.array().cast("array<string>"))))
    return linked.withColumn("problems", problems).select(
        "conv_id", "level", "turn", "call_id", "name", (F.size("problems") == 0).alias("valid"), "problems",
        F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name",
                           F.col("content").alias("result"))).alias("json"))
