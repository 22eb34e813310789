"""Link the tool calls of conversations to their results and write them in canonical form.

Calls and results meet by identifier, arguments are checked against the tools' schemas, and calls
that use other calls' results come after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demlake.session import cut_lineage

CALLS = "array<struct<id: string, name: string, arguments: string>>"
REFERENCE = r'"\$([^"]+)"'  #: an argument "$id" stands for the result of call id
#: For each type of a schema the types of Spark's variant that fit, as a pattern.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, and per result that belongs to none, of all conversations.

    ``messages(conv_id, turn, text, tool_calls, tool_call_id)``: ``tool_calls`` is a JSON array of
    ``id``, ``name`` and ``arguments``; a message with a ``tool_call_id`` is that call's result.
    ``schemas(name, parameter, type, required)`` describes the tools, one row per parameter; a tool
    without parameters has a row with a null one. Other columns are ignored.

    Returns ``conv_id, call_id, turn, step, status, errors, record``. ``step`` is 0 for calls that
    refer to no other, else one more than the latest call referred to; (step, turn, call_id) is a
    topological order of a conversation. ``status`` is ``linked``, ``no_result``, ``no_call``,
    or ``cycle`` for calls that wait for each other and have no step. ``errors`` lists what is
    wrong with the arguments, by name. ``record`` is JSON with sorted keys and no spare blanks.

    If an id repeats in a conversation, its first call and first result are linked; each later call
    or result is a row of its own with status ``repeated``. Those with a null conversation or call
    id are rows with status ``unlinked``. Neither kind has a step. JSON that can't be read gives no calls.
    """
    calls = messages.select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", CALLS)).alias("place", "call")).select(
        "conv_id", F.col("call.id").alias("call_id"), "turn", "place", "call.name", "call.arguments")
    calls = cut_lineage(_numbered_uses(calls, 1, "place", "name", "arguments").drop("place"))
    results = _numbered_uses(messages.where("tool_call_id is not null").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", "text"), -1, "text").select(
        "conv_id", "call_id", "use", F.struct("turn", "text").alias("result"))
    steps = _steps(calls.where("use = 0")).withColumn("use", F.lit(0).cast("long"))
    checked = calls.join(_parameters(schemas), "name", "left").withColumn("errors", _errors()).drop("parameters")
    linked = checked.join(steps, ["conv_id", "call_id", "use"], "left").join(
        results.hint("shuffle_hash"), ["conv_id", "call_id", "use"], "full_outer")
    status = (F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "unlinked").when(F.col("use") != 0, "repeated")
              .when(F.col("errors").isNull(), "no_call").when(F.col("step").isNull(), "cycle")
              .when(F.col("result").isNull(), "no_result").otherwise("linked"))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.lit("null")))
    record = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), "name",
                                F.col("result.text").alias("result")), {"ignoreNullFields": "false"})
    return linked.select("conv_id", "call_id", F.coalesce("turn", "result.turn").alias("turn"), "step",
                         status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
                         record.alias("record"))


def _numbered_uses(rows: DataFrame, sign: int, *order: str) -> DataFrame:
    """``rows`` with ``use``: 0 where a call id is first used in its conversation, else another number of sign ``sign``.

    Rows without a conversation or id are numbered apart from each other, so they are no large
    group. With different signs, later calls and later results never meet in a join.
    """
    alone = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.monotonically_increasing_id() + 1)
    uses = Window.partitionBy("conv_id", "call_id", "alone").orderBy(F.col("turn").asc_nulls_last(), *order)
    use = F.coalesce("alone", F.row_number().over(uses) - 1) * sign
    return rows.withColumn("alone", alone).withColumn("use", use.cast("long")).drop("alone")


def _parameters(schemas: DataFrame) -> DataFrame:
    """The parameters of each tool as one array."""
    parameter = F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))
    return schemas.groupBy("name").agg(F.collect_set(parameter).alias("parameters"))


def _errors() -> Column:
    """What ``arguments`` lacks or has wrong against ``parameters``, sorted."""
    given = F.from_json("arguments", "map<string, variant>")
    names = F.transform("parameters", lambda p: p["parameter"])
    types = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    missing = F.transform(F.filter("parameters", lambda p: p["required"] & ~F.array_contains(F.map_keys(given), p["parameter"])),
                          lambda p: F.concat(F.lit("missing: "), p["parameter"]))
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda n: F.concat(F.lit("unknown: "), n))
    wrong = F.transform(F.filter("parameters", lambda p: F.array_contains(F.map_keys(given), p["parameter"]) & ~F.coalesce(
        F.regexp_like(F.schema_of_variant(F.element_at(given, p["parameter"])),
                      F.concat(F.lit("^("), types[p["type"]], F.lit(")$"))), F.lit(False))),
        lambda p: F.concat(F.lit("type: "), p["parameter"]))
    return (F.when(F.col("parameters").isNull(), F.array(F.lit("no such tool")))
            .when(F.try_parse_json("arguments").isNull() | given.isNull(), F.array(F.lit("arguments are no object")))
            .otherwise(F.array_sort(F.concat(missing, unknown, wrong))))


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step`` of every call that no cycle holds up.

    Each round places the calls whose last open reference was placed in the round before, so
    there are as many rounds as the longest chain has calls. References to unknown calls are ignored.
    """
    needs = (calls.select("conv_id", F.col("call_id").alias("user"), F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("call_id"))
        .join(calls.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_semi"))
    needs = cut_lineage(needs)
    users = needs.select("conv_id", F.col("user").alias("call_id")).distinct()
    newest = calls.select("conv_id", "call_id").where("conv_id is not null and call_id is not null").join(
        users, ["conv_id", "call_id"], "left_anti")
    placed, step = newest.withColumn("step", F.lit(0)), 0
    waiting = needs
    while not waiting.isEmpty():
        step += 1
        still = cut_lineage(waiting.join(newest, ["conv_id", "call_id"], "left_anti"))
        newest = cut_lineage(waiting.select("conv_id", F.col("user").alias("call_id")).distinct().join(
            still.select("conv_id", F.col("user").alias("call_id")), ["conv_id", "call_id"], "left_anti"))
        if newest.isEmpty():
            break
        placed, waiting = placed.union(newest.withColumn("step", F.lit(step))), still
    return placed
