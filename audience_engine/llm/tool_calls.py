"""Linking of tool calls with their results, for chat formatting.

Calls and results of a conversation are joined by identifier, calls are put after the
calls they build on, arguments are checked against the tools' schemas, and each call
becomes one line of canonical JSON: sorted keys, no spare white space. Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.common import stored

KEY = ["conv_id", "call_id"]

#: Names that JSON schemas use, for the types that Spark finds in parsed JSON.
JSON_TYPES = {
    "STRING": ["string"],
    "BIGINT": ["integer", "number"],
    "DECIMAL": ["number"],
    "DOUBLE": ["number"],
    "BOOLEAN": ["boolean"],
    "VOID": ["null"],
    "ARRAY": ["array"],
    "OBJECT": ["object"],
}


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: how many calls each call builds on in turn.

    ``calls`` has conv_id, call_id and parent_id, one row for each identifier. A parent
    that is missing counts as none. Calls that build on themselves, directly or through
    others, and all that build on them, have no depth. Every round doubles the distance
    that each call looks up, so long chains take few rounds.
    """
    links = calls.select(*KEY, F.col("parent_id").alias("up"))
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known"))
    state = stored(
        links.join(known, ["conv_id", "up"], "left").select(
            *KEY, F.when(F.col("known"), F.col("up")).alias("up"),
            F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"),
        ),
        "call-depths",
    )
    longest = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= longest and not state.where(F.col("up").isNotNull()).isEmpty():
        above = state.select(
            "conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more")
        )
        state = stored(
            state.join(above, ["conv_id", "up"], "left").select(
                *KEY, F.col("next").alias("up"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            ),
            "call-depths",
        )
        reach *= 2
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _json_types(value: Column) -> Column:
    found = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    kinds = F.create_map(*[x for k, v in JSON_TYPES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    return F.coalesce(kinds[found], F.array().cast("array<string>"))


def _problems(arguments: Column, rules: Column) -> Column:
    """What is wrong with parsed ``arguments`` under the parameter rules of their tool."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    names = F.map_keys(given)
    of_rules = F.transform(
        rules,
        lambda r: F.when(~F.array_contains(names, r["parameter"]),
                         F.when(r["required"], F.concat(F.lit("missing "), r["parameter"])))
        .when(~F.array_contains(_json_types(given[r["parameter"]]), r["type"]),
              F.concat(r["parameter"], F.lit(" is not "), r["type"])),
    )
    unknown = F.transform(
        F.array_except(names, F.transform(rules, lambda r: r["parameter"])),
        lambda n: F.concat(F.lit("unknown "), n),
    )
    return (
        F.when(rules.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(F.array_compact(F.concat(of_rules, unknown))))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, and for each result without a call, in topological order.

    ``calls`` has conv_id, call_id, parent_id, turn, tool and arguments (JSON text),
    ``results`` conv_id, call_id, turn and content, ``schemas`` tool, parameter, type (a
    JSON schema type) and required. Other columns are ignored.

    The result has ``depth`` (a call comes after all of smaller depth in its conversation;
    null in a cycle), ``status`` (linked, no result, no call), ``problems`` with the
    arguments, and ``message``, the canonical JSON. Of repeated identifiers the earliest
    turn counts, ties by content. Rows without conv_id or call_id cannot be linked and are
    left out. Arguments that are not valid JSON are null in the message.
    """
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first_call = F.min(F.struct("turn", "tool", "arguments", "parent_id")).alias("c")
    first_result = F.min(F.struct("turn", "content")).alias("r")
    asked = stored(
        calls.where(identified).groupBy(*KEY).agg(first_call).select(*KEY, "c.*"), "tool-calls"
    )
    answered = results.where(identified).groupBy(*KEY).agg(first_result).select(
        *KEY, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("content"),
        F.lit(True).alias("answered"),
    )
    rule = F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))
    rules = schemas.where("tool is not null and parameter is not null").groupBy("tool").agg(
        F.array_sort(F.collect_set(rule)).alias("rules")
    )
    rows = (
        asked.withColumn("asked", F.lit(True))
        .join(call_depths(asked), KEY, "left")
        .join(answered.hint("shuffle_hash"), KEY, "full")
        .join(rules, "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    status = (
        F.when(F.col("asked").isNull(), "no call").when(F.col("answered").isNull(), "no result").otherwise("linked")
    )
    message = F.to_json(F.struct(
        F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("parent_id").alias("parent"),
        F.col("content").alias("result"), F.col("tool").alias("tool"),
    ))
    order = ["conv_id", "depth", "turn", "call_id"]
    return (
        rows.select(
            *KEY, "parent_id", F.coalesce("turn", "result_turn").alias("turn"), "depth", "tool",
            status.alias("status"),
            F.when(F.col("asked"), _problems(F.col("parsed"), F.col("rules")))
            .otherwise(F.array().cast("array<string>")).alias("problems"),
            message.alias("message"),
        )
        .repartitionByRange(*order).sortWithinPartitions(*order)
    )
