"""Link the tool calls of chat conversations with their results.

Messages carry calls and results as JSON.  An assistant message may hold
``{"tool_calls": [{"id", "name", "arguments", "uses"}]}``, where ``uses`` names
the calls whose results the arguments were made from.  A tool message holds
``{"tool_call_id", "content"}``.  Calls are joined with results by identifier,
ordered so that each stands after the calls it uses, checked against the
tool's schema and written as canonical JSON: keys in alphabetical order,
without blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockscope.llm.storage import cut_lineage, stored

#: Most calls of a conversation that are ordered in one expression.
CALLS_AT_ONCE = 2000

_CALLS = "array<struct<id:string,name:string,arguments:variant,uses:array<string>>>"


def calls_and_results(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The calls and the results in ``messages(conv_id, turn, role, text)``, one row per identifier.

    Where a conversation uses an identifier again, the first call and the first
    result count.  Messages that are not JSON objects, and calls without an
    identifier, are left out.
    """
    body = messages.select("conv_id", "turn", "role", F.try_parse_json("text").alias("body"))
    one = F.explode(F.try_variant_get("body", "$.tool_calls", _CALLS))
    key = ["conv_id", "id"]
    calls = (
        body.filter("role = 'assistant'").select("conv_id", "turn", one.alias("call"))
        .select("conv_id", "turn", "call.id", "call.name", F.to_json("call.arguments").alias("arguments"), "call.uses")
        .filter("id is not null").groupBy(*key).agg(F.min(F.struct("turn", "name", "arguments", "uses")).alias("c")).select(*key, "c.*")
    )
    results = (
        body.filter("role = 'tool'")
        .select("conv_id", F.try_variant_get("body", "$.tool_call_id", "string").alias("id"), "turn",
                F.to_json(F.try_variant_get("body", "$.content", "variant")).alias("content"))
        .filter("id is not null").groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("r"))
        .select(*key, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("result"))
    )
    return calls, results


def _levels(uses: Column) -> Column:
    """Level of each call of a conversation, -1 in circles, from the positions of the calls that each uses.

    Calls are gone through in order, which settles every call that uses
    earlier ones only.  Each call that uses a later one may need another pass.
    """
    level = lambda used: F.when(F.size(used) == 0, 0).when(F.array_contains(used, -1), -1).otherwise(F.array_max(used) + 1)
    one_pass = lambda before: F.aggregate(
        uses, F.expr("cast(array() as array<int>)"),
        lambda done, used: F.concat(done, F.array(level(F.transform(used, lambda at: F.coalesce(F.get(done, at), F.get(before, at)))))))
    later = F.size(F.filter(uses, lambda used, i: F.exists(used, lambda at: at >= i)))
    return F.aggregate(F.sequence(F.lit(0), later), F.transform(uses, lambda used: F.lit(-1)), lambda before, _: one_pass(before))


def topological_levels(calls: DataFrame, max_calls: int = CALLS_AT_ONCE) -> DataFrame:
    """``(conv_id, id, level)``: 0 for calls that use no other, else one more than the highest level used.

    Uses of unknown calls do not count.  Calls that use each other in a
    circle, or depend on such calls, get no row.  Each conversation is ordered
    in one expression, however long its chains are; only those with more than
    ``max_calls`` calls are ordered by joins.
    """
    large = stored(calls.groupBy("conv_id").count().filter(F.col("count") > max_calls).select("conv_id"))
    whole = calls.join(large, "conv_id", "left_anti").groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "id", "uses"))).alias("calls"))
    position = lambda used: (F.array_position("calls.id", used) - 1).cast("int")
    uses = F.transform("calls", lambda call: F.filter(F.transform(F.coalesce(call["uses"], F.array()), position), lambda at: at >= 0))
    found = whole.select("conv_id", "calls", uses.alias("uses")).select("conv_id", F.explode(F.arrays_zip(F.col("calls.id").alias("id"), _levels(F.col("uses")).alias("level"))).alias("c"))
    found = found.select("conv_id", "c.id", "c.level").filter("level >= 0")
    return found if large.isEmpty() else found.unionByName(_levels_by_joins(calls.join(large, "conv_id", "left_semi")))


def _levels_by_joins(calls: DataFrame) -> DataFrame:
    """The same for conversations of any size.  Each round settles the calls that wait for nothing."""
    known = calls.select("conv_id", "id")
    waits = cut_lineage(
        calls.select("conv_id", "id", F.explode(F.array_distinct("uses")).alias("used"))
        .join(known.withColumnRenamed("id", "used"), ["conv_id", "used"], "left_semi"))
    settled = cut_lineage(known.join(waits, ["conv_id", "id"], "left_anti").withColumn("level", F.lit(0)))
    levels, level = settled, 0
    while not waits.isEmpty() and not settled.isEmpty():
        level += 1
        left = cut_lineage(waits.join(settled.select("conv_id", F.col("id").alias("used")), ["conv_id", "used"], "left_anti"))
        settled = cut_lineage(
            waits.select("conv_id", "id").distinct().join(left, ["conv_id", "id"], "left_anti").withColumn("level", F.lit(level)))
        levels, waits = levels.unionByName(settled), left
    return levels


def argument_problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``(conv_id, id, problems)`` for calls whose arguments break their tool's schema.

    ``schemas(name, parameter, type, required)`` lists each tool's parameters;
    ``type`` is ``string``, ``integer``, ``number``, ``boolean``, ``array`` or
    ``object``.  A problem is an unknown tool, a missing required argument, an
    argument that the tool does not have, or one of another type.
    """
    tools = schemas.groupBy("name").agg(F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("parameters"))
    given = F.from_json("arguments", "map<string,variant>")
    checked = calls.join(tools, "name", "left").withColumn("given", F.coalesce(given, F.expr("cast(map() as map<string,variant>)")))
    found = F.expr("""
        case when parameters is null then array('unknown tool') else concat(
          transform(filter(map_entries(parameters), p -> p.value.required and not map_contains_key(given, p.key)), p -> concat('missing ', p.key)),
          transform(filter(map_keys(given), k -> not map_contains_key(parameters, k)), k -> concat('unexpected ', k)),
          transform(filter(map_entries(given), a -> map_contains_key(parameters, a.key) and not
            case parameters[a.key].type
              when 'string' then schema_of_variant(a.value) = 'STRING'
              when 'integer' then schema_of_variant(a.value) = 'BIGINT'
              when 'number' then schema_of_variant(a.value) rlike '^(BIGINT|DOUBLE|DECIMAL.*)$'
              when 'boolean' then schema_of_variant(a.value) = 'BOOLEAN'
              when 'array' then schema_of_variant(a.value) like 'ARRAY%'
              else schema_of_variant(a.value) like 'OBJECT%' end), a -> concat('wrong type of ', a.key))) end""")
    return checked.select("conv_id", "id", F.array_sort(found).alias("problems")).filter(F.size("problems") > 0)


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call: ``conv_id, call_id, turn, level, status, problems, record``.

    Sorting a conversation by ``level, turn, call_id`` puts every call after
    the calls it uses.  ``status`` is ``circular`` (then ``level`` is null),
    ``invalid`` (see ``problems``), ``unanswered`` or ``ok``.  ``record`` is the
    canonical JSON of the call with its result.  Results without a call are
    left out.
    """
    calls, results = calls_and_results(messages)
    calls = cut_lineage(calls)
    key = ["conv_id", "id"]
    linked = (
        calls.join(results, key, "left").join(topological_levels(calls), key, "left").join(argument_problems(calls, schemas), key, "left"))
    status = (
        F.when(F.col("level").isNull(), "circular").when(F.col("problems").isNotNull(), "invalid")
        .when(F.col("result_turn").isNull(), "unanswered").otherwise("ok"))
    quoted = F.to_json(F.struct("id", "name"))
    record = F.concat(
        F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(","), F.substring(quoted, F.lit(2), F.length(quoted) - 2),
        F.lit(',"result":'), F.coalesce("result", F.lit("null")), F.lit("}"))
    return linked.select("conv_id", F.col("id").alias("call_id"), "turn", "level", status.alias("status"), "problems", record.alias("record"))
