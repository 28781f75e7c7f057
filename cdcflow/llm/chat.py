"""Format chats with tool calls for training: linked, ordered, validated, canonical.

A tool's result names the call that it answers, and a call's arguments may name
other calls, written ``"$id"``, whose results they use.  Calls and results are
joined by identifier within their conversation.  In the output every result
follows its call, and every call follows the calls that it uses.  Arguments are
checked against the tools' parameters.  Each message becomes one line of JSON
with sorted keys and no spaces, and so do the arguments within it, which chat
formats hold as text; equal messages are equal lines.

Everything is built from Spark's own functions, and no conversation is ever
gathered in one place: the output has one row per message and columns to sort by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.store import stored

#: Types of parameters, and the types of JSON values that fit them.
FITTING = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}
_CALL = ["conv_id", "id"]


def _checked(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """The calls with ``problems``: an empty array where the arguments fit the tool's parameters."""
    tools = tools.where("name is not null").groupBy(F.col("name").alias("tool")).agg(F.max(F.coalesce("parameters", F.array())).alias("parameters"))
    given = F.from_json(F.concat(F.lit("["), "arguments", F.lit("]")), "array<map<string,variant>>")
    calls = calls.join(tools, F.col("name") == F.col("tool"), "left").withColumn("given", F.when(F.size(given) == 1, given[0]))

    def judge(parameter: Column) -> Column:
        value = F.element_at("given", parameter["name"])
        kind = F.schema_of_variant(value)
        fits = F.lit(False)
        for name, pattern in FITTING.items():
            fits |= (parameter["type"] == name) & kind.rlike(f"^({pattern})$")
        absent = value.isNull() | (kind == "VOID")
        return F.when(absent & parameter["required"], F.concat(F.lit("missing "), parameter["name"])).when(~absent & ~fits, F.concat(F.lit("type of "), parameter["name"]))

    unknown = F.array_except(F.map_keys("given"), F.col("parameters.name"))
    unknown = F.transform(unknown, lambda name: F.concat(F.lit("unknown "), name))
    found = F.concat(F.array_compact(F.transform("parameters", judge)), unknown)
    problems = F.when(F.col("tool").isNull(), F.array(F.lit("no such tool"))).when(F.col("given").isNull(), F.array(F.lit("not a JSON object"))).otherwise(found)
    return calls.withColumn("problems", problems).drop("tool", "parameters", "given")


def _levels(calls: DataFrame) -> DataFrame:
    """The ``level`` of each call: 0 if it uses no other call, else one more than those that it uses.

    Each round settles the calls whose used calls are settled, so there are as
    many rounds as the longest chain has calls.  Calls that use each other in
    a circle get a null level.
    """
    uses = F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"'), F.lit(1))
    ids = calls.select(*_CALL).distinct()
    edges = calls.select(*_CALL, F.explode(uses).alias("used")).distinct()
    edges = stored(edges.join(ids.toDF("conv_id", "used"), ["conv_id", "used"]), "call-uses")
    settled = ids.join(edges, _CALL, "left_anti").withColumn("level", F.lit(0))
    left = edges
    while not left.isEmpty():
        done = settled.toDF("conv_id", "used", "used_level")
        rows = left.join(done, ["conv_id", "used"], "left").groupBy(*_CALL)
        ready = rows.agg((F.max("used_level") + 1).alias("level"), F.bool_and(F.col("used_level").isNotNull()).alias("all")).where("all").drop("all")
        ready = stored(ready, "settled-calls")
        if ready.isEmpty():
            break
        settled = stored(settled.union(ready), "call-levels")
        left = stored(left.join(ready, _CALL, "left_anti"), "open-calls")
    return ids.join(settled, _CALL, "left")


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, with its JSON text and what is wrong with it.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``calls`` (an
    array of id, name and arguments as JSON text) and ``call_id`` (of the call
    that a tool's message answers).  ``tools`` has ``name`` and ``parameters``
    (an array of name, type and required).

    Sort by ``conv_id``, ``at``, ``step`` and ``nth`` for the order of a chat:
    ``at`` is the message's turn, or for a result the turn of its call, ``step``
    is 0, or one more than the call's level.  ``problems`` lists arguments that
    don't fit, calls without a result, results without a call, identifiers
    used twice and calls in a circle.  Equal rows count once.  Rows without a
    conversation are kept, but link with nothing.
    """
    columns = ["conv_id", "turn", "role", "text", "calls", "call_id"]
    messages = messages.select(*columns).distinct()
    messages = messages.withColumn("mark", F.xxhash64("role", "text", "call_id", F.to_json("calls")))
    calls = messages.select("conv_id", "turn", "mark", F.posexplode("calls").alias("nth", "call")).select("conv_id", "turn", "mark", "nth", "call.*")
    calls = stored(_checked(calls, tools), "calls")
    linked = calls.where("conv_id is not null and id is not null")
    first = linked.groupBy(*_CALL).agg(F.min(F.struct("turn", "nth")).alias("first"), F.count("*").alias("times"))
    answers = messages.where("role = 'tool' and call_id is not null and conv_id is not null").groupBy("conv_id", F.col("call_id").alias("id")).agg(F.count("*").alias("answers"))
    known = stored(first.join(_levels(linked), _CALL).join(answers, _CALL, "left"), "linked-calls")

    notes = F.array(
        F.when(F.col("answers").isNull(), "no result"),
        F.when(F.col("times") > 1, "identifier used twice"),
        F.when(F.col("times").isNotNull() & F.col("level").isNull(), "calls in a circle"),
    )
    calls = calls.join(known, _CALL, "left").withColumn("problems", F.concat("problems", F.array_compact(notes)))
    made = F.coalesce(F.to_json(F.try_parse_json("arguments")), "arguments")
    call = F.struct(F.coalesce("level", F.lit(1 << 30)).alias("level"), "nth", F.struct(made.alias("arguments"), "id", "name").alias("call"), "problems")
    calls = calls.groupBy(F.col("conv_id").alias("in_conv"), F.col("turn").alias("in_turn"), F.col("mark").alias("in_mark")).agg(F.sort_array(F.collect_list(call)).alias("made"))

    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & F.col("turn").eqNullSafe(F.col("in_turn")) & (F.col("mark") == F.col("in_mark"))
    rows = messages.join(calls, same, "left")
    results = known.select(F.col("conv_id").alias("of_conv"), F.col("id").alias("of_id"), "first", "level")
    answered = (F.col("role") == "tool") & (F.col("conv_id") == F.col("of_conv")) & (F.col("call_id") == F.col("of_id"))
    rows = rows.join(results, answered, "left")
    line = F.to_json(F.struct(F.col("text").alias("content"), "role", F.col("call_id").alias("tool_call_id"), F.col("made.call").alias("tool_calls")))
    lost = F.when((F.col("role") == "tool") & F.col("of_id").isNull(), F.array(F.lit("no call"))).otherwise(F.array().cast("array<string>"))
    step = F.when(F.col("of_id").isNull(), 0).otherwise(F.coalesce("level", F.lit(1 << 30)) + 1)
    return rows.select(
        "conv_id",
        "turn",
        F.coalesce("first.turn", "turn").alias("at"),
        step.alias("step"),
        F.coalesce("first.nth", F.lit(0)).alias("nth"),
        line.alias("message"),
        F.concat(lost, F.coalesce(F.flatten("made.problems"), F.array())).alias("problems"),
    )
