"""Format conversations with tool calls as canonical JSON messages.

A call and its result meet by an equi-join on conversation and call id, in
whatever order they were logged.  Calls that use results of other calls come
after them.  Arguments are checked against the tool's schema, and every
message becomes one line of JSON with sorted keys and no white space, so
equal messages are equal strings.  Everything is DataFrame work.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.interim import stored

#: How the types of a schema are called in a parsed value.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}
CALL = ["conv_id", "call_id"]
#: Places of a conversation whose messages are put in order together.
STRETCH = 1024
#: The stretch of messages without a place.
LAST = (1 << 63) - 1


def _canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _problem(value: Column, rule: dict, name: str) -> Column:
    """The first thing wrong with a parsed ``value`` called ``name``, or null.

    Properties of an object and items of an array follow rules of their own.
    """
    found = []
    if "type" in rule:
        fits = F.schema_of_variant(value).rlike(f"^{TYPES[rule['type']]}$")
        found.append(F.when(~F.coalesce(fits, F.lit(False)), f"{name} is no {rule['type']}"))
    if "enum" in rule:
        allowed = F.coalesce(F.to_json(value).isin([_canonical(v) for v in rule["enum"]]), F.lit(False))
        found.append(F.when(~allowed, f"{name} is not allowed"))
    if "properties" in rule or "required" in rule:
        found.append(_member_problem(value, rule, f"{name}."))
    if "items" in rule:
        items = F.try_variant_get(value, "$", "array<variant>")
        problems = F.transform(items, lambda item: _problem(item, rule["items"], f"{name}[]"))
        found.append(F.get(F.filter(problems, lambda problem: problem.isNotNull()), F.lit(0)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _member_problem(value: Column, rule: dict, prefix: str = "") -> Column:
    """The first thing wrong with the names and values of an object, or null."""
    names, properties = F.json_object_keys(F.to_json(value)), rule.get("properties", {})
    found = [F.when(~F.array_contains(names, name), f"missing {prefix}{name}") for name in sorted(rule.get("required", []))]
    for name, own in sorted(properties.items()):
        member = F.try_variant_get(value, f"$['{name}']", "variant")
        found.append(F.when(F.array_contains(names, name), _problem(member, own, prefix + name)))
    known = F.array(*map(F.lit, properties)).cast("array<string>")
    unknown = f"unknown name in {prefix[:-1]}" if prefix else "unknown name"
    return F.coalesce(*found, F.when(F.size(F.array_except(names, known)) > 0, unknown))


def argument_errors(schemas: dict[str, dict]) -> Column:
    """What is wrong with the parsed ``value`` for the schema of ``tool``, or null.

    A schema maps ``properties`` (names to their rules) and ``required``
    names; other names are not allowed.  A rule may give a ``type``, allowed
    values (``enum``, compared as canonical JSON), ``properties`` and
    ``required`` names of an object, and a rule for the ``items`` of an array.
    """
    error = F.when(F.col("value").isNull() | ~F.schema_of_variant("value").startswith("OBJECT<"), "no object")
    for tool in sorted(schemas):
        error = error.when(F.col("tool") == tool, _member_problem(F.col("value"), schemas[tool]))
    return error.otherwise("unknown tool")


def place_calls(calls: DataFrame) -> DataFrame:
    """Where each call stands once every call follows those it needs.

    ``calls`` has ``conv_id``, ``call_id``, ``turn`` and ``needs`` (ids in the
    same conversation).  Returns ``depth`` (0 for a call that needs none, else
    one more than the deepest it needs) and ``place`` (its turn, or the latest
    place of a call it needs).  Ids that name no call are not waited for.
    Calls that wait for each other in a circle, or for such a call, are left
    out.  Takes one round of joins per step of the longest chain.
    """
    calls = stored(calls.select(*CALL, "turn", "needs").dropDuplicates(CALL), "calls")
    needs = calls.select(*CALL, F.explode(F.array_distinct("needs")).alias("need"))
    needs = stored(needs.join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]), "call-needs")
    placed = calls.join(needs, CALL, "left_anti").select(*CALL, F.lit(0).alias("depth"), F.col("turn").alias("place"))
    waiting, depth = needs, 0
    while not waiting.isEmpty():
        depth += 1
        done = placed.select("conv_id", F.col("call_id").alias("need"), F.col("place").alias("after"))
        left = stored(waiting.join(done, ["conv_id", "need"], "left_anti"), "call-needs")
        ready = waiting.select(*CALL).distinct().join(left, CALL, "left_anti")
        after = needs.join(ready, CALL).join(done, ["conv_id", "need"]).groupBy(*CALL).agg(F.max("after").alias("after"))
        new = after.join(calls, CALL).select(*CALL, F.lit(depth).alias("depth"), F.greatest("turn", "after").alias("place"))
        new = stored(new, "call-places")
        if new.isEmpty():  # only circles are left
            break
        placed, waiting = placed.union(new), left
    return placed


def format_chats(turns: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every message of every conversation as canonical JSON, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and, for calls
    and results, ``call_id``; a call has ``tool``, ``arguments`` (JSON text)
    and ``needs`` (ids of calls whose results it uses).  Further columns are
    not read.  Returns ``conv_id``, ``position`` (from 0), ``role``,
    ``call_id``, ``status`` and ``message``.

    A message stands at its turn; a call that needs others stands after their
    results, and a result directly follows its call.  ``status`` is null for
    plain messages, for calls ``ok``, ``unanswered`` or what is wrong with
    the arguments (``arguments`` in the message are then the text as it was),
    and for results ``ok`` or ``no call``.  Calls in a circle come last and
    say ``circular``.  Of several calls or results with one id the first by
    turn, then text, counts; the others say ``repeated``.  A null text is an
    empty one, a null role ``user``.
    """
    is_call, is_result = F.col("call_id").isNotNull() & F.col("tool").isNotNull(), F.col("call_id").isNotNull() & F.col("tool").isNull()
    part = F.when(is_call, "call").when(is_result, "result").otherwise("plain")
    first = Window.partitionBy("conv_id", "call_id", "part").orderBy("turn", "text", "arguments")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "call_id", "tool", "arguments", "needs")
    rows = rows.withColumn("part", part)
    linked = rows.where("part != 'plain'").withColumn("repeated", F.row_number().over(first) > 1)
    calls = linked.where("part = 'call'").withColumn("value", F.try_parse_json("arguments")).withColumn("error", argument_errors(schemas))
    results = linked.where("part = 'result'")

    places = stored(place_calls(calls.where("not repeated").select(*CALL, "turn", "needs")), "call-places")
    answers = results.where("not repeated").select(*CALL, F.lit(True).alias("answered"))
    calls = calls.join(places, CALL, "left").join(answers, CALL, "left")
    status = F.when(F.col("repeated"), "repeated").when(F.col("depth").isNull(), "circular").when(F.col("error").isNotNull(), F.col("error"))
    calls = calls.withColumn("status", status.when(F.col("answered").isNull(), "unanswered").otherwise("ok"))

    called = calls.where("not repeated").select(*CALL, F.col("place").alias("call_place"), F.col("depth").alias("call_depth"), F.lit(True).alias("called"))
    results = results.join(called, CALL, "left").withColumn(
        "status", F.when(F.col("repeated"), "repeated").when(F.col("called").isNull(), "no call").otherwise("ok")
    )
    plain = rows.where("part = 'plain'").withColumns({"status": F.lit(None).cast("string"), "place": F.col("turn"), "depth": F.lit(0)})
    # Without a place: part of a circle, or repeated; the former come last.
    last = F.when(F.col("status") == "circular", None).otherwise(F.col("turn"))
    calls = calls.withColumn("place", F.coalesce("place", last))
    results = results.withColumn("place", F.when(F.col("called"), F.col("call_place")).otherwise(F.col("turn"))).withColumn("depth", F.col("call_depth"))
    shared = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "part", "status", "place", "depth"]
    every = plain.select(*shared).union(calls.select(*shared)).union(results.select(*shared))
    # A long conversation is ordered in stretches; messages of earlier stretches are only counted.
    every = stored(every.withColumn("stretch", F.coalesce(F.floor(F.col("place") / STRETCH), F.lit(LAST))), "messages")
    counts = every.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("conv_id").alias("conv"), F.col("stretch").alias("part_of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    every = every.join(starts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("stretch") == F.col("part_of")))
    order = Window.partitionBy("conv_id", "stretch").orderBy(
        F.col("place").asc_nulls_last(), F.coalesce("depth", F.lit(0)), F.col("call_id").asc_nulls_first(), "part", "turn", "role", "text", "arguments"
    )

    # Fields stand in the order of their names; parsed values print with sorted keys.
    quoted = lambda c: F.regexp_replace(F.to_json(F.struct(F.coalesce(c, F.lit("")).alias("x"))), r'(?s)^\{"x":(.*)\}$', "$1")
    value = F.coalesce(F.to_json(F.try_parse_json("arguments")), quoted(F.col("arguments")))
    message = F.concat(
        F.lit("{"),
        F.when(F.col("part") == "call", F.concat(F.lit('"arguments":'), value, F.lit(","))).otherwise(""),
        F.when(F.col("part") != "plain", F.concat(F.lit('"call_id":'), quoted(F.col("call_id")), F.lit(","))).otherwise(""),
        F.lit('"content":'),
        quoted(F.col("text")),
        F.lit(',"role":'),
        quoted(F.col("role")),
        F.when(F.col("part") == "call", F.concat(F.lit(',"tool":'), quoted(F.col("tool")))).otherwise(""),
        F.lit("}"),
    )
    return every.select("conv_id", (F.col("start") + F.row_number().over(order) - 1).cast("int").alias("position"), "role", "call_id", "status", message.alias("message"))
