"""Tool calls of conversations, linked to their results and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecohort.session import shared_root

Schemas = dict[str, dict[str, tuple[str, bool]]]
"""Fields of each tool's arguments: their JSON type and whether they are required."""

TYPES = {"string": "STRING", "integer": r"(BIGINT|DECIMAL\(\d+,0\))", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


NUMBER = r"^(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
TOKENS = r'(?s)"(?:[^"\\]++|\\.)*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|[^"0-9-]++|.'
PLAIN_DIGITS = 38
"""Numbers with more digits than this, zeros included, are written with an exponent."""


def plain_number(number: Column) -> Column:
    """One text for all ways to write a number in JSON: ``2``, ``2.0``, ``20e-1`` and ``0.2E1`` all give ``2``."""
    sign, whole, fraction, exponent = (F.regexp_extract(number, NUMBER, i) for i in range(1, 5))
    all_digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    digits = F.regexp_replace(all_digits, "0+$", "")
    length = F.length(digits)
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")) - F.length(fraction) + F.length(all_digits) - length
    padded = F.lpad(digits, F.greatest(length, 1 - power), "0")
    return (
        F.when(digits == "", "0")
        .when(power.isNull(), number)
        .when((power >= 0) & (length + power <= PLAIN_DIGITS), F.concat(sign, F.rpad(digits, length + power, "0")))
        .when((power < 0) & (F.greatest(length, 1 - power) <= PLAIN_DIGITS), F.concat(sign, F.left(padded, F.length(padded) + power), F.lit("."), F.right(padded, -power)))
        .otherwise(F.concat(sign, digits, F.lit("e"), power.cast("string")))
    )


def parsed_arguments(arguments: Column) -> Column:
    """A JSON text as a variant in which equal numbers are equal, however they were written; null if it is no JSON."""
    tokens = F.regexp_extract_all(arguments, F.lit(TOKENS), F.lit(0))
    plain = F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), plain_number(t)).otherwise(t))
    return F.when(F.try_parse_json(arguments).isNotNull(), F.try_parse_json(F.array_join(plain, "")))


def argument_errors(tool: Column, arguments: Column, parsed: Column, schemas: Schemas) -> Column:
    """What is wrong with a call's JSON arguments, in a fixed order; empty if nothing is.

    ``parsed`` are the arguments as :func:`parsed_arguments` gives them. ``1.0`` is an integer; integers have up to 38 digits.
    """
    is_object = F.coalesce(F.schema_of_variant(parsed).rlike("^OBJECT"), F.lit(False))
    checks = F.array(F.lit("unknown tool"))
    for name, fields in schemas.items():
        found = [F.when(~F.forall(F.json_object_keys(arguments), lambda k: k.isin(*fields)), "unknown field")]
        for field, (kind, required) in sorted(fields.items()):
            value = F.try_variant_get(parsed, f"$['{field}']", "variant")
            given = F.schema_of_variant(value)
            missing = value.isNull() | (given == "VOID")
            found.append(F.when(missing, F.lit(f"missing {field}") if required else F.lit(None)).when(~given.rlike(f"^{TYPES[kind]}$"), f"{field} is no {kind}"))
        checks = F.when(tool == name, F.array_compact(F.array(*found))).otherwise(checks)
    return F.when(~is_object, F.array(F.lit("no JSON object"))).otherwise(checks)


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: 0 for calls that need no other, else one more than the latest they need.

    ``calls`` has ``needs``, the ids of calls in the same conversation whose results a call uses. Ids that don't
    exist are ignored. Calls that wait for each other, and those that need them, get no row.

    A call that waits for one that itself waits for a single other call is made to wait for that one instead, with the
    distance kept. So a chain takes as many passes as its length can be halved, and the number of waits never grows.
    """
    key = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    waits = calls.select(*key, F.explode(F.array_distinct("needs")).alias("need")).join(known, ["conv_id", "need"])
    waits = waits.select(*key, "need", F.lit(1).cast("long").alias("ahead")).checkpoint()
    steps = calls.select(*key, F.lit(0).cast("long").alias("step")).checkpoint()
    # no call is further ahead of another than this, unless they wait for each other
    farthest, before = steps.count(), None
    while (now := tuple(waits.agg(F.count("*"), F.sum("ahead")).first())) != before and now[0]:
        before = now
        following = waits.groupBy(*key).agg(F.count("*").alias("waits"), F.any_value(F.struct("need", "ahead")).alias("next"))
        needed = steps.join(following, key, "left").withColumnRenamed("call_id", "need")
        onwards = F.struct(F.col("next.need").alias("need"), F.least(F.col("ahead") + F.col("next.ahead"), F.lit(farthest)).alias("ahead"))
        moved = waits.join(needed, ["conv_id", "need"]).select(
            *key,
            (F.col("ahead") + F.col("step")).alias("step"),
            F.when(F.col("waits") == 1, onwards).when(F.col("waits") > 1, F.struct("need", "ahead")).alias("wait"),
        ).checkpoint()
        steps = steps.unionByName(moved.select(*key, "step")).groupBy(*key).agg(F.max("step").alias("step")).checkpoint()
        waits = moved.where("wait IS NOT NULL").groupBy(*key, "wait.need").agg(F.max("wait.ahead").alias("ahead")).checkpoint()
    return steps.join(waits, key, "left_anti")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """Link calls to their results, put them in an order that can be replayed, and serialise them.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments, needs`` and
    ``results`` has ``conv_id, turn, call_id, content``. Returns one row for each
    call, and one for each result without a call:

    * ``conv_id``, ``call_id``, ``turn`` of the call (of the result if it has no call), ``result_turn``;
    * ``step``: sorted by conv_id, step, turn and call_id, every call comes after those it needs;
    * ``errors``: what is wrong with the arguments, ``no result``, ``no call``, ``result before call`` or ``needs itself``;
    * ``message``: the call with its result as JSON without spaces, with keys in order and one way to write each number; null without a call
      or a readable argument object.

    If rows repeat a call's or a result's id in a conversation, the earliest turn counts, and among its ties the
    smallest content. Rows without conv_id or call_id are left out. A null ``needs`` is empty. Other columns are ignored,
    and empty tables give an empty result.
    """
    shared_root(calls.sparkSession)
    key = ["conv_id", "call_id"]
    named = " IS NOT NULL AND ".join(key) + " IS NOT NULL"
    call = F.struct("turn", "tool", "arguments", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"))
    called = calls.filter(named).groupBy(*key).agg(F.min(call).alias("call")).select(*key, "call.*").checkpoint()
    answered = results.filter(named).groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"))
    joined = called.withColumn("called", F.lit(True)).withColumn("parsed", parsed_arguments(F.col("arguments"))).join(answered, key, "full").join(call_steps(called), key, "left")

    is_call = F.col("called").isNotNull()
    own = F.when(is_call, argument_errors(F.col("tool"), F.col("arguments"), F.col("parsed"), schemas)).otherwise(F.array(F.lit("no call")))
    links = F.array(
        F.when(F.col("result").isNull(), "no result"),
        F.when(F.col("result.turn") < F.col("turn"), "result before call"),
        F.when(is_call & F.col("step").isNull(), "needs itself"),
    )
    message = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result.content").alias("result")),
        {"ignoreNullFields": "false"},
    )
    return joined.select(
        *key,
        F.coalesce("turn", "result.turn").alias("turn"),
        F.col("result.turn").alias("result_turn"),
        "step",
        F.concat(own, F.array_compact(links)).alias("errors"),
        F.when(is_call & F.coalesce(F.schema_of_variant("parsed").rlike("^OBJECT"), F.lit(False)), message).alias("message"),
    )
