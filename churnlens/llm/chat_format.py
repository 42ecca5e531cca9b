"""Render conversations as training text that parses back to the same turns.

A turn is written as ``<s>[INST]role[/INST]text</s>``. Each turn is rendered as
it stands and read back by the parser; if what comes back differs, because a
text holds control strings of the template, they are escaped with a backslash
inside, which the parser takes out again. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A control string with any number of backslashes after its first character.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"
_TURN = r"(?s)^<s>\[INST\](.*?)\[/INST\](.*)$"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """A text as it was before the template escaped it."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), with text after the last turn's end as a turn without a role."""
    parts = F.split(formatted, "</s>")
    whole = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.transform(whole, lambda t: F.struct(unescape(F.regexp_extract(t, _TURN, 1)).alias("role"), unescape(F.regexp_extract(t, _TURN, 2)).alias("text")))


def format_conversations(rows: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """``(key, formatted, turns, loss_spans)``: one row per conversation.

    ``turns`` is what the parser reads back, an array of (role, text) equal to
    the source; a difference would stop the job. ``loss_spans`` are (start,
    length) in characters of ``formatted`` and cover the text of each turn of
    ``learned_role``, escapes included. Rows are ordered by turn, nulls first,
    then by role and text; repeated rows are repeated turns. Null roles and
    texts count as empty. Rows with a null key form one conversation, other
    columns are ignored, an empty table gives an empty result.
    """
    source = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def rendered(r: Column, t: Column) -> Column:
        return F.concat(F.lit("<s>[INST]"), r, F.lit("[/INST]"), t, F.lit("</s>"))

    same = parse_turns(rendered(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    written = source.withColumn("same", same).select(
        "key", "turn", "role", "text", F.when(F.col("same"), F.col("role")).otherwise(_escape(F.col("role"))).alias("head"), F.when(F.col("same"), F.col("text")).otherwise(_escape(F.col("text"))).alias("body")
    )
    written = written.withColumn("part", rendered(F.col("head"), F.col("body")))
    earlier = Window.partitionBy("key").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("start", F.coalesce(F.sum(F.char_length("part")).over(earlier), F.lit(0)))
    text_at = F.col("start") + F.char_length("head") + len("<s>[INST][/INST]")
    one = F.struct("start", "part", "role", "text", text_at.alias("text_at"), F.char_length("body").cast("long").alias("text_length"))
    talks = placed.groupBy("key").agg(F.sort_array(F.collect_list(one)).alias("own"))
    talks = talks.select("key", "own", F.array_join("own.part", "").alias("formatted")).withColumn("turns", parse_turns(F.col("formatted")))
    unchanged = F.col("turns") == F.expr("transform(own, t -> struct(t.role, t.text))")
    spans = F.transform(F.filter("own", lambda t: t["role"] == learned_role), lambda t: F.struct(t["text_at"].alias("start"), t["text_length"].alias("length")))
    failed = F.raise_error(F.concat(F.lit("conversation does not parse back to its turns: "), F.coalesce(F.col("key").cast("string"), F.lit("null"))))
    return talks.select(F.col("key").alias(key), F.when(unchanged, F.col("formatted")).otherwise(failed.cast("string")).alias("formatted"), "turns", spans.alias("loss_spans"))
