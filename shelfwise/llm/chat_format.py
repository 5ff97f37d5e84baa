"""Chat conversations as training examples, one per assistant reply.

A turn is written as ``<s>role``, a line break, the text and ``</s>``.  Control
strings inside texts and roles get a backslash, so they can't pass for marks of
the template, and are restored exactly when read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings of common chat templates, with any backslashes put in before.
CONTROL = r"(<|\[)(\\*)(/?(?:s>|INST\]|SYS>|\|))"
ESCAPED = r"(<|\[)\\(\\*)(/?(?:s>|INST\]|SYS>|\|))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def training_examples(turns: DataFrame, target: str = "assistant") -> DataFrame:
    """Expands conversations (conv_id, turn, role, text) into examples.

    Every reply of the role ``target`` becomes one example: all turns before it
    are context and only the reply is trained on.  Returns conv_id, example
    (number of turns in it), formatted (the whole text), and loss_start and
    loss_chars, the trained characters in it, counted from 1.  Turns after the
    last reply, or of a conversation without one, come in an example that
    trains nothing (loss_chars is null), so every turn can be read back.

    Turns are ordered by turn, null first, then role and text.  A null role or
    text is empty, and a line break in a role becomes a space.  Repeated rows
    are turns of their own.  A conversation is gathered in one row.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    said = F.coalesce("text", F.lit(""))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), said.alias("text")))).alias("turns"))
    marked = gathered.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == target).alias("trained"),
        F.concat(F.lit("<s>"), escape(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.get("turns", i - 1)["trained"] | (i == count))
    examples = marked.select("conv_id", "turns", F.explode(ends).alias("example"))
    last = F.get("turns", F.col("example") - 1)
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("example") - 1),
                                      lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))), "")
    return (examples.select("conv_id", "example", F.concat(before, last["head"]).alias("_context"), last["body"].alias("_reply"),
                            last["trained"].alias("_trained"))
            .select("conv_id", "example", F.concat("_context", "_reply", F.lit("</s>")).alias("formatted"),
                    F.when(F.col("_trained"), F.length("_context") + 1).alias("loss_start"),
                    F.when(F.col("_trained"), F.length("_reply")).alias("loss_chars")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    pieces = F.filter(F.split(formatted, "</s>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"(?s)^<s>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"(?s)^<s>[^\n]*\n", "")).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What can be read back from the examples of each conversation.

    Returns conv_id, n_turns, turns_sha256 (roles and texts, each followed by a
    line break), loss_chars and loss_sha256 (all trained text in order) and
    formatted_chars (length of all examples).
    """
    trained = unescape(F.expr("substring(formatted, loss_start, loss_chars)"))
    per_example = examples.select("conv_id", "example", "formatted", F.length("formatted").alias("chars"), trained.alias("trained"))
    whole = per_example.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("formatted"), F.sum("chars").cast("long").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("trained").isNotNull(), F.struct("example", "trained")))).alias("trained"))
    turns = read_turns(F.col("formatted"))
    text = F.array_join(F.transform("trained", lambda t: t["trained"]), "")
    return whole.select("conv_id", turns.alias("turns"), text.alias("loss"), "formatted_chars").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
