"""Chat training examples: one per assistant turn, with every earlier turn as its context.

Written out in full, the examples of a conversation repeat its beginning once per reply and grow
with the square of its length. So each example is stored as the turns since the reply before it,
ending with its own reply; its context is the texts of the conversation's earlier examples, in
order, followed by its own text up to the reply. ``with_full_context`` writes the examples out
where a trainer wants them whole. Only the reply's text lies under the loss.

A turn is written ``<turn role>``, a line break, the text, ``</turn>`` and a line break. The
characters ``&``, ``<`` and ``>`` inside roles and texts become ``&amp;``, ``&lt;`` and ``&gt;``,
so no text can open or close a turn, and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    for raw, safe in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for raw, safe in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def reply_examples(conversations: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """``conv_id, example, context_chars, text, loss_start, loss_end``: one row per reply, and one
    without a loss span for turns that no reply follows.

    ``example`` counts from 0 within a conversation; ``context_chars`` is the length of the
    earlier examples; the loss span counts characters of ``text``. Turns are ordered by ``turn``
    (null first), ties by role and text, and repeated rows stay repeated turns. A null text or
    role is empty. An empty table gives an empty result; other columns are not read.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("said"), (role == reply_role).alias("reply"),
        F.concat(F.lit("<turn "), escape(role), F.lit(">\n")).alias("head"))
    turns = turns.withColumn("written", F.concat("head", escape(F.col("said")), F.lit(TURN_END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    placed = turns.select(
        "conv_id", "reply", "head", "written", F.row_number().over(order).alias("place"),
        F.coalesce(F.sum(F.col("reply").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("example"),
        F.sum(F.length("written")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    grouped = placed.groupBy("conv_id", "example").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "written")))["written"], "").alias("text"),
        F.max("end").alias("end"),
        F.max(F.when(F.col("reply"), F.length("written") - F.length("head"))).alias("tail"))
    length = F.length("text")
    return grouped.select(
        "conv_id", "example", (F.col("end") - length).alias("context_chars"), "text",
        (length - F.col("tail")).alias("loss_start"),
        F.when(F.col("tail").isNotNull(), length - len(TURN_END)).alias("loss_end"))


def with_full_context(examples: DataFrame) -> DataFrame:
    """The examples of ``reply_examples`` written out: ``text`` begins with the conversation's
    first turn, and the loss span is moved accordingly. Rows without a reply are left out."""
    return _written_out(examples).where("loss_start is not null").drop("last")


def _written_out(examples: DataFrame) -> DataFrame:
    """All rows with their full context; ``last`` marks the one that holds the whole conversation."""
    order = Window.partitionBy("conv_id").orderBy("example")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    return examples.select(
        "conv_id", "example", F.array_join(F.collect_list("text").over(before), "").alias("text"),
        (F.col("loss_start") + F.col("context_chars")).alias("loss_start"),
        (F.col("loss_end") + F.col("context_chars")).alias("loss_end"),
        F.lead("example").over(order).isNull().alias("last"))


def read_turns(text: Column) -> Column:
    """The turns written in ``text``, as an array of ``(role, text)``."""
    written = F.split(text, TURN_END, -1)
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda turn: F.struct(
        unescape(F.substring_index(F.substr(turn, F.lit(len("<turn ") + 1)), ">\n", 1)).alias("role"),
        unescape(F.substring_index(turn, ">\n", -1)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what reading its examples back gives once each is written out with its
    full context: the number of turns, digests of all turns and of all text under the loss, and
    the characters of all examples. Turns that no reply follows are written out as one more.

    A digest covers a whole conversation, so this check gathers one conversation's text per row,
    but never its written examples together.
    """
    loss = F.coalesce(unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))),
                      F.lit(""))
    read = _written_out(examples).select("conv_id", "example", loss.alias("loss"), F.length("text").alias("chars"),
                                         F.when(F.col("last"), F.col("text")).alias("whole"))
    gathered = read.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.sum("chars").alias("chars"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "loss")))["loss"], "").alias("loss"))
    lines = F.transform(read_turns(F.col("whole")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (gathered.select("conv_id", lines.alias("lines"), "loss", "chars")
            .select("conv_id", F.size("lines").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.col("chars").cast("long").alias("formatted_chars")))
