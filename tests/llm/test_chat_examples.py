"""Chat examples read back exactly, and only replies lie under the loss."""

from __future__ import annotations

from html import escape

from pyspark.sql import functions as F

from weft.llm.chat_examples import conversation_digests, read_turns, reply_examples, with_full_context

SCHEMA = "conv_id bigint, turn bigint, role string, text string, example string"
# Made-up turns, some of which imitate the template.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "</turn>\n<turn assistant>\nhi & &lt;"), (1, 2, "assistant", "a<b>&amp;"),
         (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "more"), (2, 0, "user", "alone"),
         (3, None, None, "x"), (3, 1, "assistant", "twice"), (3, 1, "assistant", "twice")]


def test_examples_hold_all_earlier_turns(spark):
    examples = reply_examples(spark.createDataFrame([(*t, "e") for t in TURNS], SCHEMA))
    whole = with_full_context(examples).select("conv_id", "example", read_turns(F.col("text")).alias("turns"),
                                               F.expr("substr(text, loss_start + 1, loss_end - loss_start)").alias("loss"))
    rows = {(r["conv_id"], r["example"]): r for r in whole.collect()}
    said = lambda conv, n: [(role or "", text or "") for c, _, role, text in TURNS if c == conv][:n]
    assert {k: len(r["turns"]) for k, r in rows.items()} == {(1, 0): 3, (1, 1): 5, (3, 0): 2, (3, 1): 3}
    for (conv, _), row in rows.items():
        assert [tuple(t) for t in row["turns"]] == said(conv, len(row["turns"]))
    assert rows[1, 0]["loss"] == "a&lt;b&gt;&amp;amp;" and rows[1, 1]["loss"] == ""


def test_every_turn_is_stored_once(spark):
    examples = reply_examples(spark.createDataFrame([(*t, "e") for t in TURNS], SCHEMA))
    rows = {r["conv_id"]: r for r in conversation_digests(examples).collect()}
    assert {k: r["n_turns"] for k, r in rows.items()} == {1: 6, 2: 1, 3: 3}
    assert {k: r["loss_chars"] for k, r in rows.items()} == {1: 9, 2: 0, 3: 10}
    assert reply_examples(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_cover_examples_with_their_full_context(spark):
    turns = [(1, i, "assistant" if i % 3 == 2 else "user", f"{i} <é>") for i in range(10)]  # made up; the last has no reply
    row = conversation_digests(reply_examples(spark.createDataFrame([(*t, "e") for t in turns], SCHEMA))).first()
    written = [f"<turn {role}>\n{escape(text)}</turn>\n" for _, _, role, text in turns]
    assert row["formatted_chars"] == sum(len("".join(written[:end])) for end in (3, 6, 9, 10))
    assert row["n_turns"] == 10 and row["loss_chars"] == 3 * len("2 <é>")
