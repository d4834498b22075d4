"""Chat formatting for fine-tuning: one training example per assistant reply.

Every assistant turn becomes an example whose prompt is the whole conversation
before it and whose only trainable text is that reply. Turns are marked with
``<|im_start|>role`` and ``<|im_end|>``. Control strings inside texts are
escaped, so no text can open or close a turn, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Applied in this order to escape and in the opposite order to read back.
ESCAPES = [("&", "&amp;"), ("<|", "&lt;|")]
#: A role stands on one line, so its line feeds are escaped as well.
ROLE_ESCAPES = [*ESCAPES, ("\n", "&#10;")]


def escape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    for plain, safe in escapes:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    for plain, safe in reversed(escapes):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, example (from 1), prompt, reply, last.

    ``prompt + reply + END`` is the example as a model sees it; only ``reply``
    is trained on. Turns after the last reply, or a conversation without any,
    yield one more row with a null reply, so the row marked ``last`` always
    holds the whole conversation. Rows are ordered by turn, then role and text.
    A null text or role counts as empty; repeated rows are separate turns.
    """
    empty = F.lit("")
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("_turns"))
    opened = turns.select("conv_id", "_turns", F.transform("_turns", lambda t: F.concat(
        F.lit(START), escape(t["role"], ROLE_ESCAPES), F.lit("\n"))).alias("_heads"))
    marked = opened.select(
        "conv_id", "_turns", "_heads",
        F.transform("_turns", lambda t, i: F.concat(
            F.get("_heads", i), escape(t["text"]), F.lit(END + "\n"))).alias("_parts"),
        F.filter(F.transform("_turns", lambda t, i: F.when(t["role"] == TRAINED_ROLE, i)),
                 lambda i: i.isNotNull()).alias("_replies"))
    n = F.size("_turns")
    # A place past the end stands for the turns that no reply follows.
    places = F.when(F.coalesce(F.element_at(F.when(F.size("_replies") > 0, F.col("_replies")), -1), F.lit(-1)) < n - 1,
                    F.concat("_replies", F.array(n))).otherwise(F.col("_replies"))
    rows = marked.select("conv_id", "_turns", "_heads", "_parts", F.size(places).alias("_count"),
                         F.posexplode(places).alias("_example", "_at"))
    before = F.array_join(F.slice("_parts", F.lit(1), F.col("_at")), "")
    return rows.select(
        "conv_id", (F.col("_example") + 1).alias("example"),
        F.concat(before, F.coalesce(F.get("_heads", F.col("_at")), empty)).alias("prompt"),
        escape(F.get("_turns", F.col("_at"))["text"]).alias("reply"),
        (F.col("_example") + 1 == F.col("_count")).alias("last"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the examples back and digest what they hold, one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn,
    ``loss_sha256`` all trained text in order, both unescaped. ``examples_sha256``
    covers the SHA-256 digests (hex) of prompt and reply of every example in order.
    """
    examples = reply_examples(conversations)
    whole = F.concat("prompt", F.coalesce(F.concat("reply", F.lit(END + "\n")), F.lit("")))
    read = (examples.select("conv_id", "example", unescape(F.col("reply")).alias("_reply"),
                            F.sha2(F.concat("prompt", "reply"), 256).alias("_digest"),
                            F.when(F.col("last"), whole).alias("_whole"))
            .groupBy("conv_id")
            .agg(F.max("_whole").alias("_whole"),
                 F.sort_array(F.collect_list(F.struct("example", "_reply", "_digest"))).alias("_examples"))
            .select("conv_id", "_whole", F.array_join("_examples._reply", "").alias("_loss"),
                    F.array_join("_examples._digest", "").alias("_digests")))
    turns = F.filter(F.split("_whole", r"<\|im_start\|>"), lambda t: t != "")
    back = read.select("conv_id", "_whole", "_loss", "_digests", F.transform(turns, lambda t: F.concat(
        unescape(F.substring_index(t, END, 1), ROLE_ESCAPES), F.lit("\n"))).alias("_back"))
    return back.select(
        "conv_id", F.size("_back").cast("long").alias("n_turns"),
        F.sha2(F.array_join("_back", ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("_whole").cast("long").alias("formatted_chars"), F.sha2("_digests", 256).alias("examples_sha256"))
