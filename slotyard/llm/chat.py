"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trainable. A turn is written as

    <|im_start|>role<|im_sep|>text<|im_end|>

and strings in roles or texts that a tokenizer would take for control tokens
are escaped by a backslash after their first character (``<\\|im_end|>``), one more where some
are there already. ``unescape`` takes exactly one away, so any text comes back.

Turns go by ``turn``, ties by role and text, NULL first; repeated rows are
turns of their own. NULL roles and texts count as empty. A conversation that
ends without a reply also gives an example without target, so no turn is lost.
Rows with a NULL ``conv_id`` form one conversation.

Each example holds its whole context, so a conversation's examples grow with
the square of its turns. That is what this format means: a trainer reads each
example alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings without their first character: those above, and those of other common templates.
_CONTROL = r"(?:\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def format_conversations(turns: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """One row per example: conv_id, target_turn, text, loss_start, loss_end.

    ``target_turn`` counts the conversation's turns from 0. The code points of
    ``text`` from ``loss_start`` up to ``loss_end`` (exclusive) are trainable:
    the reply without its markers. Without target both equal the text's length.
    ``is_last`` marks the example that holds every turn of the conversation.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        text("role").alias("role"), text("text").alias("text"))))
    written = lambda t: F.struct(
        (t["role"] == trainable_role).alias("trainable"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"),
        escape(t["text"]).alias("body"))
    n = F.size("turns")
    at = F.col("target_turn")
    is_target = lambda t, i: t["trainable"] | (i == n - 1)
    places = F.filter(F.transform("turns", lambda t, i: F.when(is_target(t, i), i)), F.isnotnull)
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(END))
    target = F.element_at("turns", at + 1)
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), at), whole), "")
    has_target = target["trainable"]
    examples = (turns.groupBy("conv_id").agg(ordered.alias("turns"))
                .withColumn("turns", F.transform("turns", written))
                .select("conv_id", "turns", F.explode(places).alias("target_turn"))
                .select("conv_id", "target_turn", has_target.alias("has_target"),
                        F.length(target["body"]).alias("body_chars"),
                        (at == n - 1).alias("is_last"),
                        F.concat(context, whole(target)).alias("text")))
    end = F.length("text") - F.when(F.col("has_target"), len(END)).otherwise(0)
    return examples.select(
        "conv_id", "target_turn", "text",
        (end - F.when(F.col("has_target"), F.col("body_chars")).otherwise(0)).alias("loss_start"),
        end.alias("loss_end"), "is_last")


def read_turns(text: Column) -> Column:
    """The turns in an example's text, as an array of (role, text)."""
    parts = F.split(text, r"\Q" + END + r"\E", -1)
    halves = lambda part: F.split(F.substring(part, len(START) + 1, 1 << 30),
                                  r"\Q" + SEPARATOR + r"\E", 2)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1),
                       lambda part: F.struct(unescape(halves(part)[0]).alias("role"),
                                             unescape(halves(part)[1]).alias("text")))


def target_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The trainable text of an example, as it was in the conversation."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and trainable texts read back from its examples."""
    turns = F.when(F.col("is_last"), read_turns(F.col("text")))
    reply = F.struct("target_turn",
                     target_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("text"))
    line_up = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.array_sort("replies"), lambda r: r["text"]), "")
    return (examples.groupBy("conv_id")
            .agg(F.first(turns, ignorenulls=True).alias("turns"),
                 F.collect_list(reply).alias("replies"),
                 F.sum(F.length("text").cast("long")).alias("formatted_chars"),
                 F.count(F.lit(1)).alias("n_examples"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(line_up, 256).alias("turns_sha256"),
                    F.length(loss).cast("long").alias("loss_chars"),
                    F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars", "n_examples"))
