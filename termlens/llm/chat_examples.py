"""Training examples from conversations: one for each reply, with all that was said before it.

A turn is written as ``<turn>role<text>what was said</turn>``. Where a role or a
text has one of these marks itself, a backslash breaks the mark up, and a
backslash is doubled, so every example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"


def escape(text: Column) -> Column:
    """The text with a backslash inside each mark, and a second one after each backslash."""
    return F.regexp_replace(text, r"(\\|<(?=/?turn>|text>))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def chat_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text", trained: str = "assistant") -> DataFrame:
    """One row per turn of the ``trained`` role: id, example, text, reply_start, reply_length, is_whole.

    ``text`` holds all turns up to that reply. Only the reply is trainable:
    ``reply_length`` characters from ``reply_start`` on, counted from 1. If a
    conversation ends with another role's turn, one more example, without
    anything trainable, holds the turns after its last reply. ``is_whole`` marks
    the last example, which has every turn.

    Turns come by number, nulls first, then by role and text, so repeated numbers
    have an order. A null role or text is empty. Rows without an id are one
    conversation. Repeated rows are turns like any other, and other columns are
    ignored. Each example repeats its context, so a conversation's examples
    together grow with the square of its length, one example at a time.
    """
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("said")), F.lit(END))
    reply = F.when(F.col("role") == trained, F.char_length(escape(F.col("said")))).otherwise(0)
    return (turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("said"))
            .select("id", "turn", "role", "said", said.alias("written"), reply.alias("reply_length"))
            .select("id", "role", "reply_length", F.row_number().over(in_order).alias("example"),
                    F.collect_list("written").over(so_far).alias("turns"), F.lead(F.lit(1)).over(in_order).isNull().alias("is_whole"))
            .where((F.col("role") == trained) | F.col("is_whole"))
            .withColumn("text", F.array_join("turns", ""))
            .select(F.col("id").alias(id_col), "example", "text",
                    (F.char_length("text") - len(END) - F.col("reply_length") + 1).alias("reply_start"), "reply_length", "is_whole"))


def example_digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from them, to compare with its source.

    One row per conversation: id, n_turns, turns_sha256 (role and text of every
    turn, each followed by a line break), loss_chars and loss_sha256 (all
    trainable text in order), formatted_chars (length of all examples).
    """
    text = F.col("text")
    whole = F.when(F.col("is_whole"), text)
    plain = unescape(F.replace(F.replace(F.replace(whole, F.lit(TURN), F.lit("")), F.lit(TEXT), F.lit("\n")), F.lit(END), F.lit("\n")))
    read = examples.select(
        F.col(id_col).alias("id"), F.char_length(text).cast("long").alias("chars"),
        F.struct("example", unescape(F.substring(text, F.col("reply_start"), F.col("reply_length"))).alias("reply")).alias("reply"),
        F.regexp_count(whole, F.lit(END)).cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"))
    replies = F.array_join(F.sort_array(F.collect_list("reply"))["reply"], "")
    return (read.groupBy("id").agg(F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                                   replies.alias("replies"), F.sum("chars").alias("formatted_chars"))
            .select(F.col("id").alias(id_col), "n_turns", "turns_sha256", F.char_length("replies").cast("long").alias("loss_chars"),
                    F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars"))
