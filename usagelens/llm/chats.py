"""Chat transcripts for training, without snapshots of the same conversation.

Logs often hold a conversation again after every turn, so many conversations
are beginnings of longer ones. Each turn is hashed with its number; the running
exclusive or of two such hashes names every beginning of a conversation. Those
whose last hash is a beginning of a longer conversation are removed by an
anti-join, of equal conversations the one with the least id stays, and the rest
are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.tables import saved, with_ids_in

PART_TURNS = 1_000
BEGIN, END = "<|im_start|>", "<|im_end|>"


def _part(turn: Column) -> Column:
    return F.coalesce(F.floor(turn / PART_TURNS), F.lit(-1)).cast("long")


def conversation_beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, length, hash) for the first 1, 2, ... turns of each conversation.

    Running values are built within parts of PART_TURNS turn numbers and the
    parts' totals carried forward, so no conversation has to pass one task.
    """
    hashed = turns.select(
        "conv_id",
        "turn",
        _part(F.col("turn")).alias("part"),
        F.xxhash64("turn", "role", "text").alias("h"),
        F.xxhash64(F.lit(1), "text", "role", "turn").alias("g"),
    ).distinct()
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "h", "g").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        hashed.groupBy("conv_id", "part")
        .agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"), F.count("*").alias("n"))
        .select(
            "conv_id",
            "part",
            F.coalesce(F.bit_xor("h").over(earlier), F.lit(0)).alias("h_before"),
            F.coalesce(F.bit_xor("g").over(earlier), F.lit(0)).alias("g_before"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        )
    )
    running = hashed.select(
        "conv_id",
        "part",
        F.bit_xor("h").over(in_part).alias("h"),
        F.bit_xor("g").over(in_part).alias("g"),
        F.count("*").over(in_part).alias("n"),
    )
    return running.join(parts, ["conv_id", "part"]).select(
        "conv_id",
        (F.col("n") + F.col("n_before")).alias("length"),
        F.struct(F.col("h").bitwiseXOR(F.col("h_before")).alias("h"), F.col("g").bitwiseXOR(F.col("g_before")).alias("g")).alias("hash"),
    )


def longest_conversations(beginnings: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal) of the conversations that no other one continues or repeats under a lesser id."""
    whole = beginnings.groupBy("conv_id").agg(F.max(F.struct("length", "hash")).alias("w"))
    distinct = whole.groupBy("w").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_equal"))
    continued = (
        beginnings.join(whole.select("conv_id", F.col("w.length").alias("full")), "conv_id")
        .where("length < full")
        .select("length", "hash")
        .distinct()
    )
    return (
        distinct.select("conv_id", "n_equal", F.col("w.length").alias("length"), F.col("w.hash").alias("hash"))
        .join(continued, ["length", "hash"], "left_anti")
        .select("conv_id", F.col("length").alias("n_turns"), "n_equal")
    )


def _rendered(turn: Column) -> Column:
    role = F.lower(F.trim(F.coalesce(turn["role"], F.lit("unknown"))))
    text = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit(BEGIN), role, F.lit("\n"), text, F.lit(END), F.lit("\n"))


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal, chat) of the maximal conversations in ``conversations``.

    ``chat`` has the turns in order, each between BEGIN and END marks with its
    role; marks inside a text are broken up. ``n_turns`` counts the whole
    conversation's turns and ``n_equal`` the conversations with exactly these.
    Turns without a number come first. Repeated rows count once; turns with the
    same number follow in the order of role and text; a null role is ``unknown``
    and a null text empty. Long conversations are rendered in parts first.
    Turns without a conversation id belong nowhere and are left out. Other
    columns are ignored.
    """
    turns = conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text")
    kept = saved(longest_conversations(saved(conversation_beginnings(turns))))
    chosen = with_ids_in(turns, kept.select("conv_id"), "conv_id")
    parts = chosen.groupBy("conv_id", _part(F.col("turn")).alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )
    rendered = parts.select("conv_id", F.struct("part", F.array_join(F.transform("turns", _rendered), "").alias("chat")).alias("p"))
    whole = rendered.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_list("p"))["chat"], "").alias("chat"))
    return whole.join(kept, "conv_id").select("conv_id", "n_turns", "n_equal", "chat")
