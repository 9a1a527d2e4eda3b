"""Rendering logged conversations as training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sum_of(value: Column) -> Column:
    """Hashes as decimals, whose running sums cannot overflow."""
    return value.cast("decimal(20,0)")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Collapse cumulative snapshots of chats and render what remains, one row per conversation.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn. Chat logs often store a conversation again
    after every exchange, so most stored ones only begin a longer one. Each turn is hashed with its place, role and
    text; running sums of these hashes identify every prefix. Conversations equal to a proper prefix of another are
    removed, and of equal ones the smallest ``conv_id`` stays. Returns ``conv_id``, ``n_turns``, ``n_copies`` (equal
    conversations, itself included) and ``text`` with each turn as ``<|im_start|>role``, its text and ``<|im_end|>``.

    Turns are ordered by ``turn``, then role and text; exactly repeated turns count once. Null roles and texts render
    as empty and differ from empty ones only in comparison. Turns without ``conv_id`` belong to no conversation and are
    left out. Other columns are ignored. A conversation is one output text, so one task holds it.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", "role", "text").alias("said"))
    chats = known.groupBy("conv_id").agg(F.sort_array(F.collect_set("said")).alias("said"))
    marks = F.transform("said", lambda s, i: F.struct(
        F.xxhash64(i, s["role"].isNull(), s["role"], s["text"].isNull(), s["text"]).alias("a"),
        F.xxhash64(s["text"], s["text"].isNull(), s["role"], s["role"].isNull(), i, F.lit(1)).alias("b"),
    ))
    turned = chats.select("conv_id", F.size("said").alias("n_turns"), F.posexplode(marks).alias("at", "mark"))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = turned.select(
        "conv_id", "n_turns", (F.col("at") + 1).alias("length"),
        F.sum(_sum_of(F.col("mark.a"))).over(so_far).alias("a"), F.sum(_sum_of(F.col("mark.b"))).over(so_far).alias("b"),
    )
    key = ["length", "a", "b"]
    whole = prefixes.where("length = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    longer = prefixes.where("length < n_turns").select(*key).distinct()
    kept = whole.join(longer, key, "left_anti").select("conv_id", "n_copies")
    lines = F.transform("said", lambda s: F.concat(
        F.lit("<|im_start|>"), F.coalesce(s["role"], F.lit("")), F.lit("\n"), F.coalesce(s["text"], F.lit("")), F.lit("<|im_end|>\n"),
    ))
    return chats.join(kept, "conv_id").select("conv_id", F.size("said").alias("n_turns"), "n_copies", F.array_join(lines, "").alias("text"))
