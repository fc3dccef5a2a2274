"""Chat transcripts from logged conversations, each logged prefix folded into the longest log.

Chat systems log a conversation again after every turn, so a log is full of conversations
that are the beginning of a longer one. Each turn gets a hash of its place, role and text,
and a rolling sum of these identifies every beginning. Conversations whose whole sum is the
beginning of a longer conversation are dropped by an anti-join, as are all but the smallest
conv_id of equal ones.

The rolling sums are built from sums over blocks of ``BLOCK`` turn numbers. A transcript is one
row, unless the conversation has more than ``PART`` turns: those come in parts of about that
many, so a conversation of any length is spread over tasks.

Equal rows count once. Turns with one number come in the order of role and text. Null roles
are ``unknown``, null texts are empty, and rows without conv_id or turn are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.text import staged

BLOCK = 1000
PART = 10_000


def turns(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """Distinct turns with defaults, their hash and their block."""
    kept = conversations.where("conv_id is not null and turn is not null").select(
        "conv_id", "turn", F.coalesce(F.trim("role"), F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return kept.distinct().withColumn("block", F.floor(F.col("turn") / block)).withColumn(
        "hash", F.xxhash64("turn", "role", "text").cast("decimal(38,0)"))


def beginnings(rows: DataFrame) -> DataFrame:
    """conv_id, turn and the rolling sum of hashes and turns up to it."""
    sums = rows.groupBy("conv_id", "block").agg(F.sum("hash").alias("block_hash"), F.count(F.lit(1)).alias("block_n"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sums.select("conv_id", "block", F.coalesce(F.sum("block_hash").over(before), F.lit(0)).alias("hash_before"),
                          F.coalesce(F.sum("block_n").over(before), F.lit(0)).alias("n_before"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, 0)
    rolling = rows.select("conv_id", "block", "turn", F.sum("hash").over(so_far).alias("hash"), F.count(F.lit(1)).over(so_far).alias("n"))
    return rolling.join(earlier, ["conv_id", "block"]).select(
        "conv_id", "turn", (F.col("hash") + F.col("hash_before")).cast("decimal(38,0)").alias("hash"),
        (F.col("n") + F.col("n_before")).alias("n")).distinct()


def maximal_conversations(rows: DataFrame) -> DataFrame:
    """conv_id of the conversations that are no beginning of another, one of equal ones."""
    rolling = staged(beginnings(rows), "beginnings")
    ends = rolling.groupBy("conv_id").agg(F.max(F.struct("n", "hash")).alias("whole"))
    whole = ends.groupBy("whole").agg(F.min("conv_id").alias("conv_id")).select("conv_id", "whole.n", "whole.hash")
    inner = rolling.join(ends, "conv_id").where("n < whole.n").select("n", "hash").distinct()
    return whole.join(inner, ["n", "hash"], "left_anti").select("conv_id")


def parts(kept: DataFrame, turns_per_part: int) -> DataFrame:
    """conv_id and block of what belongs to a later part than the first, with its number."""
    sizes = kept.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("n")
    return sizes.select("conv_id", "block", F.floor(before / turns_per_part).alias("part")).where("part > 0")


def transcripts(conversations: DataFrame, block: int = BLOCK, turns_per_part: int = PART) -> DataFrame:
    """conv_id, part (0 unless very long), n_turns and the rendered text of each part.

    Each turn is ``<|role|>``, a line break, its text and another line break; the parts of a
    conversation joined in order are its whole transcript.
    """
    rows = staged(turns(conversations, block), "turns")
    kept = rows.join(maximal_conversations(rows), "conv_id")
    placed = kept.join(parts(rows, turns_per_part), ["conv_id", "block"], "left").withColumn("part", F.coalesce("part", F.lit(0)))
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", rendered.alias("rendered"))))
    return placed.groupBy("conv_id", "part").agg(ordered.alias("turns")).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join("turns.rendered", "").alias("text"))
