"""Preference pairs for training: one prompt, then a chosen and a rejected completion.

Two versions of a conversation are compared turn by turn. The turns before the first
difference are the prompt, rendered once; the rest of each version is a completion, in
which only the assistant's text counts for the loss. Turns stay rows, so a conversation of
any length is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = "<|{}|>\n"
END = "\n<|end|>\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per rendered turn: conv_id, part, turn, role, rendered, loss_from, loss_to.

    Both inputs have conv_id, turn, role and text; other columns are ignored. ``part`` is
    prompt, chosen or rejected. The loss covers the characters of ``rendered`` from loss_from
    up to loss_to; both are null where it covers none.

    Rows of one conversation and turn form that turn together, in any order; versions differ
    there unless they have the same rows, equally often. A null turn number comes last. A null
    role or text differs from an empty one, and both render as nothing. Versions that do not
    differ give a prompt only; a conversation in one input only gives a completion only. Null
    conv_ids form one conversation.
    """
    columns = ["conv_id", "turn", "role", "text"]
    turns = chosen.select(*columns, F.lit("chosen").alias("side")).unionByName(rejected.select(*columns, F.lit("rejected").alias("side")))
    # Order of turns without null, and a sign by which equal rows of both sides cancel out.
    turns = turns.withColumn("at", F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)))
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)

    def balance(seed: int):
        content = F.xxhash64(F.lit(seed), F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        return F.sum(sign * F.pmod(content, F.lit(1 << 31)))

    compared = turns.groupBy("conv_id", "at").agg(balance(1).alias("a"), balance(2).alias("b"), F.sum(sign).alias("n"))
    differs = (F.col("a") != 0) | (F.col("b") != 0) | (F.col("n") != 0)
    first = (
        compared.groupBy(F.col("conv_id").alias("pair"))
        .agg(F.min(F.when(differs, F.struct("at"))).alias("fork"))
    )
    placed = turns.join(first, F.col("conv_id").eqNullSafe(F.col("pair")))
    shared = F.col("fork").isNull() | (F.col("at") < F.col("fork.at"))
    header = F.format_string(HEADER.replace("{}", "%s"), F.coalesce("role", F.lit("")))
    body = F.coalesce("text", F.lit(""))
    counts = ~shared & (F.col("role") == "assistant")
    start = F.length(header)
    return placed.where(~shared | (F.col("side") == "chosen")).select(
        "conv_id",
        F.when(shared, "prompt").otherwise(F.col("side")).alias("part"),
        "turn",
        "role",
        F.concat(header, body, F.lit(END)).alias("rendered"),
        F.when(counts, start).alias("loss_from"),
        F.when(counts, start + F.length(body)).alias("loss_to"),
    )
