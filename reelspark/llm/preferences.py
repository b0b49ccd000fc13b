"""Format pairs of chosen and rejected conversations for preference training.

The turns that both conversations begin with are rendered once, as the prompt.
What follows is rendered as two completions with masks that mark the characters to
learn from: those of the assistant's turns.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
#: Turns of this role are learnt.
LEARNT_ROLE = "assistant"


def _turns(rows: DataFrame, side: int, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``(pair, side, turn)`` with one row per turn; rows without id or turn number are left out."""
    said = F.struct(F.coalesce(role_col, F.lit("user")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.where(F.col(turn_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("pair"), F.lit(side).alias("side"), F.struct(F.col(turn_col).alias("at"), said.alias("said")).alias("turn"))


def _header(role: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t.said.role), t.said.text, F.lit(TURN_END))), "")


def _mask(turns: Column) -> Column:
    """Character spans ``(start, end)`` of the learnt turns in their rendered text; the end mark belongs to the turn."""
    def add(state: Column, t: Column) -> Column:
        start = state.at + F.length(_header(t.said.role))
        end = start + F.length(t.said.text) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t.said.role == LEARNT_ROLE, F.concat(state.spans, span))
                        .otherwise(state.spans).alias("spans"))

    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state.spans)


def preference_pairs(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per pair: ``prompt``, both completions and their masks.

    ``chosen`` and ``rejected`` hold one row per turn; conversations with the same
    id form a pair.  The prompt is the longest common beginning: turns at the same
    place with equal roles and texts, whatever their numbers.  A side that has no
    more turns gets an empty completion; so does a missing conversation, whose pair
    then has no prompt.  Null roles count as ``user`` and null texts as empty; rows
    without id or turn number belong to no conversation.  Repeated rows count once;
    different rows with the same turn number are successive turns, ordered by role
    and text.  Empty tables give an empty result.

    Repeated rows are combined before the shuffle.  The turns of one pair then meet
    in one row, as one training example has to.
    """
    names = (id_col, turn_col, role_col, text_col)
    both = _turns(chosen, 0, *names).unionByName(_turns(rejected, 1, *names))
    sides = [F.array_sort(F.collect_set(F.when(F.col("side") == n, F.col("turn")))).alias(name) for n, name in enumerate("ab")]
    pairs = both.groupBy("pair").agg(*sides)
    shorter = F.least(F.size("a"), F.size("b"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    parted = F.array_min(F.filter(places, lambda k: F.get("a", k)["said"] != F.get("b", k)["said"]))
    pairs = pairs.withColumn("n", F.coalesce(parted, shorter))
    pairs = pairs.select("pair", F.slice("a", F.lit(1), F.col("n")).alias("common"),
                         *[F.slice(s, F.col("n") + 1, F.size(s)).alias(s) for s in ("a", "b")])
    return pairs.select(
        F.col("pair").alias(id_col), F.size("common").alias("n_prompt_turns"), _rendered(F.col("common")).alias("prompt"),
        _rendered(F.col("a")).alias("chosen"), _mask(F.col("a")).alias("chosen_mask"),
        _rendered(F.col("b")).alias("rejected"), _mask(F.col("b")).alias("rejected_mask"))
