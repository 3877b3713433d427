"""Chat preference pairs as text for training.

A pair is a chosen and a rejected conversation. The turns that both begin with are
rendered once as the prompt; what follows is rendered for each side, with the
character spans that training should learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations begin with."""
    differs = F.transform(F.arrays_zip(chosen.alias("a"), rejected.alias("b")),
                          lambda pair: ~pair["a"].eqNullSafe(pair["b"]))
    first = F.array_position(differs, True)
    return F.when(first > 0, first - 1).otherwise(F.size(differs)).cast("int")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(ROLE_END))


def _body(turn: Column) -> Column:
    return F.coalesce(turn["text"], F.lit(""))


def render(turns: Column) -> Column:
    """All turns with their marks, as one string."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit(TURN_END))), "")


def learned_spans(turns: Column, role: str = LEARNED_ROLE) -> Column:
    """Character spans (end exclusive) in the rendered turns of what ``role`` says, closing mark included."""
    span = "array<struct<start:int,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(_body(turn)) + len(TURN_END)
        learned = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], learned))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """One row per pair: ``id``, ``prompt_turns``, ``prompt``, and for each side the
    completion and the spans of it to learn from.

    Both conversations are arrays of (role, text). Null conversations count as empty,
    null roles and texts as empty strings. If one conversation is the beginning of the
    other, its completion is empty; equal ones are all prompt. Repeated rows stay.
    """
    turns = "array<struct<role:string,text:string>>"
    plain = pairs.select(F.col(id_col).alias("id"), *[
        F.coalesce(F.col(c).cast(turns), F.array().cast(turns)).alias(name)
        for c, name in ((chosen_col, "chosen"), (rejected_col, "rejected"))])
    cut = plain.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))

    def rest(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.size(side))

    cut = cut.select("id", "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("prompt"),
                     rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return cut.select("id", "prompt_turns", render(F.col("prompt")).alias("prompt"),
                      render(F.col("chosen")).alias("chosen"), learned_spans(F.col("chosen")).alias("chosen_spans"),
                      render(F.col("rejected")).alias("rejected"), learned_spans(F.col("rejected")).alias("rejected_spans"))
