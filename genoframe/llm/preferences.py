"""Training text from pairs of a chosen and a rejected conversation.

The longest run of turns that both conversations start with is rendered once,
as the prompt. What follows is rendered for each side, with the spans that a
model learns from: the text of the assistant's turns and their end mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURN = "struct<turn:bigint,role:string,text:string>"


def header(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit(END + "\n"))), "")


def learned_spans(turns: Column) -> Column:
    """``start`` and ``end`` (exclusive) of what is learned, in characters of the rendered turns."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(header(t))
        end = start + F.length(t["text"]) + len(END)
        span = F.when(t["role"] == LEARNED_ROLE, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct((end + 1).alias("at"), F.concat(state["spans"], span).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def split_pairs(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row per pair: ``n_prompt_turns``, the turns that both sides begin with, and those that follow on each side.

    ``turns`` has the pair's id, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``. Turns are put in the order of ``turn``; repeated rows
    count once, and turns with the same number follow by role and text.
    """
    one = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, one))).alias(name)
    pairs = turns.groupBy(pair).agg(side("chosen"), side("rejected"))
    said = lambda t: F.struct(t["role"], t["text"])
    # The place of the first turn that differs; the shorter side is filled up with nulls.
    same = F.zip_with("chosen", "rejected", lambda a, b: said(a).eqNullSafe(said(b)) & a.isNotNull() & b.isNotNull())
    first = F.array_position(same, F.lit(False)).cast("int")
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen"))
    rest = lambda name: F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))
    return pairs.withColumn("n_prompt_turns", shared).select(
        pair,
        "n_prompt_turns",
        F.slice("chosen", F.lit(1), F.col("n_prompt_turns")).alias("prompt"),
        rest("chosen").alias("chosen"),
        rest("rejected").alias("rejected"),
    )


def preference_records(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """``prompt``, ``chosen`` and ``rejected`` as lists of role and text, for pairs that can be learned from.

    Both sides must have gone on after the shared turns with the assistant's, and
    no turn may lack its role or text. Texts stay as they are.
    """
    split = split_pairs(turns, pair)
    complete = lambda name: F.forall(name, lambda t: t["role"].isNotNull() & t["text"].isNotNull())
    answered = lambda name: F.coalesce(F.get(name, F.lit(0))["role"] == LEARNED_ROLE, F.lit(False))
    plain = lambda name: F.transform(name, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)
    names = ("prompt", "chosen", "rejected")
    usable = split.where(answered("chosen") & answered("rejected") & complete("prompt") & complete("chosen") & complete("rejected"))
    return usable.select(pair, *map(plain, names))


def format_preferences(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row per pair: ``prompt``, ``n_prompt_turns``, and for both sides the completion and its learned spans.

    ``turns`` has the pair's id, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``. Turns are put in the order of ``turn``; repeated rows
    count once, and turns with the same number follow by role and text. A null
    role or text is an empty one. Sides that are equal leave empty completions,
    and a side without turns an empty one with an empty prompt. Other columns
    are not read; a null id makes a pair like any other.
    """
    filled = turns.withColumn("role", F.coalesce("role", F.lit(""))).withColumn("text", F.coalesce("text", F.lit("")))
    split = split_pairs(filled, pair)
    return split.select(
        pair,
        "n_prompt_turns",
        rendered(F.col("prompt")).alias("prompt"),
        rendered(F.col("chosen")).alias("chosen"),
        learned_spans(F.col("chosen")).alias("chosen_spans"),
        rendered(F.col("rejected")).alias("rejected"),
        learned_spans(F.col("rejected")).alias("rejected_spans"),
    )
