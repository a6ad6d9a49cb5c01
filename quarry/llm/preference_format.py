"""Formatting pairs of a preferred and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = "<|{}|>\n", "<|end|>\n"


def _conversations(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; repeated rows count once."""
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_set(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy(F.col(key).alias("key")).agg(ordered.alias(name))


def _segments(turns: Column) -> Column:
    """Rendered turns as pieces of text, each marked whether the model learns to write it."""
    before, after = HEAD.split("{}")
    role = lambda t: F.coalesce(t["role"], F.lit("unknown"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(before), role(t), F.lit(after)).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit(TAIL)).alias("text"), (role(t) == "assistant").alias("learn")))))


def _text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def _mask(segments: Column) -> Column:
    """Lengths in characters of the pieces of a completion, and whether each is learned."""
    return F.transform(segments, lambda s: F.struct(F.length(s["text"]).alias("chars"), s["learn"].alias("learn")))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation in both tables: ``key, prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask``.

    Both tables hold turns (``key, turn, role, text``). The turns that both begin with are rendered once as
    ``prompt``; what follows is each side's completion. Its mask gives the lengths of its pieces, of which
    only the assistant's words and their end mark are learned. Conversations that do not differ have two
    empty completions; those that differ from the start have an empty prompt. Null texts are empty, a null
    role is ``unknown``, repeated rows count once, and conversations with a null key or only one side are
    left out. Other columns are not used.
    """
    both = _conversations(chosen, key, "c").join(_conversations(rejected, key, "r"), "key")
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    both = both.select("*", F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int").alias("shared"))

    def rest(side: str) -> Column:
        return _segments(F.slice(side, F.col("shared") + 1, F.size(side)))

    both = both.select("key", "shared", _segments(F.slice("c", F.lit(1), F.col("shared"))).alias("p"), rest("c").alias("c"), rest("r").alias("r"))
    return both.select(F.col("key").alias(key), F.col("shared").alias("prompt_turns"), _text(F.col("p")).alias("prompt"),
                       _text(F.col("c")).alias("chosen"), _mask(F.col("c")).alias("chosen_mask"),
                       _text(F.col("r")).alias("rejected"), _mask(F.col("r")).alias("rejected_mask"))
