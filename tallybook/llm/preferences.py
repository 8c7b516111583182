"""Preference pairs for training: one prompt, two completions and what to train on.

A chosen and a rejected conversation share their first turns.  The longest common prefix is
rendered once as the prompt; what follows on each side is a completion, given as pieces of text
that are marked as trained (assistant turns) or not (role headers and all other turns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _turns(table: DataFrame, side: str) -> DataFrame:
    # A control mark inside a role or text must not open or close a turn.
    role, text = (
        F.replace(F.coalesce(F.col(c).cast("string"), F.lit(missing)), F.lit("<|"), F.lit("< |"))
        for c, missing in (("role", "unknown"), ("text", ""))
    )
    return table.select("conv_id", F.lit(side).alias("side"), F.struct("turn", role.alias("role"), text.alias("text")).alias("said"))


def _header(said: Column) -> Column:
    return F.concat(F.lit(TURN_START), said["role"], F.lit("\n"))


def _body(said: Column) -> Column:
    return F.concat(said["text"], F.lit(f"{TURN_END}\n"))


def _pieces(turns: Column) -> Column:
    """Two pieces for each turn: its header, and its text with the end mark."""
    pair = lambda x: F.array(
        F.struct(_header(x).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(x).alias("text"), (x["role"] == TRAINED_ROLE).alias("trained")),
    )
    return F.flatten(F.transform(turns, pair))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and paired completions of each conversation that occurs in either table.

    Both tables need ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken
    in order of ``turn`` (null first), then role and text; repeated rows count once.  Turns are
    the same if role and text are.  A null text is empty and a null role reads ``unknown``; rows
    without ``conv_id`` form one conversation.  If one side is a prefix of the other, or missing,
    its completion is empty.

    Returns ``conv_id, prompt, prompt_turns, chosen, rejected, trainable``; the two completions are arrays of
    ``text, trained``, and ``trainable`` tells whether both hold something to train on.  A conversation becomes one row, so it has to fit in memory.
    """
    both = _turns(chosen, "chosen").union(_turns(rejected, "rejected"))
    side = lambda name: F.sort_array(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)
    pairs = both.groupBy("conv_id").agg(side("chosen"), side("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(F.slice("chosen", F.lit(1), shorter), F.slice("rejected", F.lit(1), shorter), lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    common = F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1
    pairs = pairs.withColumn("prompt_turns", common.cast("int"))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), lambda x: F.concat(_header(x), _body(x))), "")
    after = lambda name: _pieces(F.slice(name, F.col("prompt_turns") + 1, F.size(name))).alias(name)
    completed = pairs.select("conv_id", prompt.alias("prompt"), "prompt_turns", after("chosen"), after("rejected"))
    trained = [F.exists(side, lambda piece: piece["trained"]) for side in ("chosen", "rejected")]
    return completed.withColumn("trainable", trained[0] & trained[1])
