"""Render dialogues for training, once from every speaker's point of view.

A dialogue with n speakers gives n renderings. In each, one speaker is the
assistant, whose words are learned, and the others are users with their names.
System turns are instructions to all and stay what they are.

A rendering is a row per turn, in order of ``turn``; joined, the rows give the
whole text. So a dialogue of any length is rendered without gathering it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def harmless(text: str) -> Column:
    """Text in which no mark of the format can begin: ``<|`` becomes ``< |``."""
    return F.replace(F.col(text), F.lit("<|"), F.lit("< |"))


def perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Every turn of every dialogue in each speaker's rendering.

    Returns the conversation, ``perspective`` (the speaker who is the assistant),
    the turn, ``rendered``, and the mask: ``learn_from`` and ``learn_to`` bound
    the characters of ``rendered`` that are learned. They are the assistant's
    words and the mark that ends them, and nothing in other turns. Marks of the
    format inside a text or a name are broken up, so that they open and end nothing.

    Repeated turns are all rendered. A null text is empty; a null speaker is
    ``unknown``; a null conversation holds the turns without one. A dialogue of
    system turns alone has no speakers and no rendering. Other columns are
    ignored."""
    turns = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(speaker, F.lit("unknown")).alias("speaker"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    speakers = turns.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("perspective")).distinct()
    every = turns.alias("t").join(speakers.alias("s"), F.col("t.conversation").eqNullSafe(F.col("s.conversation")))
    own = F.col("speaker") == F.col("perspective")
    name = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(own, "assistant").otherwise(F.concat(F.lit("user name="), F.translate(harmless("speaker"), "\r\n", "  ")))
    head = F.concat(F.lit(OPEN), name, F.lit("\n"))
    rendered = every.select(F.col("t.conversation").alias(conversation), "perspective", F.col("turn").alias(turn), head.alias("head"), harmless("text").alias("text"), own.alias("own"))
    whole = F.concat("head", "text", F.lit(CLOSE))
    return rendered.select(
        conversation,
        "perspective",
        turn,
        whole.alias("rendered"),
        F.when(F.col("own"), F.char_length("head")).otherwise(0).alias("learn_from"),
        F.when(F.col("own"), F.char_length(whole) - 1).otherwise(0).alias("learn_to"),
    )


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of the conversations in each speaker's rendering."""
    return perspectives(table(spark, root, "conversations"))
