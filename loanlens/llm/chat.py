"""Chat rendering from every participant's point of view.

A dialogue of several speakers gives one training example for each of them: that speaker's turns become the assistant's
and are trained on, all others appear as named users. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns per rendered part. Long dialogues give several parts, as long training examples are cut anyway; each part after
#: the first begins with the dialogue's first system turn again.
PART_TURNS = 32
SYSTEM = "system"
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """Text in which no turn marker can be forged."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Per conversation, participant and part: the rendered text and the character spans to train on.

    Columns: conv_id, perspective, part, n_turns, text, trained (an array of start and end, the end exclusive and
    including the closing marker), trained_chars. Participants are the distinct roles but ``system``, whose turns stay
    system turns and are never trained on. Part k holds the turns numbered from k * part_turns on. A null role is
    the participant "unknown" and a null text is empty. Turns with the same number are ordered by role and text;
    exact repeats of a numbered turn are deliveries of one message and are rendered once. Turns without a number come
    first, in part -1, and are never taken for repeats. ``n_turns`` doesn't count a repeated system turn. A conversation
    with system turns only has no participant and gives no row.
    """
    said = turns.select(
        "conv_id",
        turns["turn"].cast("long").alias("turn"),
        F.coalesce(F.nullif(F.trim(turns["role"].cast("string")), F.lit("")), F.lit(UNNAMED)).alias("speaker"),
        _plain(turns["text"]).alias("said"),
        F.when(turns["turn"].isNull(), F.monotonically_increasing_id()).alias("copy"),
    ).distinct()
    people = (
        turns.select(
            "conv_id",
            F.coalesce(F.nullif(F.trim(turns["role"].cast("string")), F.lit("")), F.lit(UNNAMED)).alias("perspective"),
        )
        .where(F.col("perspective") != SYSTEM)
        .distinct()
    )
    own = F.col("speaker") == F.col("perspective")
    head = F.when(own, F.lit("<|im_start|>assistant\n")).when(
        F.col("speaker") == SYSTEM, F.lit("<|im_start|>system\n")
    ).otherwise(F.concat(F.lit("<|im_start|>user name="), _plain(F.col("speaker")), F.lit("\n")))
    message = F.struct(
        F.col("turn"),
        F.col("speaker"),
        head.alias("head"),
        F.concat(F.col("said"), F.lit("<|im_end|>")).alias("body"),
        own.alias("own"),
    )
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long")
    parts = (
        said.join(people, said["conv_id"].eqNullSafe(people["conv_id"]))
        .select(said["conv_id"], "perspective", part.alias("part"), message.alias("message"))
        .groupBy("conv_id", "perspective", "part")
        .agg(F.array_sort(F.collect_list("message")).alias("messages"))
    )
    opening = (
        said.where(F.col("speaker") == SYSTEM)
        .groupBy(F.col("conv_id").alias("of"))
        .agg(F.min(F.struct("turn", "said")).alias("system"))
    )
    opened = F.coalesce(F.floor(F.col("system.turn") / part_turns), F.lit(-1)).cast("long")
    again = F.struct(
        F.col("system.turn").alias("turn"),
        F.lit(SYSTEM).alias("speaker"),
        F.lit("<|im_start|>system\n").alias("head"),
        F.concat(F.col("system.said"), F.lit("<|im_end|>")).alias("body"),
        F.lit(False).alias("own"),
    )
    parts = parts.join(opening, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.when(F.col("system").isNotNull() & (opened < F.col("part")), F.concat(F.array(again), F.col("messages")))
        .otherwise(F.col("messages"))
        .alias("messages"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add_turn(done: Column, m: Column) -> Column:
        start = done["at"] + F.char_length(m["head"])
        end = start + F.char_length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"), F.when(m["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    trained = F.aggregate("messages", F.struct(F.lit(0).alias("at"), none.alias("spans")), add_turn)["spans"]
    lines = F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n")))
    return parts.select(
        "conv_id",
        "perspective",
        "part",
        "n_turns",
        F.concat_ws("", lines).alias("text"),
        trained.alias("trained"),
    ).withColumn(
        "trained_chars", F.aggregate("trained", F.lit(0), lambda total, span: total + span["end"] - span["start"])
    )
