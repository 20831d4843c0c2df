"""Dialogues rendered once from the view of each participant.

For every speaker of a conversation the whole dialogue is written with that speaker as the
assistant and all others as named users; system messages stay what they are.  The assistant's
own words are marked for training with the mark that ends them, everything else is masked.

A dialogue is one row for each participant.  Where turns are numbered beyond
``TURNS_PER_PART``, it goes on in further rows (``part``), and so it does where more turns than that have the same
number or none (``piece``).  So the size of a row has a bound however long a conversation is.
Marks of turns that stand in what is said are broken up by a space, so that no text can pass for a turn.

Turns are in the order of their numbers, null first; equal numbers are ordered by speaker and
text, and repeated rows stay repeated.  A null speaker is called ``unknown``, a null text is
empty.  A conversation in which only the system speaks has no participant and gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

TURNS_PER_PART = 256
START, STOP = "<|im_start|>", "<|im_end|>"
END = STOP + "\n"


def _header(speaker: Column, assistant: Column) -> Column:
    named = F.concat(F.lit("user name="), speaker)
    return F.concat(F.lit(START), F.when(speaker == "system", "system").when(speaker == assistant, "assistant")
                    .otherwise(named), F.lit("\n"))


def _trained_spans(turns: Column, assistant: Column) -> Column:
    """Where the assistant's words stand in the rendered text, as (start, end) in code points."""
    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_header(turn["speaker"], assistant))
        end = start + F.length(turn["text"])
        own = F.when(turn["speaker"] == assistant, F.array(F.struct(start.alias("start"), (end + len(STOP)).alias("end"))))
        return F.struct((end + len(END)).alias("at"),
                        F.concat(done["spans"], F.coalesce(own, _no_spans())).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))
    return F.aggregate(turns, begin, add, lambda done: done["spans"])


def _no_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def rotate_perspectives(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """(conversation, assistant, part, piece, n_turns, text, trained): ``trained`` holds the spans to learn from."""
    plain = lambda column, default: F.replace(F.coalesce(F.col(column), F.lit(default)), F.lit("<|im_"), F.lit("<| im_"))
    said = turns.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"),
        plain(speaker_column, "unknown").alias("speaker"), plain(text_column, "").alias("text"),
        F.floor(F.coalesce(F.col(turn_column), F.lit(0)) / TURNS_PER_PART).alias("part"))
    in_part = Window.partitionBy("conversation", "part").orderBy("turn", "speaker", "text")
    said = said.withColumn("piece", F.floor((F.row_number().over(in_part) - 1) / TURNS_PER_PART))
    parts = stored(said.groupBy("conversation", "part", "piece").agg(
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "speaker", "text"))).alias("turns")),
        "dialogue-parts")
    speakers = said.where("speaker != 'system'").select("conversation", F.col("speaker").alias("assistant")).distinct()
    speakers = speakers.withColumnRenamed("conversation", "own")
    rendered = lambda turn: F.concat(_header(turn["speaker"], F.col("assistant")), turn["text"], F.lit(END))
    return parts.join(speakers, F.col("conversation").eqNullSafe(F.col("own"))).select(
        F.col("conversation").alias(conversation_column), "assistant", "part", "piece", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", rendered), "").alias("text"),
        _trained_spans(F.col("turns"), F.col("assistant")).alias("trained"))
