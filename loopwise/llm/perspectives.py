"""Chat training text from every speaker's point of view.

A dialogue of several people is rendered once for each of them: that speaker
becomes the assistant, the others are users with their names, and the loss mask
covers what the speaker says.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.llm.work import numbered, stored
from loopwise.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def speaker_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                         text: str = "text", narrators: tuple[str, ...] = ("system",), turns_per_part: int = 512) -> DataFrame:
    """Render each conversation once per speaker.

    Returns ``conv_id, perspective, part, n_turns, text, mask``.  Messages read
    ``<|im_start|>assistant``, ``<|im_start|>user name=...`` or
    ``<|im_start|>system``, a line break, the text and ``<|im_end|>``.
    ``mask`` lists the spans ``[start, end)`` of ``text``, in characters, that
    the perspective's speaker says, end marks included.

    * A conversation longer than ``turns_per_part`` turns continues in further
      parts, which joined in order give the whole; so no row and no task grows
      with the longest conversation.
    * Turns are ordered by number, null last, then by speaker and text; turns
      that tie or repeat are all kept.
    * Narrators speak as the system and have no perspective of their own.  A
      conversation of narrators alone has none.
    * White space and marks in a speaker's name are written ``_``.  Speakers
      whose names then read the same are told apart by a number: ``Bob_Lee``
      and ``Bob_Lee~2``.
    * A null speaker is called ``unknown``, a null text is empty, and rows
      without a conversation id form one conversation.  An empty table gives
      none, and further columns are left out, whatever their names.
    * Marks of the format inside a text lose their bars, so that no text can
      open or close a message.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    name = F.coalesce(F.regexp_replace(F.col(speaker).cast("string"), r"[\s<>|~]+", "_"), F.lit("unknown"))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), name.alias("speaker"), plain.alias("said"),
                        F.col(speaker).cast("string").alias("person"))
    # Several people of a conversation may end up with one written name; all but the first get a number.
    rank = F.row_number().over(Window.partitionBy("conv_id", "speaker").orderBy(F.col("person").asc_nulls_last()))
    renamed = stored(rows.select("conv_id", "speaker", "person").distinct().withColumn("rank", rank).where("rank > 1")
                         .select(F.col("conv_id").alias("of"), F.col("person").alias("who"), F.concat_ws("~", "speaker", "rank").alias("other")), "renamed")
    rows = (rows.join(renamed, F.col("conv_id").eqNullSafe(F.col("of")) & F.col("person").eqNullSafe(F.col("who")), "left")
                .select("conv_id", "turn", F.coalesce("other", "speaker").alias("speaker"), "said"))
    order = [F.col("conv_id").asc_nulls_last(), F.col("turn").asc_nulls_last(), F.col("speaker").asc(), F.col("said").asc()]
    placed = stored(numbered(rows, order, "place", "turns"), "turns-placed")
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    part = F.floor((F.col("place") - F.col("first")) / turns_per_part).cast("int")
    parts = (placed.join(first.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")))
                   .groupBy("conv_id", part.alias("part"))
                   .agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "said"))).alias("turns")))
    views = (rows.where(~F.col("speaker").isin(*narrators)).select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective"))
                 .distinct())
    own = lambda t: t["speaker"] == F.col("perspective")
    head = lambda t: (F.when(own(t), F.lit(f"{OPEN}assistant\n")).when(t["speaker"].isin(*narrators), F.lit(f"{OPEN}system\n"))
                       .otherwise(F.concat(F.lit(f"{OPEN}user name="), t["speaker"], F.lit("\n"))))
    tail = F.lit(f"{CLOSE}\n")
    pieces = F.transform("turns", lambda t: F.struct(own(t).alias("own"), head(t).alias("head"), F.concat(t["said"], tail).alias("body")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done, piece):
        begin = done["at"] + F.char_length(piece["head"])
        end = begin + F.char_length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (parts.join(views, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("pieces", pieces)
                 .select("conv_id", "perspective", "part", F.size("turns").alias("n_turns"),
                         F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
                         F.aggregate("pieces", start, step)["spans"].alias("mask")))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return speaker_perspectives(read_table(spark, data_dir, "conversations"))
