"""Chat formatting: one dialogue, rendered once for each of its participants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>\n"


def _harmless(text: Column) -> Column:
    """The text without anything that could be read as a mark: every mark starts with <|, which gets a space within."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _header(speaker: Column, perspective: Column, is_system: Column) -> Column:
    name = _harmless(F.regexp_replace(speaker, r"[\r\n]+", " "))  # a line end would end the header
    role = (
        F.when(is_system, F.lit("system"))
        .when(speaker == perspective, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), name), F.lit(""))))
    )
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speakers: tuple[str, ...] = ("system",),
    turns_per_part: int = 256,
) -> DataFrame:
    """A row per dialogue, participant and part: conv_id, perspective, part, n_turns, text, trained.

    Every speaker but the system ones is a participant. In its own rendering it is the assistant, the
    others are users with their names, and `trained` lists the spans (start, length, in characters of
    `text`) that it said, end marks included: the loss mask.

    Turns are ordered by turn number; those of one number by speaker and text. Exact copies of a turn
    count once. A part holds the turns of `turns_per_part` successive numbers, so that no dialogue has to
    fit into one row: most have part 0 only, and the texts of the parts in order make up the whole.

    A turn without speaker is an unnamed user's, one without text is empty, and one without number comes
    first, in part 0. A dialogue without participants gives one row without perspective or trained spans.
    Turns without dialogue id are a dialogue each. No text or name can hold a
    mark: `<|` becomes `< |` in them, and line ends in names become spaces.
    """
    conv, number, speaker = F.col(conv_col), F.col(turn_col), F.col(speaker_col).cast("string")
    text = _harmless(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rows = turns.select(
        conv.alias("conv"),
        F.when(conv.isNull(), F.xxhash64(number, speaker, text)).otherwise(0).alias("lone"),
        F.coalesce(F.floor(number / turns_per_part), F.lit(0)).cast("long").alias("part"),
        F.struct(number.alias("number"), speaker.alias("speaker"), text.alias("text")).alias("turn"),
    )
    is_person = F.col("turn.speaker").isNotNull() & ~F.col("turn.speaker").isin(*system_speakers)
    people = rows.where(is_person).select("conv", "lone", F.col("turn.speaker").alias("perspective")).distinct()
    parts = rows.groupBy("conv", "lone", "part").agg(F.array_sort(F.collect_set("turn")).alias("turns"))
    same = F.col("p.conv").eqNullSafe(F.col("q.conv")) & (F.col("p.lone") == F.col("q.lone"))
    seen = parts.alias("p").join(people.alias("q"), same, "left").select("p.*", "q.perspective")

    who = F.col("perspective")
    is_system = lambda t: F.coalesce(t["speaker"].isin(*system_speakers), F.lit(False))
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            _header(t["speaker"], who, is_system(t)).alias("head"),
            F.concat(t["text"], F.lit(CLOSE)).alias("body"),
            F.coalesce((t["speaker"] == who) & ~is_system(t), F.lit(False)).alias("own"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(
        "pieces",
        start,
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(
                p["own"],
                F.concat(done["spans"], F.array(F.struct((done["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length")))),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return seen.withColumn("pieces", pieces).select(
        F.col("conv").alias(conv_col),
        "perspective",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        spans.alias("trained"),
    )
