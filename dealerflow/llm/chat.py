"""Dialogues rendered from every speaker's point of view.

For each participant the dialogue is written with that speaker as the assistant and
everyone else as a named user.  Only the assistant's own words, with the mark that ends
them, are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Closes every turn; the assistant learns to write it.
END = "<|end|>"


def _header(speaker: Column, viewer: Column, system: str) -> Column:
    """A turn's first line; marks inside a speaker's name are broken, so that no name can end it."""
    name = F.replace(F.replace(speaker, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))
    return (F.when(speaker == system, F.lit("<|system|>\n")).when(speaker == viewer, F.lit("<|assistant|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), F.coalesce(name, F.lit("unknown")), F.lit("|>\n"))))


def rotate_turns(turns: DataFrame, system: str = "system") -> DataFrame:
    """One row for each turn and each participant of its dialogue.

    Needs conv_id, turn, role (the speaker) and text.  Columns: conv_id, viewer (the
    participant who is the assistant), turn, speaker, header, body and train (whether
    the body is the assistant's).  Turns by ``system`` stay instructions for everyone.
    A turn without speaker is an unknown user's; a null text is empty; marks inside a
    text are broken by a backslash.  Repeated rows count once, and rows without conv_id
    belong to no dialogue.  A dialogue without a named speaker has no rows.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.col("role").alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<\\|")).alias("words")).distinct()
    viewers = turns.where((F.col("role") != system) & F.col("conv_id").isNotNull()).select(
        F.col("conv_id").alias("in_conv"), F.col("role").alias("viewer")).distinct()
    return said.join(viewers, F.col("conv_id") == F.col("in_conv")).select(
        "conv_id", "viewer", "turn", "speaker", _header(F.col("speaker"), F.col("viewer"), system).alias("header"),
        F.concat("words", F.lit(END)).alias("body"), F.coalesce(F.col("speaker") == F.col("viewer"), F.lit(False)).alias("train"))


def in_parts(rotated: DataFrame, system: str, part_turns: int, lead_turns: int) -> DataFrame:
    """``rotated`` with each turn in its part and, as an unmarked lead, in later ones.

    Adds part and new (whether the turn is there for the first time).
    """
    keys = ["conv_id", "viewer", "stretch"]
    rows = rotated.withColumn("stretch", F.floor(F.col("turn") / part_turns))
    # Turns are ranked by stretch, then inside it, so that a long dialogue is ranked by many tasks.
    sums = rows.groupBy(*[F.col(key).alias(f"of_{key}") for key in keys]).agg(F.count("turn").alias("n"))
    whole = Window.partitionBy("of_conv_id", "of_viewer")
    earlier = whole.orderBy("of_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("all", F.sum("n").over(whole))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("turn", "speaker", "body")) - 1
    rows = rows.withColumn("rank", rank).join(sums, [F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in keys])
    rank = F.col("rank") + F.col("before")
    own, last = F.floor(rank / part_turns), F.floor((F.col("all") - 1) / part_turns)
    until = F.when(F.col("speaker") == system, F.when(own == 0, last).otherwise(F.least(last, own + 1))).otherwise(
        F.least(last, F.floor((rank + lead_turns) / part_turns), own + 1))
    parts = F.when(F.col("turn").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(own, until))
    return rows.select(*rotated.columns, F.posexplode(parts).alias("later", "part")).withColumn("new", F.col("later") == 0).drop("later")


def rotated_dialogues(turns: DataFrame, system: str = "system", part_turns: int = 64, lead_turns: int = 8) -> DataFrame:
    """One training text for each participant and each part of a dialogue.

    Every ``part_turns`` turns make a part, so that a dialogue of any length is rendered
    by many tasks.  Later parts begin with the turns by ``system`` in the dialogue's first part and
    in the part before, and with the last ``lead_turns`` turns before them, so all texts together grow
    in proportion to the turns.  None of these turns is marked for training again.
    Columns: conv_id, viewer, part (null where turns have no number), n_turns (without
    repeated ones), text and train_spans: start and end, in code points, of the
    stretches to train on.  Turns follow their number, then speaker and text; those
    without number come first.  Inputs are those of ``rotate_turns``.
    """
    rotated = in_parts(rotate_turns(turns, system), system, part_turns, lead_turns).withColumn("train", F.col("train") & F.col("new"))
    pieces = rotated.groupBy("conv_id", "viewer", "part").agg(
        F.count_if("new").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "body", "header", "train"))).alias("turns"))
    texts = F.transform("turns", lambda t: F.concat(t["header"], t["body"], F.lit("\n")))
    sizes = F.transform("turns", lambda t: F.struct(
        F.length(t["header"]).cast("long").alias("header"), F.length(t["body"]).cast("long").alias("body"), t["train"].alias("train")))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def add(done: Column, size: Column) -> Column:
        start = done["at"] + size["header"]
        span = F.struct(start.alias("start"), (start + size["body"]).alias("end"))
        return F.struct((start + size["body"] + 1).alias("at"),
                        F.when(size["train"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return pieces.select("conv_id", "viewer", "part", F.col("n_turns").cast("int").alias("n_turns"), F.concat_ws("", texts).alias("text"),
                         F.aggregate(sizes, none, add, lambda done: done["spans"]).alias("train_spans"))
