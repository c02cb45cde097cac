"""Multi-party dialogues rendered once from each speaker's point of view.

Training on only one side of a dialogue wastes the other sides. Here every
speaker takes the assistant's place in turn: the same dialogue is rendered with
that speaker as assistant, all others as named users, and the character spans
that the assistant wrote (the only ones that count for the loss).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.llm.common import keep, read_table

START, END = "<|im_start|>", "<|im_end|>"


def _in_parts(said: DataFrame, narrator: str, turns_per_part: int) -> DataFrame:
    """``conv, alone, part, turns, speakers`` of long dialogues. Turns are counted in slices of
    their order, so that no task holds a whole dialogue."""
    order = ["last", "at", "who", "said"]
    sliced = keep(said.distinct().repartitionByRange("conv", "alone", *order)
                  .withColumn("slice", F.spark_partition_id()))
    dialogue = [F.col("conv"), F.col("alone")]
    before = Window.partitionBy(*dialogue).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(*dialogue, "slice").agg(F.count("*").alias("n")).select(
        F.col("conv").alias("c"), F.col("alone").alias("a"), F.col("slice").alias("s"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = sliced.withColumn("rank", F.row_number().over(Window.partitionBy(*dialogue, "slice").orderBy(*order)) - 1)
    placed = ranked.join(sizes, F.col("conv").eqNullSafe(F.col("c")) & F.col("alone").eqNullSafe(F.col("a"))
                         & (F.col("slice") == F.col("s"))).select(
        *dialogue, *order, F.floor((F.col("rank") + F.col("before")) / turns_per_part).alias("part"))
    turn = F.struct(*order)
    parts = placed.groupBy(*dialogue, "part").agg(F.collect_list(turn).alias("own"))
    shared = placed.groupBy(F.col("conv").alias("c"), F.col("alone").alias("a")).agg(
        F.collect_list(F.when(F.col("who") == narrator, F.struct("part", turn.alias("turn")))).alias("told"),
        F.collect_set("who").alias("speakers"))
    told = F.transform(F.filter("told", lambda t: t["part"] < F.col("part")), lambda t: t["turn"])
    return parts.join(shared, F.col("conv").eqNullSafe(F.col("c")) & F.col("alone").eqNullSafe(F.col("a"))).select(
        *dialogue, "part", F.array_sort(F.concat(told, "own")).alias("turns"), "speakers")


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                        speaker: str = "role", text: str = "text", narrator: str = "system",
                        turns_per_part: int | None = None) -> DataFrame:
    """One row per conversation (part) and speaker: ``conversation, part, perspective,
    text, loss_spans, n_turns, n_loss_chars``.

    ``loss_spans`` are ``[start, end)`` character offsets into ``text``: what the
    speaker said with the closing marker, so that the model learns to stop. Turns by
    ``narrator`` are context for everybody and no perspective of their own.

    A turn that arrives twice (equal in all four columns) is rendered once; several
    texts under one turn number follow each other by speaker and text. Turns without a
    number come last. Dialogues stay whole, unless ``turns_per_part`` asks for a cut after every
    so many turns. Each part then begins with the narrator's earlier turns and is rendered for all speakers of the dialogue,
    also for those silent in it. A null text is empty. A turn without a speaker is said by an
    unnamed user and gets no perspective; a dialogue with no named speaker gives no
    row. Turns without a conversation belong to one conversation per text. Markers
    inside a text are defused by a space. Other columns are ignored.
    """
    def defused(column):
        return F.replace(F.col(column).cast("string"), F.lit("<|im_"), F.lit("<| im_"))

    said = turns.select(
        F.col(conversation).alias("conv"),
        F.col(order).isNull().alias("last"),
        F.coalesce(F.col(order).cast("long"), F.lit(0)).alias("at"),
        F.coalesce(F.translate(defused(speaker), "\n", " "), F.lit("")).alias("who"),
        F.coalesce(defused(text), F.lit("")).alias("said"))
    said = said.withColumn("alone", F.when(F.col("conv").isNull(), F.xxhash64("said")))
    same = F.col("conv").eqNullSafe(F.col("c")) & F.col("alone").eqNullSafe(F.col("a"))
    any_long = False
    if turns_per_part:
        long = keep(said.groupBy(F.col("conv").alias("c"), F.col("alone").alias("a")).count()
                    .where(F.col("count") > turns_per_part))
        any_long = not long.isEmpty()
    short = said.join(long, same, "left_anti") if any_long else said
    dialogues = short.groupBy("conv", "alone").agg(
        F.array_sort(F.collect_set(F.struct("last", "at", "who", "said"))).alias("turns")).select(
        "conv", "alone", F.lit(0).cast("long").alias("part"), "turns",
        F.transform("turns", lambda t: t["who"]).alias("speakers"))
    if any_long:
        dialogues = dialogues.unionByName(_in_parts(said.join(long, same, "left_semi"), narrator, turns_per_part))
    speakers = F.array_except("speakers", F.array(F.lit(""), F.lit(narrator)))
    seen = dialogues.select("conv", "part", "turns", F.explode(F.array_sort(speakers)).alias("me"))

    def head(turn):
        return (F.when(turn["who"] == F.col("me"), F.lit(f"{START}assistant\n"))
                .when(turn["who"] == narrator, F.lit(f"{START}system\n"))
                .when(turn["who"] == "", F.lit(f"{START}user\n"))
                .otherwise(F.concat(F.lit(f"{START}user name="), turn["who"], F.lit("\n"))))

    pieces = seen.withColumn("pieces", F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["said"], F.lit(END)).alias("body"),
        (t["who"] == F.col("me")).alias("mine"))))
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).cast("long").alias("at"),
                 F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"]) + 1).alias("at"),
            F.when(p["mine"], F.array_append(a["spans"], F.struct(
                (a["at"] + F.length(p["head"])).alias("start"),
                (a["at"] + F.length(p["head"]) + F.length(p["body"])).alias("end"))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return pieces.select(
        F.col("conv").alias(conversation), "part", F.col("me").alias("perspective"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))),
                     "").alias("text"),
        spans.alias("loss_spans"), F.size("turns").alias("n_turns"),
    ).withColumn("n_loss_chars", F.aggregate(
        "loss_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, once from the point of view of each speaker in it."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
