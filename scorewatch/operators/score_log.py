"""Maintenance and evaluation of a log of model scores written by scoring jobs.

A log row is (batch_id, model, id, target, probability, prediction, scored_at).
Scoring jobs write at least once, so a micro-batch may appear twice with a later
``scored_at``; ``collapse_replayed_batches`` keeps each (batch_id, model)'s first
write. Pairs for metrics are (score = probability[1], label = target).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import normalized_score
from scorewatch.operators.binary import labelled_scores
from scorewatch.operators.ordered import running_totals
from scorewatch.session import materialize

WRITE_KEY = ("batch_id", "model")


def collapse_replayed_batches(log: DataFrame) -> DataFrame:
    """Keep, for each (batch_id, model), only the rows of its earliest write.

    The earliest ``scored_at`` per key is a partial (map-side) aggregation; the log
    is then semi-joined on (batch_id, model, scored_at). The key table is far
    smaller than the log; adaptive execution broadcasts it when its measured size
    allows and otherwise uses a sort-merge join that splits skewed keys.
    Idempotent: the output collapses to itself.
    """
    first = log.groupBy(*WRITE_KEY).agg(F.min("scored_at").alias("scored_at"))
    return log.join(first, on=[*WRITE_KEY, "scored_at"], how="left_semi")


def score_label_pairs(log: DataFrame) -> DataFrame:
    """(model, batch_id, score, label): class-1 probability and the target as double.

    Rows with a null probability are dropped; replays and repeats are kept.
    """
    return (log.where(F.col("probability").isNotNull())
            .select("model", "batch_id",
                    F.try_element_at("probability", F.lit(2)).cast("double").alias("score"),
                    F.col("target").cast("double").alias("label")))


def metric_pairs(log: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Collapsed log rows as (model, *extra, score, label) for threshold metrics."""
    collapsed = collapse_replayed_batches(log)
    return collapsed.select(
        "model", *extra,
        normalized_score(F.try_element_at("probability", F.lit(2))).alias("score"),
        F.col("target").alias("label"))


def utc_day(ts_col: str):
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------------------
# Running AUROC over an ordered sequence of batches
# ---------------------------------------------------------------------------

def _completed_pairs(points: DataFrame, ranges: int | None) -> DataFrame:
    """(model, batch_id, d2, tied): twice the credit of the pairs that each batch completes, and how
    many of them tie.

    A pair of a positive and a negative is complete with the later batch of the two; it
    earns 1 if the positive has the higher score and 1/2 if they tie. Scores are replaced by
    their ranks. Two different ranks first part at one bit, where the higher has a 1: so per
    bit and common leading bits, positives with a 1 meet negatives with a 0. Running counts
    over the batches do that for all pairs at once, and a window holds a row per batch.
    """
    ranks = running_totals(points.select("model", "score").distinct(), ["model"], "score", [],
                           ranges=ranges)
    ranked = points.join(ranks.select("model", "score", F.col("position").alias("r"),
                                      F.length(F.bin("group_rows")).alias("bits")), ["model", "score"])
    # Bit -1 stands for ties: equal ranks, and half the credit.
    split = ranked.select("model", "batch_id", "r", "p", "n", F.explode(
        F.sequence(F.lit(-1), F.col("bits") - 1)).alias("bit"))
    upper = F.call_function("shiftright", "r", F.greatest("bit", F.lit(0))) % 2
    tie = F.col("bit") < 0
    met = (split.select("model", "batch_id", "bit",
                        F.call_function("shiftright", "r", F.col("bit") + 1).alias("lead"),
                        F.when(tie | (upper == 1), F.col("p")).otherwise(0).alias("hi"),
                        F.when(tie | (upper == 0), F.col("n")).otherwise(0).alias("lo"))
           .where("hi > 0 OR lo > 0")
           .groupBy("model", "bit", "lead", "batch_id").agg(F.sum("hi").alias("hi"), F.sum("lo").alias("lo")))
    upto = Window.partitionBy("model", "bit", "lead").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hi, lo = F.col("hi").cast("double"), F.col("lo").cast("double")
    credit = lo * (F.sum(hi).over(upto) - hi) + hi * F.sum(lo).over(upto)
    return met.select("model", "batch_id", "bit", credit.alias("credit")).groupBy("model", "batch_id").agg(
        F.sum(F.when(tie, 1.0).otherwise(2.0) * F.col("credit")).alias("d2"),
        F.sum(F.when(tie, F.col("credit")).otherwise(0.0)).alias("tied"))


def running_auroc(pairs: DataFrame, keys: DataFrame, order: str = "batch_id",
                  ranges: int | None = None) -> DataFrame:
    """Exact AUROC of each model over all its pairs with ``order`` <= each key's.

    ``pairs``: (model, <order>, score, label); ``keys``: the (model, <order>) rows
    to report (all batches, also those without pairs). Output: model, <order>,
    positives, negatives (cumulative) and auroc (null while a class is missing).
    """
    labelled = labelled_scores(pairs.withColumnRenamed(order, "batch_id"), "score", "label",
                               ["model", "batch_id"])
    points = materialize(labelled.groupBy("model", "batch_id", "score")
                         .agg(F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("n")))
    return running_areas(points, keys.withColumnRenamed(order, "batch_id"), ranges).select(
        F.col("batch_id").alias(order), "model", "positives", "negatives", "auroc")


def running_areas(points: DataFrame, keys: DataFrame, ranges: int | None = None) -> DataFrame:
    """:func:`running_auroc` from class counts: ``points`` holds (model, batch_id, score, p, n), one row
    per score of a batch, and is read more than once.

    The area numerator grows by the pairs completed at each batch. ``error_bound`` is the part of the
    area that rests on ties: how far it may be off if the scores were binned.
    """
    completed = _completed_pairs(points, ranges)
    per_batch_counts = points.groupBy("model", "batch_id").agg(
        F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    per_batch = (keys.select("model", "batch_id").distinct()
                 .join(per_batch_counts, ["model", "batch_id"], "left")
                 .join(completed, ["model", "batch_id"], "left")
                 .select("model", "batch_id",
                         F.coalesce("bp", F.lit(0)).alias("bp"),
                         F.coalesce("bn", F.lit(0)).alias("bn"),
                         F.coalesce("d2", F.lit(0.0)).alias("d2"),
                         F.coalesce("tied", F.lit(0.0)).alias("tied")))
    # One row per (model, batch): small next to the log, and it feeds two passes.
    total = running_totals(materialize(per_batch), ["model"], "batch_id", ["bp", "bn", "d2", "tied"])
    P = F.col("cum_bp")
    N = F.col("cum_bn")

    def share(pairs: str):
        return F.when((P > 0) & (N > 0), F.col(pairs) / (2.0 * P.cast("double") * N.cast("double")))
    return total.select("batch_id", "model", P.alias("positives"), N.alias("negatives"),
                        share("cum_d2").alias("auroc"), share("cum_tied").alias("error_bound"))


# ---------------------------------------------------------------------------
# Score drift
# ---------------------------------------------------------------------------

def score_drift(log: DataFrame, bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Per model and UTC day: scored rows and the population stability index of
    the day's score distribution against the model's first day.

    Scores (class-1 probabilities of the collapsed log, labels not needed) fall
    in ``bins`` equal-width bins over [0, 1]; shares below ``floor`` are raised to
    it so empty bins stay finite. PSI = sum over bins of
    (share - base) * ln(share / base); 0 on the first day. Work: one aggregation
    by (model, day, bin) -- at most bins rows per model and day -- then small
    windows per model.
    """
    rows = collapse_replayed_batches(log).where(F.col("probability").isNotNull())
    score = F.try_element_at("probability", F.lit(2)).cast("double")
    b = F.least(F.greatest(F.floor(score * F.lit(float(bins))), F.lit(0)), F.lit(bins - 1))
    binned = (rows.select("model", utc_day("scored_at").alias("day"), score.alias("s"),
                          b.cast("int").alias("bin"))
              .where(F.col("s").isNotNull() & ~F.isnan("s")))
    counts = binned.groupBy("model", "day", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = (counts.select("model", "day").distinct()
            .select("model", "day", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
            .join(counts, ["model", "day", "bin"], "left").na.fill(0, ["n"]))
    day_total = F.sum("n").over(Window.partitionBy("model", "day"))
    share = F.greatest(F.col("n") / day_total, F.lit(floor))
    first = F.min("day").over(Window.partitionBy("model"))
    g = grid.select("model", "day", "bin", "n", share.alias("share"), first.alias("first_day"))
    base = g.where(F.col("day") == F.col("first_day")).select(
        "model", "bin", F.col("share").alias("base"))
    return (g.join(base, ["model", "bin"])
            .groupBy("model", "day")
            .agg(F.sum("n").alias("rows"),
                 F.sum((F.col("share") - F.col("base")) * F.log(F.col("share") / F.col("base")))
                 .alias("psi")))
