"""Comparing two rankings of the same labelled observations.

The AUROC of a score is the mean, over the positives, of the share of negatives that each
outscores. Two scores of the same observations are not independent, so the error of the
difference of their AUROCs comes from the differences of those shares, row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import normalized_score
from scorewatch.operators.binary import binary_summary, threshold_counts
from scorewatch.session import materialize


def auroc_gains(rows: DataFrame, by: Sequence[str], unit: str, label: str, reference: str,
                scores: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``by..., scorer, rows, positives, negatives, auroc, reference_auroc, gain, std_error``, one
    row per ``by`` group and each of ``scores``, compared with the score ``reference``.

    Each row of ``rows`` is one observation, known by ``unit`` within its group, with a label and
    no missing score. ``std_error`` is that of ``gain``, the difference of the two AUROCs; it is
    null when a class has fewer than two rows.
    """
    by, names = list(by), [reference, *scores]
    positive = (F.col(label) == 1).alias("pos")
    long = materialize(rows.select(*by, F.col(unit).alias("unit"), positive, F.inline(F.array(*[
        F.struct(F.lit(i).alias("scorer"), normalized_score(c).alias("score")) for i, c in enumerate(names)]))))
    group = [*by, "scorer"]
    counts = materialize(threshold_counts(long.withColumn("label", F.col("pos").cast("int")), group, ranges=ranges))

    # How much of the other class a row's score leaves behind, ties counting half.
    behind = F.try_divide(
        F.when(F.col("pos"), F.col("total_n") - F.col("fp") + F.col("n") / 2).otherwise(F.col("tp") - F.col("p") / 2),
        F.when(F.col("pos"), F.col("total_n")).otherwise(F.col("total_p")))
    # Brought together by observation first: where the join leaves them, hardly two belong together,
    # so summing up there would only hold every row in memory.
    placed = long.join(counts.withColumnRenamed("threshold", "score"), [*group, "score"]).select(
        *by, "unit", "pos", "scorer", behind.alias("share")).repartition(*by, "unit", "pos")

    def of(scorer: int) -> Column:
        return F.max(F.when(F.col("scorer") == scorer, F.col("share")))
    wide = placed.groupBy(*by, "unit", "pos").agg(*[of(i).alias(f"share{i}") for i in range(len(names))])

    def variance(i: int, positives: bool) -> Column:
        gap = F.col(f"share{i}") - F.col("share0")
        side = F.col("pos") == positives
        return F.try_divide(F.var_samp(F.when(side, gap)), F.count(F.when(side, gap)))
    errors = wide.groupBy(*by).agg(*[
        F.sqrt(variance(i, True) + variance(i, False)).alias(f"error{i}") for i in range(1, len(names))])
    errors = errors.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).alias("scorer"), F.col(f"error{i}").alias("std_error")) for i in range(1, len(names))])))
    areas = binary_summary(counts, group).select(*group, "positives", "negatives", "auroc")
    known = areas.where("scorer = 0").select(*by, F.col("auroc").alias("reference_auroc"))
    name = F.get(F.array(*[F.lit(c) for c in names]), F.col("scorer"))
    return areas.where("scorer > 0").join(known, by).join(errors, group, "left").select(
        *by, name.alias("scorer"), (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "negatives",
        "auroc", "reference_auroc", (F.col("auroc") - F.col("reference_auroc")).alias("gain"), "std_error")
