"""Exact threshold metrics for binary scores: counts, curves, areas and arg-max points.

Every distinct score is a threshold and a row is predicted positive when
``score >= threshold``. ``threshold_counts`` builds the cumulative confusion
counts once (an aggregation by score, then the distributed running totals of
``operators.ordered``); every curve and summary here is a projection or one
grouped aggregation of that table, so a report computes the counts once.

Definitions (P, N the group's positives and negatives; tp, fp the running sums
in descending score order; p, n the counts at one score):

* TPR = tp/P, FPR = fp/N (0 when the denominator is 0); precision tp/(tp+fp);
  F1 = 2tp/(tp+fp+P).
* ROC curve: (0,0), one point per threshold, then (1,1).
* AUROC = sum n(2tp-p) / (2PN): ties earn half credit; 0 when P = 0, 1 when N = 0.
* PR curve starts at recall 0 with the first threshold's precision; AUPR is the
  trapezoid area under it (not average precision); 0 when P = 0.
* max F1: ratios compared exactly, lowest threshold on ties.
* max KS: one-sided tpr - fpr compared exactly as tp*max(N,1) - fp*max(P,1); the
  end points count with gap 0; a real threshold beats an end point, then the
  lowest threshold wins; an end-point win is reported as (1, 1) with no threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import exact_ratio, normalized_score
from scorewatch.operators.ordered import cut_points, running_totals
from scorewatch.session import materialize

COUNT_COLUMNS = ("threshold", "p", "n", "tp", "fp", "total_p", "total_n")


def labelled_scores(df: DataFrame, score: str = "score", label: str = "label",
                    by: Sequence[str] = ()) -> DataFrame:
    """(by..., score, pos) for rows usable in metrics.

    Rows with a null or NaN score or a null label are left out; a label is
    positive when it equals 1.
    """
    s = normalized_score(score)
    lab = F.col(label)
    return (df.select(*by, s.alias("score"), lab.alias("_label"))
            .where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("_label").isNotNull())
            .select(*by, "score", (F.col("_label") == 1).cast("long").alias("pos")))


def threshold_counts(df: DataFrame, by: Sequence[str] = (), score: str = "score",
                     label: str = "label", ranges: int | None = None) -> DataFrame:
    """Cumulative confusion counts at every distinct score, per ``by`` group.

    Columns: by..., threshold, p, n, tp, fp, total_p, total_n, point (1-based rank
    in descending score order) and thresholds (distinct scores in the group).
    ``ranges`` sets how many score ranges share the ordered scan (the session's
    shuffle partitions unless given); 1 keeps one
    window per group, which is right when every group is small (for example one
    group per file). With several ranges the per-score table is checkpointed
    once and the cut points are quantiles of the distinct scores, so every range
    holds about the same number of thresholds.
    """
    by = list(by)
    pairs = labelled_scores(df, score, label, by)
    per_score = pairs.groupBy(*by, "score").agg(
        F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("n"))
    if ranges == 1:
        return counts_from_totals(per_score, by, cuts=[])
    # The per-score table feeds two passes (cut points, then the running totals):
    # write it once so the rows upstream (scans, scoring) are computed once.
    per_score = materialize(per_score)
    return counts_from_totals(per_score, by, cuts=cut_points(per_score, "score", ranges))


def counts_from_totals(per_score: DataFrame, by: Sequence[str] = (),
                       cuts: Sequence[float] | None = None,
                       ranges: int | None = None) -> DataFrame:
    """``threshold_counts`` from already aggregated (by..., score, p, n) rows, one
    row per distinct score in each group (for example a running count table)."""
    by = list(by)
    run = running_totals(per_score, by, "score", ["p", "n"], descending=True,
                         cuts=cuts, ranges=ranges)
    return run.select(
        *by,
        F.col("score").alias("threshold"),
        "p", "n",
        F.col("cum_p").alias("tp"),
        F.col("cum_n").alias("fp"),
        "total_p", "total_n",
        F.col("position").alias("point"),
        F.col("group_rows").alias("thresholds"),
    )


def _rate(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _fpr() -> Column:
    return _rate(F.col("fp"), F.col("total_n"))


def _tpr() -> Column:
    return _rate(F.col("tp"), F.col("total_p"))


def _precision() -> Column:
    return F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")


def roc_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points per group: point 0 = (0,0), points 1..k the thresholds in
    descending order, point k+1 = (1,1) even when it repeats point k.

    The end points come from the first and last threshold rows in the same pass,
    with no extra aggregation or union.
    """
    by = list(by)
    typ = "struct<point:int,threshold:double,fpr:double,tpr:double>"
    pt = F.struct(F.col("point").cast("int").alias("point"), F.col("threshold"),
                  _fpr().alias("fpr"), _tpr().alias("tpr"))
    start = F.when(F.col("point") == 1, F.struct(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    stop = F.when(F.col("point") == F.col("thresholds"), F.struct(
        (F.col("thresholds") + 1).cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")))
    arr = F.filter(F.array(pt.cast(typ), start.cast(typ), stop.cast(typ)),
                   lambda x: x.isNotNull())
    return counts.select(*by, F.inline(arr))


def ks_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points with the signed gap ks = tpr - fpr."""
    return roc_curve(counts, by).withColumn("ks", F.col("tpr") - F.col("fpr"))


def f1_by_threshold(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 at every threshold (no end points)."""
    by = list(by)
    return counts.select(
        *by, "threshold",
        _precision().alias("precision"),
        _tpr().alias("recall"),
        (2.0 * F.col("tp").cast("double")
         / (F.col("tp") + F.col("fp") + F.col("total_p")).cast("double")).alias("f1"),
    )


def pr_curve(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """PR points per group: point 0 has recall 0 and the precision of the highest
    threshold (not 1); points 1..k follow the thresholds; no closing point."""
    by = list(by)
    typ = "struct<point:int,threshold:double,recall:double,precision:double>"
    pt = F.struct(F.col("point").cast("int").alias("point"), F.col("threshold"),
                  _tpr().alias("recall"), _precision().alias("precision"))
    start = F.when(F.col("point") == 1, F.struct(
        F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), _precision().alias("precision")))
    arr = F.filter(F.array(pt.cast(typ), start.cast(typ)), lambda x: x.isNotNull())
    return counts.select(*by, F.inline(arr))


def _auroc_term() -> Column:
    # n * (2tp - p): a negative at this score beats tp - p positives and ties p.
    two_tp_minus_p = (2 * F.col("tp") - F.col("p")).cast("decimal(38,0)")
    return F.col("n").cast("decimal(38,0)") * two_tp_minus_p


def _aupr_term() -> Column:
    prev_den = F.col("tp") + F.col("fp") - F.col("p") - F.col("n")
    prev = F.when(prev_den == 0, _precision()).otherwise(
        (F.col("tp") - F.col("p")).cast("double") / prev_den.cast("double"))
    return F.when(F.col("total_p") == 0, F.lit(0.0)).otherwise(
        (F.col("p").cast("double") / F.col("total_p").cast("double"))
        * (_precision() + prev) / 2.0)


def _f1_candidate() -> Column:
    num = 2 * F.col("tp")
    den = F.col("tp") + F.col("fp") + F.col("total_p")
    return F.struct(
        exact_ratio(num, den).alias("key"),
        (-F.col("threshold")).alias("neg_threshold"),
        (num.cast("double") / den.cast("double")).alias("f1"),
        F.col("threshold").alias("threshold"),
    )


def _ks_candidate() -> Column:
    gap = (F.col("tp").cast("decimal(38,0)")
           * F.greatest(F.col("total_n"), F.lit(1)).cast("decimal(38,0)")
           - F.col("fp").cast("decimal(38,0)")
           * F.greatest(F.col("total_p"), F.lit(1)).cast("decimal(38,0)"))
    return F.struct(
        gap.alias("key"),
        F.lit(1).alias("real"),
        (-F.col("threshold")).alias("neg_threshold"),
        (_tpr() - _fpr()).alias("ks"),
        _fpr().alias("fpr"),
        _tpr().alias("tpr"),
        F.col("threshold").alias("threshold"),
    )


def _ks_end_point() -> Column:
    return F.struct(
        F.lit(0).cast("decimal(38,0)").alias("key"),
        F.lit(0).alias("real"),
        F.lit(0.0).alias("neg_threshold"),
        F.lit(0.0).alias("ks"),
        F.lit(1.0).alias("fpr"),
        F.lit(1.0).alias("tpr"),
        F.lit(None).cast("double").alias("threshold"),
    )


def binary_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with every summary metric, from one aggregation of the counts.

    Columns: by..., positives, negatives, auroc, aupr, max_f1, max_f1_threshold,
    max_ks, max_ks_fpr, max_ks_tpr, max_ks_threshold.
    """
    by = list(by)
    agg = counts.groupBy(*by).agg(
        F.max("total_p").alias("positives"),
        F.max("total_n").alias("negatives"),
        F.sum(_auroc_term()).alias("_u2"),
        F.sum(_aupr_term()).alias("aupr"),
        F.max(_f1_candidate()).alias("_f1"),
        F.max(_ks_candidate()).alias("_ks"),
    )
    ks = F.greatest(F.col("_ks"), _ks_end_point())
    P = F.col("positives")
    N = F.col("negatives")
    auroc = (F.when(P == 0, F.lit(0.0)).when(N == 0, F.lit(1.0))
             .otherwise(F.col("_u2").cast("double")
                        / (2.0 * P.cast("double") * N.cast("double"))))
    return agg.select(
        *by, "positives", "negatives",
        auroc.alias("auroc"),
        F.col("aupr"),
        F.col("_f1.f1").alias("max_f1"),
        F.col("_f1.threshold").alias("max_f1_threshold"),
        ks["ks"].alias("max_ks"),
        ks["fpr"].alias("max_ks_fpr"),
        ks["tpr"].alias("max_ks_tpr"),
        ks["threshold"].alias("max_ks_threshold"),
    )


def metric_rows(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a summary into (by..., metric, value, threshold) rows:
    auroc and aupr with null threshold, max_f1 and max_ks with theirs."""
    by = list(by)
    typ = "struct<metric:string,value:double,threshold:double>"
    none = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("auroc").alias("metric"), F.col("auroc").alias("value"),
                 none.alias("threshold")).cast(typ),
        F.struct(F.lit("aupr").alias("metric"), F.col("aupr").alias("value"),
                 none.alias("threshold")).cast(typ),
        F.struct(F.lit("max_f1").alias("metric"), F.col("max_f1").alias("value"),
                 F.col("max_f1_threshold").alias("threshold")).cast(typ),
        F.struct(F.lit("max_ks").alias("metric"), F.col("max_ks").alias("value"),
                 F.col("max_ks_threshold").alias("threshold")).cast(typ),
    )
    return summary.select(*by, F.inline(rows))


def area_under_roc(df: DataFrame, by: Sequence[str] = (), score: str = "score",
                   label: str = "label", ranges: int | None = None) -> DataFrame:
    """(by..., auroc, positives, negatives) straight from score/label rows.

    Only the area is needed, so no running order is required beyond the per-score
    counts; this goes through ``threshold_counts`` to share its tie handling.
    """
    counts = threshold_counts(df, by, score, label, ranges)
    return binary_summary(counts, by).select(*by, "auroc", "positives", "negatives")


def auroc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., positives, negatives, auroc) from threshold counts in one light
    aggregation, with a null AUROC for groups that lack one of the classes (a
    monitoring convention: a one-class batch has no meaningful area)."""
    by = list(by)
    agg = counts.groupBy(*by).agg(
        F.max("total_p").alias("positives"),
        F.max("total_n").alias("negatives"),
        F.sum(_auroc_term()).alias("_u2"))
    P = F.col("positives")
    N = F.col("negatives")
    return agg.select(
        *by, "positives", "negatives",
        F.when((P == 0) | (N == 0), F.lit(None).cast("double")).otherwise(
            F.col("_u2").cast("double") / (2.0 * P.cast("double") * N.cast("double")))
        .alias("auroc"))


def binned_scores(df: DataFrame, score: str = "score", bins: int = 1000) -> DataFrame:
    """Replace the score with its fixed bin floor(score * bins) clipped to 0..bins-1."""
    b = F.floor(F.col(score).cast("double") * F.lit(float(bins)))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    return df.withColumn(score, F.when(F.col(score).isNull() | F.isnan(score), F.lit(None))
                         .otherwise(b).cast("double"))


def binned_error_bound(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """sum_b p_b n_b / (2PN) per group over binned counts; 0 when P or N is 0."""
    by = list(by)
    agg = counts.groupBy(*by).agg(
        F.sum(F.col("p").cast("decimal(38,0)") * F.col("n").cast("decimal(38,0)")).alias("_pn"),
        F.max("total_p").alias("positives"), F.max("total_n").alias("negatives"))
    P = F.col("positives")
    N = F.col("negatives")
    return agg.select(*by, F.when((P == 0) | (N == 0), F.lit(0.0)).otherwise(
        F.col("_pn").cast("double") / (2.0 * P.cast("double") * N.cast("double"))
    ).alias("error_bound"), "positives", "negatives")
