"""Jobs over the score log table ``predictions``.

Each function takes the session and the folder holding the tables and returns
the report as a DataFrame. All metric jobs first collapse replayed micro-batches
and drop pairs without a label or a usable score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import binary as B
from scorewatch.operators import score_log as L
from scorewatch.operators.calibration import calibrated_steps
from scorewatch.sources.tables import read_table

LOG_COLUMNS = ("batch_id", "model", "id", "target", "probability", "prediction", "scored_at")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = L.metric_pairs(_log(spark, tables_dir))
    return B.threshold_counts(pairs, ["model"])


def collapse_replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score log with each micro-batch's replayed copies removed."""
    return L.collapse_replayed_batches(_log(spark, tables_dir)).select(*LOG_COLUMNS)


def score_label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged score as (model, batch_id, score, label), replays kept."""
    return L.score_label_pairs(_log(spark, tables_dir))


def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, cumulative confusion counts at every distinct logged score."""
    return _counts(spark, tables_dir).select("model", *B.COUNT_COLUMNS)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the ROC curve with both end points."""
    return B.roc_curve(_counts(spark, tables_dir), ["model"]).select(
        "model", "point", "threshold", "fpr", "tpr")


def ks_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, ROC points with the signed gap tpr - fpr."""
    return B.ks_curve(_counts(spark, tables_dir), ["model"]).select(
        "model", "point", "threshold", "fpr", "tpr", "ks")


def f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, precision, recall and F1 at every distinct score."""
    return B.f1_by_threshold(_counts(spark, tables_dir), ["model"]).select(
        "model", "threshold", "precision", "recall", "f1")


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the precision-recall curve from recall 0."""
    return B.pr_curve(_counts(spark, tables_dir), ["model"]).select(
        "model", "point", "threshold", "recall", "precision")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.binary_summary(_counts(spark, tables_dir), ["model"])


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the exact AUROC of the logged scores with class counts."""
    return _summary(spark, tables_dir).select("model", "auroc", "positives", "negatives")


def area_under_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the trapezoid area under the precision-recall curve."""
    return _summary(spark, tables_dir).select("model", "aupr")


def max_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the largest F1 and the lowest threshold reaching it."""
    return _summary(spark, tables_dir).select(
        "model", F.col("max_f1").alias("f1"), F.col("max_f1_threshold").alias("threshold"))


def max_ks_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the largest one-sided KS gap and its ROC point."""
    return _summary(spark, tables_dir).select(
        "model", F.col("max_ks").alias("ks"), F.col("max_ks_fpr").alias("fpr"),
        F.col("max_ks_tpr").alias("tpr"), F.col("max_ks_threshold").alias("threshold"))


def prediction_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUROC, AUPR, max F1 and max KS per logged model, from one set of counts."""
    return B.metric_rows(_summary(spark, tables_dir), ["model"])


def calibrate_logged_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a score means: per model, the observed share of positives for each range of scores, by
    the best non-decreasing fit. Scores of different models become comparable."""
    return calibrated_steps(L.metric_pairs(_log(spark, tables_dir)), ["model"])


def auroc_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUROC of each model within each micro-batch; null when a class is missing."""
    log = _log(spark, tables_dir)
    keys = L.collapse_replayed_batches(log).select("batch_id", "model").distinct()
    pairs = L.metric_pairs(log, ["batch_id"])
    counts = B.threshold_counts(pairs, ["batch_id", "model"])
    per = B.auroc_from_counts(counts, ["batch_id", "model"])
    return (keys.join(per, ["batch_id", "model"], "left")
            .select("batch_id", "model",
                    F.coalesce("positives", F.lit(0)).alias("positives"),
                    F.coalesce("negatives", F.lit(0)).alias("negatives"),
                    "auroc"))


def running_auroc_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running AUROC of each model over all batches up to each batch number."""
    log = _log(spark, tables_dir)
    keys = L.collapse_replayed_batches(log).select("batch_id", "model").distinct()
    pairs = L.metric_pairs(log, ["batch_id"])
    return L.running_auroc(pairs, keys, "batch_id").select(
        "batch_id", "model", "positives", "negatives", "auroc")


def daily_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUROC, AUPR, max F1 and max KS of every model per UTC day of scoring."""
    log = L.collapse_replayed_batches(_log(spark, tables_dir)).withColumn(
        "day", L.utc_day("scored_at"))
    pairs = log.select(
        "model", "day",
        F.try_element_at("probability", F.lit(2)).cast("double").alias("score"),
        F.col("target").alias("label"))
    counts = B.threshold_counts(pairs, ["model", "day"])
    return B.binary_summary(counts, ["model", "day"]).select(
        "model", "day", "positives", "negatives", "auroc", "aupr", "max_f1",
        "max_f1_threshold", "max_ks", "max_ks_threshold")


def _binned_counts(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    pairs = B.binned_scores(L.metric_pairs(_log(spark, tables_dir)), "score", bins)
    # At most ``bins`` rows per model: one window each is all the order needs.
    return B.threshold_counts(pairs, ["model"], ranges=1)


def approx_auroc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, AUROC from 1,000 fixed score bins with its guaranteed error bound.

    At most 1,000 thresholds per model exist after binning, so the state is
    bounded whatever the number of scores.
    """
    counts = _binned_counts(spark, tables_dir)
    summary = B.binary_summary(counts, ["model"]).select("model", "auroc")
    bound = B.binned_error_bound(counts, ["model"])
    return summary.join(bound, "model").select(
        "model", "auroc", "error_bound", "positives", "negatives")


def approx_roc_curve_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, a ROC curve with at most 1,002 points from 1,000 fixed score bins."""
    counts = _binned_counts(spark, tables_dir)
    return B.roc_curve(counts, ["model"]).select(
        "model", "point", F.col("threshold").cast("int").alias("bin"), "fpr", "tpr")



def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and UTC day: scored rows and the population stability index of
    the day's scores (ten bins) against the model's first day, to spot drift in
    incoming data without waiting for labels."""
    return L.score_drift(_log(spark, tables_dir)).select("model", "day", "rows", "psi")

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, lists 1-based) over the same tables, used by the
# tests to check the jobs above.
# ---------------------------------------------------------------------------

_LOG_CTES = """
first_write AS (
  SELECT batch_id, model, min(scored_at) AS first_at FROM predictions GROUP BY batch_id, model),
collapsed AS (
  SELECT p.* FROM predictions p JOIN first_write f
    ON p.batch_id = f.batch_id AND p.model = f.model AND p.scored_at = f.first_at),
pairs AS (
  SELECT model, batch_id, scored_at,
         CASE WHEN probability[2] = 0 THEN 0.0 ELSE CAST(probability[2] AS DOUBLE) END AS score,
         CASE WHEN target = 1 THEN 1 ELSE 0 END AS pos
  FROM collapsed
  WHERE target IS NOT NULL AND probability IS NOT NULL AND probability[2] IS NOT NULL
    AND NOT isnan(probability[2]))"""

_COUNTS_CTES = _LOG_CTES + """,
per_score AS (
  SELECT model, score, sum(pos) AS p, sum(1 - pos) AS n FROM pairs GROUP BY model, score),
counts AS (
  SELECT model, score AS threshold, CAST(p AS BIGINT) AS p, CAST(n AS BIGINT) AS n,
    CAST(sum(p) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS tp,
    CAST(sum(n) OVER (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS fp,
    CAST(sum(p) OVER (PARTITION BY model) AS BIGINT) AS total_p,
    CAST(sum(n) OVER (PARTITION BY model) AS BIGINT) AS total_n,
    CAST(row_number() OVER (PARTITION BY model ORDER BY score DESC) AS INTEGER) AS point,
    CAST(count(*) OVER (PARTITION BY model) AS INTEGER) AS k
  FROM per_score),
rates AS (
  SELECT *, CASE WHEN total_n = 0 THEN 0.0 ELSE fp / total_n END AS fpr,
            CASE WHEN total_p = 0 THEN 0.0 ELSE tp / total_p END AS tpr,
            tp / (tp + fp) AS prec,
            2.0 * tp / (tp + fp + total_p) AS f1
  FROM counts)"""

THRESHOLD_COUNTS_SQL = "WITH" + _COUNTS_CTES + """
SELECT model, threshold, p, n, tp, fp, total_p, total_n FROM counts"""

# At each score s, the largest over a <= s of the smallest over b >= s of the share of positives
# from a to b.
CALIBRATE_LOGGED_SCORES_SQL = "WITH" + _COUNTS_CTES + """,
spans AS (
  SELECT a.model, a.threshold AS a, b.threshold AS b, b.p, b.n,
         (a.tp - b.tp + b.p) / (a.tp + a.fp - b.tp - b.fp + b.p + b.n) AS share
  FROM counts a JOIN counts b ON b.model = a.model AND b.threshold >= a.threshold),
least AS (
  SELECT model, b AS s, p, n, min(share) OVER (
    PARTITION BY model, a ORDER BY b ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS share
  FROM spans),
fit AS (SELECT model, s, any_value(p) AS p, any_value(n) AS n, round(max(share), 12) AS g FROM least GROUP BY model, s)
SELECT model, min(s) AS score_from, max(s) AS score_to, CAST(sum(p + n) AS BIGINT) AS pairs,
       CAST(sum(p) AS BIGINT) AS positives, sum(p) / sum(p + n) AS calibrated
FROM fit GROUP BY model, g"""

ROC_CURVE_SQL = "WITH" + _COUNTS_CTES + """
SELECT model, point, threshold, fpr, tpr FROM rates
UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM rates WHERE point = 1
UNION ALL SELECT model, k + 1, NULL, 1.0, 1.0 FROM rates WHERE point = k"""

KS_CURVE_SQL = "WITH" + _COUNTS_CTES + """
SELECT model, point, threshold, fpr, tpr, tpr - fpr AS ks FROM rates
UNION ALL SELECT model, 0, NULL, 0.0, 0.0, 0.0 FROM rates WHERE point = 1
UNION ALL SELECT model, k + 1, NULL, 1.0, 1.0, 0.0 FROM rates WHERE point = k"""

F1_BY_THRESHOLD_SQL = "WITH" + _COUNTS_CTES + """
SELECT model, threshold, prec AS precision, tpr AS recall, f1 FROM rates"""

PR_CURVE_SQL = "WITH" + _COUNTS_CTES + """
SELECT model, point, threshold, tpr AS recall, prec AS precision FROM rates
UNION ALL SELECT model, 0, NULL, 0.0, prec FROM rates WHERE point = 1"""

_SUMMARY_CTES = _COUNTS_CTES + """,
areas AS (
  SELECT model, max(total_p) AS positives, max(total_n) AS negatives,
    CASE WHEN max(total_p) = 0 THEN 0.0 WHEN max(total_n) = 0 THEN 1.0
         ELSE CAST(sum(CAST(n AS HUGEINT) * (2 * tp - p)) AS DOUBLE)
              / (2.0 * max(total_p) * max(total_n)) END AS auroc,
    CASE WHEN max(total_p) = 0 THEN 0.0
         ELSE sum(p / total_p * (prec + CASE WHEN tp + fp - p - n = 0 THEN prec
                                             ELSE (tp - p) / (tp + fp - p - n) END) / 2) END AS aupr
  FROM rates GROUP BY model),
f1_best AS (
  SELECT model, f1, threshold FROM (
    SELECT model, f1, threshold,
           row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold ASC) AS r
    FROM rates) WHERE r = 1),
ks_points AS (
  SELECT model, CAST(tp AS HUGEINT) * greatest(total_n, 1) - CAST(fp AS HUGEINT) * greatest(total_p, 1) AS gap,
         1 AS real_point, tpr - fpr AS ks, fpr, tpr, threshold FROM rates
  UNION ALL SELECT DISTINCT model, 0, 0, 0.0, 1.0, 1.0, NULL FROM rates),
ks_best AS (
  SELECT model, ks, fpr, tpr, threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY model
                                 ORDER BY gap DESC, real_point DESC, threshold ASC) AS r
    FROM ks_points) WHERE r = 1)"""

AREA_UNDER_ROC_SQL = "WITH" + _SUMMARY_CTES + """
SELECT model, auroc, positives, negatives FROM areas"""

AREA_UNDER_PR_SQL = "WITH" + _SUMMARY_CTES + """
SELECT model, aupr FROM areas"""

MAX_F1_THRESHOLD_SQL = "WITH" + _SUMMARY_CTES + """
SELECT model, f1, threshold FROM f1_best"""

MAX_KS_THRESHOLD_SQL = "WITH" + _SUMMARY_CTES + """
SELECT model, ks, fpr, tpr, threshold FROM ks_best"""

PREDICTION_METRIC_REPORT_SQL = "WITH" + _SUMMARY_CTES + """
SELECT model, 'auroc' AS metric, auroc AS value, CAST(NULL AS DOUBLE) AS threshold FROM areas
UNION ALL SELECT model, 'aupr', aupr, NULL FROM areas
UNION ALL SELECT model, 'max_f1', f1, threshold FROM f1_best
UNION ALL SELECT model, 'max_ks', ks, threshold FROM ks_best"""

COLLAPSE_REPLAYED_BATCHES_SQL = "WITH" + _LOG_CTES + """
SELECT batch_id, model, id, target, probability, prediction, scored_at FROM collapsed"""

SCORE_LABEL_PAIRS_SQL = """
SELECT model, batch_id, CAST(probability[2] AS DOUBLE) AS score, CAST(target AS DOUBLE) AS label
FROM predictions WHERE probability IS NOT NULL"""

_BATCH_AREAS = """
batch_scores AS (
  SELECT model, batch_id, score, sum(pos) AS p, sum(1 - pos) AS n
  FROM pairs GROUP BY model, batch_id, score),
batch_counts AS (
  SELECT *, sum(p) OVER (PARTITION BY model, batch_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
            sum(p) OVER (PARTITION BY model, batch_id) AS tot_p,
            sum(n) OVER (PARTITION BY model, batch_id) AS tot_n
  FROM batch_scores),
batch_areas AS (
  SELECT model, batch_id, CAST(max(tot_p) AS BIGINT) AS positives, CAST(max(tot_n) AS BIGINT) AS negatives,
         CASE WHEN max(tot_p) = 0 OR max(tot_n) = 0 THEN NULL
              ELSE CAST(sum(n * (2 * tp - p)) AS DOUBLE) / (2.0 * max(tot_p) * max(tot_n)) END AS auroc
  FROM batch_counts GROUP BY model, batch_id)"""

AUROC_BY_BATCH_SQL = "WITH" + _LOG_CTES + "," + _BATCH_AREAS + """
SELECT k.batch_id, k.model, coalesce(a.positives, 0) AS positives,
       coalesce(a.negatives, 0) AS negatives, a.auroc
FROM (SELECT DISTINCT batch_id, model FROM collapsed) k
LEFT JOIN batch_areas a ON a.batch_id = k.batch_id AND a.model = k.model"""

RUNNING_AUROC_BY_BATCH_SQL = "WITH" + _LOG_CTES + """,
keys AS (SELECT DISTINCT batch_id, model FROM collapsed),
upto AS (
  SELECT k.batch_id AS upto_batch, k.model, q.score, sum(q.pos) AS p, sum(1 - q.pos) AS n
  FROM keys k JOIN pairs q ON q.model = k.model AND q.batch_id <= k.batch_id
  GROUP BY k.batch_id, k.model, q.score),
upto_counts AS (
  SELECT *, sum(p) OVER (PARTITION BY model, upto_batch ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
            sum(p) OVER (PARTITION BY model, upto_batch) AS tot_p,
            sum(n) OVER (PARTITION BY model, upto_batch) AS tot_n
  FROM upto),
areas AS (
  SELECT model, upto_batch, max(tot_p) AS positives, max(tot_n) AS negatives,
         CASE WHEN max(tot_p) = 0 OR max(tot_n) = 0 THEN NULL
              ELSE CAST(sum(n * (2 * tp - p)) AS DOUBLE) / (2.0 * max(tot_p) * max(tot_n)) END AS auroc
  FROM upto_counts GROUP BY model, upto_batch)
SELECT k.batch_id, k.model, CAST(coalesce(a.positives, 0) AS BIGINT) AS positives,
       CAST(coalesce(a.negatives, 0) AS BIGINT) AS negatives, a.auroc
FROM keys k LEFT JOIN areas a ON a.upto_batch = k.batch_id AND a.model = k.model"""

DAILY_METRIC_REPORT_SQL = "WITH" + _LOG_CTES.replace(
    "SELECT model, batch_id, scored_at,",
    "SELECT model, batch_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,") + """,
per_score AS (SELECT model, day, score, sum(pos) AS p, sum(1 - pos) AS n FROM pairs GROUP BY ALL),
counts AS (
  SELECT *, score AS threshold, sum(p) OVER w AS tp, sum(n) OVER w AS fp,
            sum(p) OVER (PARTITION BY model, day) AS total_p,
            sum(n) OVER (PARTITION BY model, day) AS total_n
  FROM per_score WINDOW w AS (PARTITION BY model, day ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
rates AS (
  SELECT *, CASE WHEN total_n = 0 THEN 0.0 ELSE fp / total_n END AS fpr,
            CASE WHEN total_p = 0 THEN 0.0 ELSE tp / total_p END AS tpr,
            tp / (tp + fp) AS prec, 2.0 * tp / (tp + fp + total_p) AS f1 FROM counts),
areas AS (
  SELECT model, day, CAST(max(total_p) AS BIGINT) AS positives, CAST(max(total_n) AS BIGINT) AS negatives,
    CASE WHEN max(total_p) = 0 THEN 0.0 WHEN max(total_n) = 0 THEN 1.0
         ELSE CAST(sum(n * (2 * tp - p)) AS DOUBLE) / (2.0 * max(total_p) * max(total_n)) END AS auroc,
    CASE WHEN max(total_p) = 0 THEN 0.0
         ELSE sum(p / total_p * (prec + CASE WHEN tp + fp - p - n = 0 THEN prec
                                             ELSE (tp - p) / (tp + fp - p - n) END) / 2) END AS aupr
  FROM rates GROUP BY model, day),
f1_best AS (
  SELECT * FROM (SELECT model, day, f1, threshold, row_number() OVER (
    PARTITION BY model, day ORDER BY f1 DESC, threshold ASC) AS r FROM rates) WHERE r = 1),
ks_points AS (
  SELECT model, day, CAST(tp AS HUGEINT) * greatest(total_n, 1) - CAST(fp AS HUGEINT) * greatest(total_p, 1) AS gap,
         1 AS real_point, tpr - fpr AS ks, threshold FROM rates
  UNION ALL SELECT DISTINCT model, day, 0, 0, 0.0, NULL FROM rates),
ks_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY model, day ORDER BY gap DESC, real_point DESC, threshold ASC) AS r FROM ks_points) WHERE r = 1)
SELECT a.model, a.day, a.positives, a.negatives, a.auroc, a.aupr, f.f1 AS max_f1,
       f.threshold AS max_f1_threshold, k.ks AS max_ks, k.threshold AS max_ks_threshold
FROM areas a JOIN f1_best f USING (model, day) JOIN ks_best k USING (model, day)"""

_BINNED_CTES = _LOG_CTES + """,
binned AS (
  SELECT model, CAST(least(greatest(floor(score * 1000), 0), 999) AS INTEGER) AS bin,
         sum(pos) AS p, sum(1 - pos) AS n FROM pairs GROUP BY ALL),
bcounts AS (
  SELECT *, sum(p) OVER w AS tp, sum(n) OVER w AS fp,
         sum(p) OVER (PARTITION BY model) AS total_p, sum(n) OVER (PARTITION BY model) AS total_n,
         CAST(row_number() OVER (PARTITION BY model ORDER BY bin DESC) AS INTEGER) AS point,
         CAST(count(*) OVER (PARTITION BY model) AS INTEGER) AS k
  FROM binned WINDOW w AS (PARTITION BY model ORDER BY bin DESC ROWS UNBOUNDED PRECEDING))"""

APPROX_AUROC_BINNED_SQL = "WITH" + _BINNED_CTES + """
SELECT model,
  CASE WHEN max(total_p) = 0 THEN 0.0 WHEN max(total_n) = 0 THEN 1.0
       ELSE CAST(sum(n * (2 * tp - p)) AS DOUBLE) / (2.0 * max(total_p) * max(total_n)) END AS auroc,
  CASE WHEN max(total_p) = 0 OR max(total_n) = 0 THEN 0.0
       ELSE CAST(sum(p * n) AS DOUBLE) / (2.0 * max(total_p) * max(total_n)) END AS error_bound,
  CAST(max(total_p) AS BIGINT) AS positives, CAST(max(total_n) AS BIGINT) AS negatives
FROM bcounts GROUP BY model"""

APPROX_ROC_CURVE_BINNED_SQL = "WITH" + _BINNED_CTES + """
SELECT model, point, bin, CASE WHEN total_n = 0 THEN 0.0 ELSE fp / total_n END AS fpr,
       CASE WHEN total_p = 0 THEN 0.0 ELSE tp / total_p END AS tpr FROM bcounts
UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM bcounts WHERE point = 1
UNION ALL SELECT model, k + 1, NULL, 1.0, 1.0 FROM bcounts WHERE point = k"""


SCORE_DRIFT_BY_DAY_SQL = "WITH" + _LOG_CTES.replace(
    "WHERE target IS NOT NULL AND probability IS NOT NULL", "WHERE probability IS NOT NULL").replace(
    "SELECT model, batch_id, scored_at,",
    "SELECT model, batch_id, CAST(timezone('UTC', scored_at) AS DATE) AS day,") + """,
binned AS (
  SELECT model, day, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS bin, count(*) AS n
  FROM pairs GROUP BY ALL),
days AS (SELECT DISTINCT model, day FROM binned),
grid AS (
  SELECT d.model, d.day, r.bin, coalesce(b.n, 0) AS n
  FROM days d, range(10) r(bin)
  LEFT JOIN binned b ON b.model = d.model AND b.day = d.day AND b.bin = r.bin),
shares AS (
  SELECT *, greatest(n / sum(n) OVER (PARTITION BY model, day), 0.0001) AS share,
         min(day) OVER (PARTITION BY model) AS first_day FROM grid),
base AS (SELECT model, bin, share AS base FROM shares WHERE day = first_day)
SELECT s.model, s.day, CAST(sum(s.n) AS BIGINT) AS rows,
       sum((s.share - b.base) * ln(s.share / b.base)) AS psi
FROM shares s JOIN base b ON b.model = s.model AND b.bin = s.bin
GROUP BY s.model, s.day"""
