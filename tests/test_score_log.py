"""Score-log jobs against reference SQL in DuckDB, and metric edge cases."""

import pytest

from scorewatch.plans import score_log as S
from tests.oracle import assert_same

JOBS = [
    ("threshold_counts", S.threshold_counts, S.THRESHOLD_COUNTS_SQL),
    ("roc_curve", S.roc_curve, S.ROC_CURVE_SQL),
    ("ks_curve", S.ks_curve, S.KS_CURVE_SQL),
    ("f1_by_threshold", S.f1_by_threshold, S.F1_BY_THRESHOLD_SQL),
    ("pr_curve", S.pr_curve, S.PR_CURVE_SQL),
    ("area_under_roc", S.area_under_roc, S.AREA_UNDER_ROC_SQL),
    ("area_under_pr", S.area_under_pr, S.AREA_UNDER_PR_SQL),
    ("max_f1_threshold", S.max_f1_threshold, S.MAX_F1_THRESHOLD_SQL),
    ("max_ks_threshold", S.max_ks_threshold, S.MAX_KS_THRESHOLD_SQL),
    ("prediction_metric_report", S.prediction_metric_report, S.PREDICTION_METRIC_REPORT_SQL),
    ("collapse_replayed_batches", S.collapse_replayed_batches, S.COLLAPSE_REPLAYED_BATCHES_SQL),
    ("score_label_pairs", S.score_label_pairs, S.SCORE_LABEL_PAIRS_SQL),
    ("auroc_by_batch", S.auroc_by_batch, S.AUROC_BY_BATCH_SQL),
    ("running_auroc_by_batch", S.running_auroc_by_batch, S.RUNNING_AUROC_BY_BATCH_SQL),
    ("daily_metric_report", S.daily_metric_report, S.DAILY_METRIC_REPORT_SQL),
    ("approx_auroc_binned", S.approx_auroc_binned, S.APPROX_AUROC_BINNED_SQL),
    ("approx_roc_curve_binned", S.approx_roc_curve_binned, S.APPROX_ROC_CURVE_BINNED_SQL),
    ("score_drift_by_day", S.score_drift_by_day, S.SCORE_DRIFT_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same(job(spark, tables), tables, sql)
