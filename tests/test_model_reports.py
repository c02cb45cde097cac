"""Reports over all saved models: what must hold between them."""

import pytest
from pyspark.sql import functions as F

from scorewatch.operators import score_log as L
from scorewatch.plans import models as M


@pytest.fixture(scope="module")
def long_scores(spark, small_tables):
    return M.score_readings_long(spark, small_tables).cache()


def test_catalogue_knows_which_models_can_be_loaded(spark, small_tables):
    rows = {r["model"]: r for r in M.saved_model_catalog(spark, small_tables).collect()}
    assert not rows["forest_v2"]["loadable"] and rows["forest_v2"]["param_rows"] == 0
    assert rows["sentinel_v3"]["k"] == 5
    assert all(r["loadable"] == (r["param_rows"] > 0) for r in rows.values())


def test_every_export_agrees_with_its_parameters(spark, small_tables):
    rows = M.export_frozen_models(spark, small_tables).collect()
    loadable = M.saved_model_catalog(spark, small_tables).where("loadable")
    assert {r["model"] for r in rows} == {r["model"] for r in loadable.collect()}
    assert all(r["agrees"] for r in rows)


def test_long_scores_are_the_wide_ones(spark, small_tables, long_scores):
    wide = M.score_readings_wide(spark, small_tables)
    names = [c.removesuffix("_score") for c in wide.columns if c.endswith("_score")]
    sums = wide.agg(*[F.sum(f"{n}_score").alias(n) for n in names]).first()
    clusters = {r["sentinel_v3_cluster"]: r["count"] for r in wide.groupBy("sentinel_v3_cluster").count().collect()}
    by_model = {r["model"]: r["s"] for r in long_scores.groupBy("model").agg(F.sum("score").alias("s")).collect()}
    assert {n: pytest.approx(sums[n]) for n in names} == {n: by_model[n] for n in names}
    assert clusters == {r["cluster"]: r["count"] for r in
                        long_scores.where("model = 'sentinel_v3'").groupBy("cluster").count().collect()}


def test_reports_match_a_direct_count_of_pairs(spark, small_tables, long_scores):
    report = {(r["model"], r["metric"]): r["value"]
              for r in M.classifier_metric_report(spark, small_tables).collect()}
    alone = {r["metric"]: r["value"] for r in M.forest_metric_report(spark, small_tables).collect()}
    assert alone == {metric: value for (model, metric), value in report.items() if model == M.FOREST}
    for model in {m for m, _ in report}:
        rows = long_scores.where((F.col("model") == model) & F.col("target").isNotNull()).collect()
        pos = [r["score"] for r in rows if r["target"] == 1]
        neg = [r["score"] for r in rows if r["target"] != 1]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert report[model, "auroc"] == pytest.approx(wins / len(pos) / len(neg), abs=1e-9)


def test_drift_is_zero_on_the_first_day_and_grows_with_the_shift(spark):
    # Invented log: the second day repeats the first, the third scores everything high.
    days = {"2026-10-01": [0.05, 0.15, 0.95, 0.25], "2026-10-02": [0.05, 0.15, 0.95, 0.25],
            "2026-10-03": [0.95, 0.95, 0.95, 0.95]}
    rows = [(i, "m", [1 - s, s], day) for i, (day, scores) in enumerate(days.items()) for s in scores]
    log = spark.createDataFrame(rows, "batch_id long, model string, probability array<double>, day string").select(
        "batch_id", "model", "probability", F.to_timestamp("day").alias("scored_at"))
    psi = [r["psi"] for r in L.score_drift(log).orderBy("day").collect()]
    assert psi[:2] == [0, 0] and psi[2] > 1


@pytest.mark.parametrize("report", [M.rescore_saved_assembled_models, M.rescore_saved_bare_models])
def test_rescoring_reads_the_scored_rows_not_the_input_again(spark, small_tables, report):
    metrics = report(spark, small_tables)
    assert not [f for f in metrics.inputFiles() if "readings" in f]
    whole = {r["model"]: r["value"] for r in M.classifier_metric_report(spark, small_tables)
             .where("metric = 'auroc'").collect()}
    found = {(r["model"], r["metric"]): r["value"] for r in metrics.collect()}
    assert all(value == whole[model] for (model, metric), value in found.items() if metric == "auroc")
    assert found[M.SENTINEL, "silhouette"] == pytest.approx(
        M.silhouette_frozen_clusters(spark, small_tables).first()["silhouette"], abs=1e-9)


def test_versions_change_from_the_one_before(spark, small_tables):
    rows = M.holdout_metric_report_by_model_version(spark, small_tables).collect()
    plain = {(r["model"], r["metric"]): (r["value"], r["threshold"])
             for r in M.holdout_metric_report(spark, small_tables).collect()}
    assert {(r["model"], r["metric"]): (r["value"], r["threshold"]) for r in rows} == plain
    by_version = {(r["kind"], r["version"], r["metric"]): r for r in rows}
    assert {v for _, v, _ in by_version} == {1, 2}
    for (kind, version, metric), r in by_version.items():
        if version == 1:
            assert r["change"] is None
        else:
            before = by_version[kind, version - 1, metric]
            assert before["saved_at"] <= r["saved_at"] and r["change"] == r["value"] - before["value"]
    assert M.holdout_metric_report_by_model_version(spark, small_tables, "2000-01-01").count() == 0
