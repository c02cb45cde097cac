"""Explaining scores, calibrating them, and comparing models on the same observations."""

import random
import re
from fractions import Fraction
from statistics import variance

import pytest

from scorewatch import FEATURES
from scorewatch.operators.calibration import calibrated_steps
from scorewatch.operators.comparison import auroc_gains
from scorewatch.plans import models as M
from scorewatch.plans import score_log, serving
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_explanations_match_reference_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(M.explain_forest_scores(spark, tables), tables, M.EXPLAIN_FOREST_SCORES_SQL)


@pytest.mark.parametrize("model", ["forest_v3", "forest_v4"])
def test_contributions_add_up_and_are_credited_by_name(spark, small_tables, model):
    rows = M.explain_forest_scores(spark, small_tables, model).collect()
    assert rows and len({r["base"] for r in rows}) == 1
    for r in rows:
        assert r["base"] + sum(r[f"contribution{i}"] for i in range(1, 6)) == pytest.approx(r["score"], abs=1e-9)
    # forest_v4 reads feature2 before feature1; what it splits on first must move with feature1's column.
    scores = {tuple(r[c] for c in FEATURES): r["score"]
              for r in M.score_readings_wide(spark, small_tables).withColumnRenamed(f"{model}_score", "score").collect()}
    assert all(scores[tuple(r[c] for c in FEATURES)] == pytest.approx(r["score"], abs=1e-12) for r in rows)


def best_fit(pairs):
    """{score: value} of the best non-decreasing fit, by its min-max formula on exact fractions."""
    scores = sorted({s for s, _ in pairs})

    def share(a, b):
        inside = [y for s, y in pairs if a <= s <= b]
        return Fraction(sum(inside), len(inside))
    return {s: max(min(share(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


@pytest.mark.parametrize("ranges", [1, 3, 20])
def test_calibration_is_the_best_non_decreasing_fit(spark, ranges):
    r = random.Random(ranges)
    groups = {g: [(r.randrange(25) / 25, int(r.random() < 0.3 + 0.02 * i)) for i in range(60)] for g in ("a", "b")}
    groups["example"] = [(.1, 0), (.2, 1), (.3, 0), (.4, 1)]
    groups["one"] = [(0.5, 1)]
    groups["falling"] = [(i / 9, int(i < 4)) for i in range(9)]
    rows = [(g, s, y) for g, pairs in groups.items() for s, y in pairs] + [("a", None, 1), ("a", float("nan"), 1), ("a", .1, None)]
    df = spark.createDataFrame(rows, "g string, score double, label int").repartition(5)
    got = {}
    for x in calibrated_steps(df, ["g"], ranges=ranges).collect():
        got.setdefault(x["g"], []).append(x)
    for g, pairs in groups.items():
        steps = {}
        for s, value in best_fit(pairs).items():
            steps.setdefault(value, []).append(s)
        expected = [(min(s), max(s), sum(x in s for x, _ in pairs), sum(y for x, y in pairs if x in s), float(v))
                    for v, s in sorted(steps.items())]
        assert [tuple(x)[1:] for x in sorted(got[g], key=lambda x: x["score_from"])] == expected
    assert calibrated_steps(df.where("g = 'one'"), ranges=ranges).first()["pairs"] == 1
    assert calibrated_steps(df.limit(0), ["g"], ranges=ranges).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_calibrated_log_matches_reference_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(score_log.calibrate_logged_scores(spark, tables), tables, score_log.CALIBRATE_LOGGED_SCORES_SQL)


def test_gains_and_errors_match_all_pairs(spark):
    r, rows = random.Random(8), []
    for g, n in (("a", 40), ("b", 25), ("few", 3), ("single", 1)):
        for i in range(n):
            pos = i % 3 == 0
            rows.append((g, i, int(pos), *[round(r.random() * .7 + .3 * pos, 1) for _ in range(3)]))
    df = spark.createDataFrame(rows, "g string, unit int, label int, served double, x double, y double").repartition(3)
    got = {(x["g"], x["scorer"]): x for x in auroc_gains(df, ["g"], "unit", "label", "served", ["x", "y"]).collect()}
    assert len(got) == 8

    def shares(mine, others):
        return [sum((m > o) + (m == o) / 2 for o in others) / len(others) for m in mine]
    for (g, scorer), x in got.items():
        own = [row for row in rows if row[0] == g]
        pos, neg = [[row[3:] for row in own if row[2] == side] for side in (1, 0)]
        assert (x["rows"], x["positives"], x["negatives"]) == (len(own), len(pos), len(neg))
        if len(pos) < 2 or len(neg) < 2:
            assert x["std_error"] is None
            continue
        k = 1 if scorer == "x" else 2
        v, w = [[[a - b for a, b in zip(shares([m[k] for m in mine], [o[k] for o in others]),
                                        shares([m[0] for m in mine], [o[0] for o in others]))]
                 for mine, others in ((pos, neg), (neg, pos))][i] for i in (0, 1)]
        assert x["gain"] == pytest.approx(sum(v) / len(v), abs=1e-12)
        assert x["std_error"] == pytest.approx((variance(v) / len(v) + variance(w) / len(w)) ** .5, abs=1e-12)


def test_observations_meet_before_their_places_are_summed_up(spark, capsys):
    """A sum where no two rows belong together would hold each of them in a task's memory."""
    df = spark.createDataFrame([("a", 1, 1, .5, .6), ("a", 2, 0, .4, .7)], "g string, unit int, label int, served double, x double")
    auroc_gains(df, ["g"], "unit", "label", "served", ["x"]).explain(extended=True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert re.search(r"Aggregate \[g#\d+, unit#\d+, pos#\d+\].*\n.*RepartitionByExpression \[g#\d+, unit#\d+, pos#\d+\]", plan)


def test_backtest_matches_reference_sql(spark, small_tables):
    """Trees are summed in another order there, so that equal forest scores may differ in the last
    digit and no longer tie."""
    columns, expected = duckdb_rows(small_tables, serving.BACKTEST_FROZEN_MODELS_SQL)
    report = serving.backtest_frozen_models(spark, small_tables)
    assert report.columns == columns
    got = sorted(map(tuple, report.collect()))
    assert [r[:5] for r in got] == [r[:5] for r in sorted(expected)] and len(got) == 12
    for mine, theirs in zip(got, sorted(expected)):
        assert mine[5:] == pytest.approx(theirs[5:], abs=1e-3)
        assert mine[7] == mine[5] - mine[6]
