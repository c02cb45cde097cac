"""Threshold metrics against brute-force definitions on random tied scores, and
their invariances (partitioning, monotone transforms, negation)."""

import random
from fractions import Fraction

import pytest

from scorewatch.operators import binary as B


def brute(rows):
    P = sum(1 for _, y in rows if y == 1)
    N = len(rows) - P
    scores = sorted({s for s, _ in rows}, reverse=True)
    tp = fp = 0
    pts = []
    for s in scores:
        tp += sum(1 for x, y in rows if x == s and y == 1)
        fp += sum(1 for x, y in rows if x == s and y != 1)
        pts.append((s, tp, fp))
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    if P == 0:
        auroc = 0.0
    elif N == 0:
        auroc = 1.0
    else:
        auroc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (P * N)
    if P == 0:
        aupr = 0.0
    else:
        prev_r, prev_p = 0.0, pts[0][1] / (pts[0][1] + pts[0][2])
        aupr = 0.0
        for _, t, f in pts:
            r, p = t / P, t / (t + f)
            aupr += (r - prev_r) * (p + prev_p) / 2
            prev_r, prev_p = r, p
    best_f1 = max(pts, key=lambda q: (Fraction(2 * q[1], q[1] + q[2] + P), -q[0]))
    end = (Fraction(0), 0, 0.0, None)
    cands = [(Fraction(t, max(P, 1)) * (1 if P else 0) - Fraction(f, max(N, 1)) * (1 if N else 0),
              1, -s, s) for s, t, f in pts]
    best_ks = max(cands + [end], key=lambda c: (c[0], c[1], c[2]))
    return {"auroc": auroc, "aupr": aupr,
            "max_f1": float(Fraction(2 * best_f1[1], best_f1[1] + best_f1[2] + P)),
            "max_f1_threshold": best_f1[0],
            "max_ks": float(best_ks[0]), "max_ks_threshold": best_ks[3]}


def _summary(spark, rows, parts=3, ranges=4):
    df = spark.createDataFrame([("m", s, y) for s, y in rows], "model string, score double, label int")
    tc = B.threshold_counts(df.repartition(parts), ["model"], ranges=ranges)
    return B.binary_summary(tc, ["model"]).first()


@pytest.mark.parametrize("seed", range(6))
def test_summary_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(1, 60)
    rate = rnd.choice([0.0, 0.1, 0.5, 1.0, 0.3])
    rows = [(rnd.randint(0, 12) / 12, int(rnd.random() < rate)) for _ in range(n)]
    got = _summary(spark, rows, parts=rnd.randint(1, 5), ranges=rnd.choice([1, 3, 8]))
    want = brute(rows)
    for k in ("auroc", "aupr", "max_f1", "max_ks"):
        assert got[k] == pytest.approx(want[k], abs=1e-12), k
    assert got["max_f1_threshold"] == want["max_f1_threshold"]
    assert got["max_ks_threshold"] == want["max_ks_threshold"]


def test_invariances(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 30) / 30, int(rnd.random() < 0.4)) for _ in range(80)]
    base = _summary(spark, rows, parts=1, ranges=1)
    assert _summary(spark, rows, parts=7, ranges=16)["auroc"] == pytest.approx(base["auroc"], abs=1e-15)
    squashed = [(s ** 3 + 2.0, y) for s, y in rows]  # strictly increasing transform
    assert _summary(spark, squashed)["auroc"] == pytest.approx(base["auroc"], abs=1e-12)
    negated = [(-s, y) for s, y in rows]
    assert _summary(spark, negated)["auroc"] == pytest.approx(1 - base["auroc"], abs=1e-12)


def test_negative_zero_is_one_threshold(spark):
    df = spark.createDataFrame([("m", -0.0, 1), ("m", 0.0, 0)], "model string, score double, label int")
    tc = B.threshold_counts(df, ["model"], ranges=1).collect()
    assert len(tc) == 1 and tc[0]["threshold"] == 0.0 and tc[0]["p"] == 1 and tc[0]["n"] == 1
    assert B.area_under_roc(df, ["model"], ranges=1).first()["auroc"] == 0.5


def test_null_and_nan_pairs_are_left_out(spark):
    df = spark.createDataFrame([("m", 0.9, 1), ("m", None, 1), ("m", float("nan"), 0),
                                ("m", 0.2, None), ("m", 0.1, 0)],
                               "model string, score double, label int")
    got = B.area_under_roc(df, ["model"], ranges=1).first()
    assert (got["positives"], got["negatives"], got["auroc"]) == (1, 1, 1.0)
