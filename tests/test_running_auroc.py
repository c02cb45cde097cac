"""Running AUROC over batches against a brute-force recomputation per batch."""

import random

import pytest

from scorewatch.operators import score_log as L


def _brute(rows):
    out = {}
    for model in {r[0] for r in rows}:
        for b in sorted({r[1] for r in rows if r[0] == model}):
            sel = [r for r in rows if r[0] == model and r[1] <= b and r[3] is not None]
            pos = [r[2] for r in sel if r[3] == 1]
            neg = [r[2] for r in sel if r[3] != 1]
            if not pos or not neg:
                out[(model, b)] = (len(pos), len(neg), None)
                continue
            wins = sum((x > y) + 0.5 * (x == y) for x in pos for y in neg)
            out[(model, b)] = (len(pos), len(neg), wins / (len(pos) * len(neg)))
    return out


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_running_auroc_matches_brute_force(spark, ranges):
    rnd = random.Random(ranges)
    rows = []
    for model in ("a", "b"):
        for batch in range(12):
            for _ in range(rnd.randint(0, 9)):
                label = None if rnd.random() < 0.05 else int(rnd.random() < 0.3)
                rows.append((model, batch, round(rnd.random(), 1), label))
    df = spark.createDataFrame(rows, "model string, batch_id long, score double, label int")
    keys = df.select("model", "batch_id").distinct()
    got = {(r["model"], r["batch_id"]): (r["positives"], r["negatives"], r["auroc"])
           for r in L.running_auroc(df, keys, ranges=ranges).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for k, (p, n, a) in want.items():
        assert got[k][:2] == (p, n)
        assert (got[k][2] is None) == (a is None)
        if a is not None:
            assert got[k][2] == pytest.approx(a, abs=1e-12)
