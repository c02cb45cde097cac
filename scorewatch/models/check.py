"""Scoring straight from parameter rows, to confirm exported models.

An exported and reloaded Spark ML model must score exactly as its parameter rows
say. The check evaluates the parameters independently with NumPy inside
``mapInPandas``: trees are walked one level at a time for a whole Arrow batch of
rows (a comparison that cannot be made -- missing feature or threshold -- goes
right), networks are matrix products with logistic hidden units, and k-means is
an arg-min over squared distances. Only the parameters of each model travel
with the tasks (their size is checked); rows stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.session import ship_package


@dataclass
class ForestParams:
    feature: list   # per tree: feature index per node (-1 when missing)
    threshold: list  # per tree: threshold per node (NaN when missing)
    left: list
    right: list
    share0: list
    share1: list


def forest_params(nodes: DataFrame, model: str) -> ForestParams:
    rows = nodes.where(F.col("model") == model).select(
        "tree_id", "node_id", "left_child", "right_child", "feature_index", "threshold",
        "impurity_stats").dropDuplicates(["tree_id", "node_id"]).collect()
    trees: dict = {}
    for r in rows:
        trees.setdefault(r["tree_id"], []).append(r)
    out = ForestParams([], [], [], [], [], [])
    for tid in sorted(trees):
        nodes_ = trees[tid]
        size = max(r["node_id"] for r in nodes_) + 1
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.full(size, np.nan)
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        s0 = np.zeros(size)
        s1 = np.zeros(size)
        for r in nodes_:
            i = r["node_id"]
            left[i], right[i] = r["left_child"], r["right_child"]
            if r["feature_index"] is not None and r["threshold"] is not None:
                feat[i], thr[i] = r["feature_index"], r["threshold"]
            st = r["impurity_stats"]
            tot = float(sum(st))
            s0[i], s1[i] = st[0] / tot, st[1] / tot
        for arr, lst in ((feat, out.feature), (thr, out.threshold), (left, out.left),
                         (right, out.right), (s0, out.share0), (s1, out.share1)):
            lst.append(arr)
    return out


def forest_votes(p: ForestParams, x: np.ndarray) -> np.ndarray:
    """Summed leaf class shares, shape (rows, 2)."""
    votes = np.zeros((x.shape[0], 2))
    rows = np.arange(x.shape[0])
    for t in range(len(p.left)):
        node = np.zeros(x.shape[0], dtype=np.int64)
        while True:
            inner = p.left[t][node] >= 0
            if not inner.any():
                break
            f = p.feature[t][node]
            known = f >= 0
            val = x[rows, np.where(known, f, 0)]
            go_left = known & (val <= p.threshold[t][node])
            nxt = np.where(go_left, p.left[t][node], p.right[t][node])
            node = np.where(inner, nxt, node)
        votes[:, 0] += p.share0[t][node]
        votes[:, 1] += p.share1[t][node]
    return votes


def mlp_params(weights: DataFrame, model: str):
    r = weights.where(F.col("model") == model).select("layers", "weights").first()
    return list(r["layers"]), np.asarray(r["weights"], dtype=np.float64)


def mlp_outputs(layers: Sequence[int], w: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Output-layer values before softmax, shape (rows, classes)."""
    act = x
    off = 0
    for li in range(len(layers) - 1):
        a, b = layers[li], layers[li + 1]
        mat = w[off:off + a * b].reshape(a, b)
        bias = w[off + a * b:off + a * b + b]
        z = act @ mat + bias
        off += a * b + b
        with np.errstate(over="ignore"):
            act = z if li == len(layers) - 2 else 1.0 / (1.0 + np.exp(-z))
    return act


def kmeans_params(centres: DataFrame, model: str):
    rows = sorted(centres.where(F.col("model") == model).select("cluster_idx", "center")
                  .dropDuplicates(["cluster_idx"]).collect(), key=lambda r: r["cluster_idx"])
    return (np.asarray([r["cluster_idx"] for r in rows], dtype=np.int64),
            np.asarray([r["center"] for r in rows], dtype=np.float64))


def nearest(ids: np.ndarray, centres: np.ndarray, x: np.ndarray) -> np.ndarray:
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return ids[np.argmin(d, axis=1)]


def agreement(scored: DataFrame, models: Sequence, params: dict,
              tolerance: float = 1e-12) -> dict:
    """For each model, whether its outputs in ``scored`` (from ``apply_models``)
    equal the parameter-based evaluation on every row."""
    names = [m.name for m in models]
    cols = sorted({c for m in models for c in m.feature_cols})
    spec = {m.name: (m.kind, list(m.feature_cols)) for m in models}
    needed = list(cols)
    for m in models:
        if m.kind == "kmeans":
            needed.append(f"{m.name}_cluster")
        else:
            needed += [f"{m.name}_raw", f"{m.name}_prediction"]

    def check(batches):
        ok = {n: True for n in names}
        for pdf in batches:
            if pdf.empty:
                continue
            for name, (kind, feats) in spec.items():
                x = pdf[feats].to_numpy(dtype=np.float64)
                if kind == "kmeans":
                    ids, cen = params[name]
                    ok[name] &= bool((nearest(ids, cen, x) == pdf[f"{name}_cluster"].to_numpy()).all())
                    continue
                raw = np.stack(pdf[f"{name}_raw"].to_numpy())
                if kind == "forest":
                    ref = forest_votes(params[name], x)
                else:
                    ref = mlp_outputs(*params[name], x)
                pred = (ref[:, 1] > ref[:, 0]).astype(np.float64)
                ok[name] &= bool(np.abs(raw - ref).max() <= tolerance
                                 and (pred == pdf[f"{name}_prediction"].to_numpy()).all())
        yield pd.DataFrame({"model": names, "ok": [ok[n] for n in names]})

    ship_package(scored.sparkSession)
    res = (scored.select(*needed).mapInPandas(check, "model string, ok boolean")
           .groupBy("model").agg(F.bool_and("ok").alias("ok")).collect())
    got = {r["model"]: bool(r["ok"]) for r in res}
    return {n: got.get(n, True) for n in names}
