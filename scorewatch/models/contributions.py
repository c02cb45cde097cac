"""What each feature contributes to a forest's score.

In a tree, every step from a node to its child changes the share of positives, and the change
counts for the feature that the node splits on. A row that ends in a leaf has taken all steps
on the way there, so the contributions of a leaf are summed up once. Rows then only need their
leaves, which Spark's forest can tell while it scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leaf_contributions(nodes: DataFrame, n_features: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(contributions, first leaf of each tree, base) of a forest's node rows.

    ``contributions`` has a row per leaf, tree by tree and from left to right, and a column per
    feature in the model's order. A step of a split without a known feature counts for none.
    The node rows of one model are read here, as Spark's own model reader does.
    """
    rows = {(r["tree_id"], r["node_id"]): r for r in nodes.select(
        "tree_id", "node_id", "left_child", "right_child", "feature_index", "impurity_stats").distinct().collect()}

    def share(key: tuple[int, int]) -> float:
        stats = rows[key]["impurity_stats"]
        return stats[1] / sum(stats)

    leaves, first = [], []
    roots = sorted(key for key in rows if key[1] == 0)
    for root in roots:
        first.append(len(leaves))
        ahead = [(root, np.zeros(n_features))]
        while ahead:
            key, so_far = ahead.pop()
            node = rows[key]
            if node["left_child"] < 0:
                leaves.append(so_far)
                continue
            for child in (node["right_child"], node["left_child"]):
                change = np.zeros(n_features)
                if node["feature_index"] is not None:
                    change[node["feature_index"]] = share((key[0], child)) - share(key)
                ahead.append(((key[0], child), so_far + change))
    return np.array(leaves), np.array(first), float(np.mean([share(root) for root in roots]))


def explain_scores(df: DataFrame, model, nodes: DataFrame, feature_cols: Sequence[str],
                   features: Sequence[str]) -> DataFrame:
    """``df`` with ``score``, ``base`` and ``contribution1``, ... for ``features`` by name.

    ``model`` is a loaded forest (see ``models.frozen``), ``nodes`` its node rows and
    ``feature_cols`` the order in which it reads its features. Base and contributions are means
    over all trees and add up to the score. A feature that the model doesn't read contributes 0.
    """
    values, first, base = leaf_contributions(nodes, len(feature_cols))
    place = [list(feature_cols).index(f) if f in feature_cols else None for f in features]
    ordered = np.stack([np.zeros(len(values)) if i is None else values[:, i] for i in place], 1) / len(first)
    shared = df.sparkSession.sparkContext.broadcast((ordered, first))

    @F.pandas_udf("array<double>")
    def contributions(leaves: pd.Series) -> pd.Series:
        ordered, first = shared.value
        if not len(leaves):
            return pd.Series([], dtype=object)
        return pd.Series(list(ordered[np.stack(leaves.to_numpy()).astype(np.int64) + first].sum(1)))

    name = model.name
    *before, forest = model.assembled.stages
    scored = df
    for stage in before:
        scored = stage.transform(scored)
    scored = forest.copy().setLeafCol(f"{name}_leaf").transform(scored)
    return scored.select(
        *df.columns, vector_to_array(f"{name}_probability")[1].alias("score"), F.lit(base).alias("base"),
        contributions(vector_to_array(f"{name}_leaf")).alias("_given")).select(
        *df.columns, "score", "base", *[F.col("_given")[i].alias(f"contribution{i + 1}") for i in range(len(features))])
