"""Scoring observations with several models in one pass over the input.

Each model is a Spark ML ``PipelineModel`` (assembler in the model's feature
order plus the model) whose outputs are named ``<model>_*``, so the models chain
on one DataFrame: one scan, no join, no shuffle. Vector outputs become arrays at
the boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch import FEATURES
from scorewatch.functions.columns import all_finite, feature_problem


def scorable_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all finite (not null, NaN or infinite)."""
    return df.where(all_finite(list(features)))


def all_finite_features(features: Sequence[str] = FEATURES):
    """True when every feature column is finite."""
    return all_finite(list(features))


def invalid_rows(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows that cannot be scored, with the first ``reason`` found."""
    reason = feature_problem(list(features))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def apply_models(df: DataFrame, models: Sequence) -> DataFrame:
    """Append each model's outputs to ``df`` in one pass.

    ``models`` are loaded models with ``name``, ``kind`` and ``assembled``.
    Classifiers add ``<name>_raw`` and ``<name>_probability`` (arrays),
    ``<name>_prediction`` and ``<name>_score`` (class-1 probability); k-means
    adds ``<name>_cluster``.
    """
    out = df
    keep = list(df.columns)
    for m in models:
        out = m.assembled.transform(out)
        if m.kind == "kmeans":
            out = out.withColumn(f"{m.name}_cluster", F.col(f"{m.name}_prediction").cast("int"))
            keep += [f"{m.name}_cluster"]
        else:
            out = (out.withColumn(f"{m.name}_raw", vector_to_array(f"{m.name}_raw"))
                   .withColumn(f"{m.name}_probability", vector_to_array(f"{m.name}_probability"))
                   .withColumn(f"{m.name}_score", F.col(f"{m.name}_probability")[1]))
            keep += [f"{m.name}_raw", f"{m.name}_probability", f"{m.name}_prediction",
                     f"{m.name}_score"]
    return out.select(*keep)


def scores_long(scored: DataFrame, models: Sequence, keep: Sequence[str]) -> DataFrame:
    """One row per input row and model: keep..., model, score, prediction, cluster."""
    typ = "struct<model:string,score:double,prediction:double,cluster:int>"
    items = []
    for m in models:
        if m.kind == "kmeans":
            items.append(F.struct(F.lit(m.name).alias("model"),
                                  F.lit(None).cast("double").alias("score"),
                                  F.lit(None).cast("double").alias("prediction"),
                                  F.col(f"{m.name}_cluster").alias("cluster")).cast(typ))
        else:
            items.append(F.struct(F.lit(m.name).alias("model"),
                                  F.col(f"{m.name}_score").alias("score"),
                                  F.col(f"{m.name}_prediction").alias("prediction"),
                                  F.lit(None).cast("int").alias("cluster")).cast(typ))
    return scored.select(*keep, F.inline(F.array(*items)))
