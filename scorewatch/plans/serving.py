"""Jobs over the log of served observations and the scores that serving models gave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators import scoring as R
from scorewatch.operators.comparison import auroc_gains
from scorewatch.plans import models as M
from scorewatch.session import materialize, spread
from scorewatch.sources.tables import read_table


def served_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``observation_id, served_model, served_score``: each usable answer once, though some batches
    were written twice."""
    scores = read_table(spark, tables_dir, "served_scores")
    return scores.where(F.col("score").isNotNull() & ~F.isnan("score")).select(
        "observation_id", F.col("model").alias("served_model"), F.col("score").alias("served_score")).dropDuplicates(
        ["observation_id", "served_model"])


def backtest_frozen_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Would a saved model have done better than the one that served? Each saved classifier against
    each serving one, on the observations that both have scored and whose outcome is known: both
    AUROCs, their difference and its standard error."""
    shelf = M.shelf(spark, tables_dir)
    saved = [shelf.get(name) for name in shelf.models_with_parameters(("forest", "mlp"))]
    known = R.scorable_rows(read_table(spark, tables_dir, "served_observations")).where("target IS NOT NULL")
    scored = materialize(R.apply_models(spread(known), saved).select(
        "observation_id", "target", *[f"{m.name}_score" for m in saved]))
    both = scored.join(served_scores(spark, tables_dir), "observation_id")
    gains = auroc_gains(both, ["served_model"], "observation_id", "target", "served_score",
                        [f"{m.name}_score" for m in saved])
    return gains.select(
        F.regexp_replace("scorer", "_score$", "").alias("saved_model"), "served_model", "rows", "positives", "negatives",
        F.col("auroc").alias("saved_auroc"), F.col("reference_auroc").alias("served_auroc"), "gain", "std_error")


def _saved_scores_sql() -> str:
    """Every saved classifier's score of every served observation, straight from its parameters."""
    names = {"forest_v3": M._forest_sql, "forest_v4": M._forest_sql, "mlp_v3": M._mlp_sql, "mlp_v4": M._mlp_sql}
    parts = [M._rows_sql("served_observations"), *[sql(name, name) for name, sql in names.items()]]
    union = " UNION ALL ".join(f"SELECT '{n}' AS saved_model, rid, score FROM {n}_out" for n in names)
    return M._with(*parts, f" saved AS ({union})")


BACKTEST_FROZEN_MODELS_SQL = _saved_scores_sql() + """,
pairs AS (
  SELECT s.saved_model, r.model AS served_model, v.observation_id AS o, v.target = 1 AS pos, s.score AS a, r.score AS b
  FROM saved s JOIN vrows v ON v.rid = s.rid
  JOIN (SELECT DISTINCT * FROM served_scores WHERE score IS NOT NULL AND NOT isnan(score)) r
    ON r.observation_id = v.observation_id
  WHERE v.target IS NOT NULL),
shares AS (
  SELECT x.saved_model, x.served_model, x.o, x.pos,
         avg(CASE WHEN (x.a > y.a) = x.pos AND x.a <> y.a THEN 1.0 WHEN x.a = y.a THEN 0.5 ELSE 0.0 END) AS va,
         avg(CASE WHEN (x.b > y.b) = x.pos AND x.b <> y.b THEN 1.0 WHEN x.b = y.b THEN 0.5 ELSE 0.0 END) AS vb
  FROM pairs x JOIN pairs y ON y.saved_model = x.saved_model AND y.served_model = x.served_model AND y.pos <> x.pos
  GROUP BY ALL)
SELECT saved_model, served_model, count(*) AS rows, count(*) FILTER (pos) AS positives,
       count(*) FILTER (NOT pos) AS negatives, avg(va) FILTER (pos) AS saved_auroc, avg(vb) FILTER (pos) AS served_auroc,
       avg(va - vb) FILTER (pos) AS gain,
       sqrt(var_samp(va - vb) FILTER (pos) / count(*) FILTER (pos)
            + var_samp(va - vb) FILTER (NOT pos) / count(*) FILTER (NOT pos)) AS std_error
FROM shares GROUP BY ALL"""
