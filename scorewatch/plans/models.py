"""Jobs that score observations with frozen models and report on them.

The frozen models are held in parameter tables (``saved_models``,
``forest_nodes``, ``mlp_weights``, ``kmeans_centers``). Each job exports the
models it needs as Spark ML saved-model folders under the shared checkpoint
folder, reloads them with Spark's readers and scores ``readings`` with Spark's
``transform``: every model in one pass over the rows whose five features are
finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch import FEATURES, OBSERVATION_COLUMNS
from scorewatch.models import frozen as Z
from scorewatch.models.contributions import explain_scores
from scorewatch.operators import binary as B
from scorewatch.operators import clustering as C
from scorewatch.operators import scoring as R
from scorewatch.operators.split import keyed_split
from scorewatch.session import materialize, spread, work_dir
from scorewatch.sources.tables import read_table

FOREST = "forest_v3"
MLP = "mlp_v3"
SENTINEL = "sentinel_v3"

_roots: dict = {}


def shelf(spark: SparkSession, tables_dir: str) -> Z.ModelShelf:
    """Model shelf over the tables, exporting into one folder per session."""
    key = id(spark)
    if key not in _roots:
        _roots[key] = work_dir(spark, "frozen-models")
    return Z.ModelShelf(spark, Z.parameter_tables(spark, tables_dir), _roots[key])


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


def _scored(spark, tables_dir, names, rows=None):
    sh = shelf(spark, tables_dir)
    models = [sh.get(n) for n in names]
    base = R.scorable_rows(rows if rows is not None else readings(spark, tables_dir))
    return R.apply_models(spread(base), models), models


def _classifier_output(spark, tables_dir, name):
    scored, _ = _scored(spark, tables_dir, [name])
    return scored.select(
        *OBSERVATION_COLUMNS,
        F.col(f"{name}_raw").alias("raw_prediction"),
        F.col(f"{name}_probability").alias("probability"),
        F.col(f"{name}_prediction").alias("prediction"))


def score_readings_forest(spark: SparkSession, tables_dir: str, model: str = FOREST) -> DataFrame:
    """Every scorable reading with a saved forest's summed leaf shares, class
    probabilities and predicted class."""
    return _classifier_output(spark, tables_dir, model)


def explain_forest_scores(spark: SparkSession, tables_dir: str, model: str = FOREST) -> DataFrame:
    """Why was a reading flagged? Every scorable reading with its score under a saved forest, split
    into a base value and one contribution per feature."""
    sh = shelf(spark, tables_dir)
    forest = sh.get(model)
    rows = spread(R.scorable_rows(readings(spark, tables_dir)).select(*OBSERVATION_COLUMNS))
    nodes = sh.tables.forest_nodes.where(F.col("model") == model)
    return explain_scores(rows, forest, nodes, forest.feature_cols, FEATURES)


def score_readings_mlp(spark: SparkSession, tables_dir: str, model: str = MLP) -> DataFrame:
    """Every scorable reading with a saved network's output values, softmax
    probabilities and predicted class."""
    return _classifier_output(spark, tables_dir, model)


def assign_reading_clusters(spark: SparkSession, tables_dir: str,
                            model: str = SENTINEL) -> DataFrame:
    """Every scorable reading with the nearest centre of the saved k-means model."""
    scored, _ = _scored(spark, tables_dir, [model])
    return scored.select(*OBSERVATION_COLUMNS, F.col(f"{model}_cluster").alias("cluster"))


def score_readings_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All models with parameters applied in one pass: one column per model."""
    names = shelf(spark, tables_dir).models_with_parameters()
    scored, models = _scored(spark, tables_dir, names)
    cols = [F.col(f"{m.name}_cluster") if m.kind == "kmeans" else F.col(f"{m.name}_score")
            for m in models]
    return scored.select(*OBSERVATION_COLUMNS, *cols)


def score_readings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All models with parameters applied in one pass: one row per row and model."""
    names = shelf(spark, tables_dir).models_with_parameters()
    scored, models = _scored(spark, tables_dir, names)
    return R.scores_long(scored, models, ["id", "target"])


def _centres(spark, tables_dir, model):
    return (read_table(spark, tables_dir, "kmeans_centers").where(F.col("model") == model)
            .select(F.col("cluster_idx").cast("int").alias("cluster")))


def cluster_sizes(spark: SparkSession, tables_dir: str, model: str = SENTINEL) -> DataFrame:
    """Rows, labelled rows and positives per cluster of the saved k-means model."""
    assigned = assign_reading_clusters(spark, tables_dir, model)
    return C.cluster_sizes(assigned, "cluster", _centres(spark, tables_dir, model))


def _silhouette_of(assigned: DataFrame, cluster: str, features=FEATURES) -> DataFrame:
    vec = F.array(*[F.col(c).cast("double") for c in features])
    return C.silhouette(assigned.withColumn("_vec", vec), "_vec", cluster, len(features))


def silhouette_frozen_clusters(spark: SparkSession, tables_dir: str,
                               model: str = SENTINEL) -> DataFrame:
    """Mean silhouette of scorable readings under the saved k-means assignment."""
    assigned = assign_reading_clusters(spark, tables_dir, model)
    return _silhouette_of(assigned, "cluster")


def _metric_report(scored: DataFrame, models) -> DataFrame:
    classifiers = [m for m in models if m.kind != "kmeans"]
    long = R.scores_long(scored, classifiers, ["target"])
    counts = B.threshold_counts(long.withColumnRenamed("target", "label"), ["model"])
    return B.metric_rows(B.binary_summary(counts, ["model"]), ["model"])


def forest_metric_report(spark: SparkSession, tables_dir: str, model: str = FOREST) -> DataFrame:
    """AUROC, AUPR, max F1 and max KS of the saved forest over all readings."""
    scored, models = _scored(spark, tables_dir, [model])
    return _metric_report(scored, models).select("metric", "value", "threshold")


def _classifiers(spark, tables_dir):
    return shelf(spark, tables_dir).models_with_parameters(("forest", "mlp"))


def classifier_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four metrics per saved classifier, every classifier scored in one pass."""
    scored, models = _scored(spark, tables_dir, _classifiers(spark, tables_dir))
    return _metric_report(scored, models)


def holdout_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four metrics per saved classifier on the test side of the keyed split."""
    test = keyed_split(readings(spark, tables_dir)).where(F.col("split") == "test")
    scored, models = _scored(spark, tables_dir, _classifiers(spark, tables_dir), rows=test)
    return _metric_report(scored, models)


def score_once(scored: DataFrame, models) -> DataFrame:
    """The label, the features and each model's score or cluster, written once: metrics and
    silhouettes read them several times, and scoring again would scan the input again."""
    return materialize(scored.select("target", *FEATURES, *[
        c for m in models for c in ([f"{m.name}_cluster"] if m.kind == "kmeans"
                                    else [f"{m.name}_score", f"{m.name}_prediction"])]))


def holdout_metric_report_by_model_version(spark: SparkSession, tables_dir: str,
                                           saved_before: str | None = None) -> DataFrame:
    """The held-out metrics of each saved classifier with its version among those of its kind
    (by the time it was saved) and the change from the version before: did the newer one help?

    ``saved_before`` (a timestamp) leaves out models saved then or later.
    """
    saved = read_table(spark, tables_dir, "saved_models").select("model", "kind", "saved_at")
    if saved_before is not None:
        saved = saved.where(F.col("saved_at") < F.lit(saved_before).cast("timestamp"))
    versions = Window.partitionBy("kind", "metric").orderBy("saved_at", "model")
    return holdout_metric_report(spark, tables_dir).join(saved, "model").select(
        "model", "kind", "saved_at", F.row_number().over(versions).alias("version"), "metric", "value",
        "threshold", (F.col("value") - F.lag("value").over(versions)).alias("change"))


def _auroc_and_silhouette(scored: DataFrame, models) -> DataFrame:
    scored = score_once(scored, models)
    parts = []
    classifiers = [m for m in models if m.kind != "kmeans"]
    if classifiers:
        long = R.scores_long(scored, classifiers, ["target"])
        counts = B.threshold_counts(long.withColumnRenamed("target", "label"), ["model"])
        parts.append(B.binary_summary(counts, ["model"]).select(
            "model", F.lit("auroc").alias("metric"), F.col("auroc").alias("value")))
    for m in models:
        if m.kind == "kmeans":
            sil = _silhouette_of(scored, f"{m.name}_cluster")
            parts.append(sil.select(F.lit(m.name).alias("model"),
                                    F.lit("silhouette").alias("metric"),
                                    F.col("silhouette").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rescore_saved_assembled_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved forest, network and k-means (each with its assembler and
    feature order), score all readings in one pass, report AUROC and silhouette."""
    scored, models = _scored(spark, tables_dir, [FOREST, MLP, SENTINEL])
    return _auroc_and_silhouette(scored, models)


def rescore_saved_bare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every saved bare model (dispatching on its saved class), feed each its
    catalogue feature order, score in one pass, report AUROC or silhouette."""
    sh = shelf(spark, tables_dir)
    bare = []
    for name in sh.models_with_parameters():
        exported = sh.get(name)
        model = Z.load_model(f"{exported.path}/bare")
        bare.append(Z.LoadedModel(name, Z.model_kind(model), exported.feature_cols,
                                  exported.saved_class, exported.path,
                                  Z.assembled_model(model, name, exported.feature_cols)))
    scored = R.apply_models(R.scorable_rows(readings(spark, tables_dir)), bare)
    return _auroc_and_silhouette(scored, bare)


def saved_model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue row with its metadata fields, parameter-row counts and
    whether its parameters agree with the metadata (so it can be loaded)."""
    t = Z.parameter_tables(spark, tables_dir)
    forest = t.forest_nodes.groupBy("model").agg(
        F.count(F.lit(1)).alias("forest_rows"),
        F.countDistinct("tree_id").cast("int").alias("n_trees_found"))
    mlp = t.mlp_weights.groupBy("model").agg(
        F.count(F.lit(1)).alias("mlp_rows"), F.first("layers").alias("layers_found"))
    km = t.kmeans_centers.groupBy("model").agg(
        F.count(F.lit(1)).alias("kmeans_rows"),
        F.countDistinct("cluster_idx").cast("int").alias("k_found"))
    cat = (t.saved_models.join(forest, "model", "left").join(mlp, "model", "left")
           .join(km, "model", "left"))
    meta = F.col("metadata")
    cls = F.get_json_object(meta, "$.class")
    kind = F.col("kind")
    param_rows = (F.when(kind == "forest", F.coalesce("forest_rows", F.lit(0)))
                  .when(kind == "mlp", F.coalesce("mlp_rows", F.lit(0)))
                  .when(kind == "kmeans", F.coalesce("kmeans_rows", F.lit(0)))
                  .otherwise(F.lit(0))).cast("long")
    n_trees = F.when(kind == "forest", F.col("n_trees_found"))
    k = F.when(kind == "kmeans", F.col("k_found"))
    layers = F.when(kind == "mlp", F.col("layers_found").cast("array<int>"))
    meta_trees = F.get_json_object(meta, "$.numTrees").cast("int")
    meta_k = F.get_json_object(meta, "$.paramMap.k").cast("int")
    meta_layers = F.from_json(F.get_json_object(meta, "$.paramMap.layers"), "array<int>")
    class_ok = (((kind == "forest") & cls.endswith("RandomForestClassificationModel"))
                | ((kind == "mlp") & cls.endswith("MultilayerPerceptronClassificationModel"))
                | ((kind == "kmeans") & cls.endswith("KMeansModel")))
    agrees = (F.when(kind == "forest", n_trees == meta_trees)
              .when(kind == "kmeans", k == meta_k)
              .when(kind == "mlp", layers == meta_layers))
    loadable = F.coalesce((param_rows > 0) & class_ok & agrees, F.lit(False))
    return cat.select(
        "model", "kind", cls.alias("class"),
        F.get_json_object(meta, "$.sparkVersion").alias("spark_version"),
        F.get_json_object(meta, "$.uid").alias("uid"),
        F.size("feature_cols").cast("int").alias("n_features"),
        param_rows.alias("param_rows"), n_trees.alias("n_trees"), k.alias("k"),
        layers.alias("layers"), loadable.alias("loadable"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, lists 1-based) computed straight from the
# parameter tables -- a recursive walk down each tree, a layer-by-layer forward
# pass and an arg-min over centres -- used by the tests to check the Spark ML
# models exported from the same tables.
# ---------------------------------------------------------------------------

_FINITE = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})" for c in FEATURES)
_PICK = "CASE c " + " ".join(f"WHEN '{c}' THEN v.{c}" for c in FEATURES) + " END"


def _rows_sql(source: str = "readings") -> str:
    return f"""
vrows AS (SELECT row_number() OVER () AS rid, * FROM {source} WHERE {_FINITE})"""


def _x_sql(model: str, a: str) -> str:
    return f"""
{a}_x AS (
  SELECT v.rid, list_transform(m.feature_cols, lambda c: {_PICK}) AS x
  FROM vrows v, (SELECT feature_cols FROM saved_models WHERE model = '{model}') m)"""


def _forest_sql(model: str, a: str) -> str:
    return _x_sql(model, a) + f""",
{a}_nodes AS (
  SELECT DISTINCT tree_id, node_id, left_child, right_child, feature_index, threshold,
         impurity_stats FROM forest_nodes WHERE model = '{model}'),
{a}_walk(rid, tree_id, node_id) AS (
  SELECT x.rid, t.tree_id, 0 FROM {a}_x x, (SELECT DISTINCT tree_id FROM {a}_nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id,
         CASE WHEN x.x[n.feature_index + 1] <= n.threshold THEN n.left_child ELSE n.right_child END
  FROM {a}_walk w JOIN {a}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN {a}_x x ON x.rid = w.rid
  WHERE n.left_child <> -1),
{a}_raw AS (
  SELECT w.rid,
         sum(n.impurity_stats[1] / (n.impurity_stats[1] + n.impurity_stats[2])) AS r0,
         sum(n.impurity_stats[2] / (n.impurity_stats[1] + n.impurity_stats[2])) AS r1
  FROM {a}_walk w JOIN {a}_nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.left_child = -1 GROUP BY w.rid),
{a}_out AS (
  SELECT rid, [r0, r1] AS raw, [r0 / (r0 + r1), r1 / (r0 + r1)] AS prob,
         r1 / (r0 + r1) AS score,
         CASE WHEN r1 / (r0 + r1) > r0 / (r0 + r1) THEN 1.0 ELSE 0.0 END AS pred
  FROM {a}_raw)"""


def _mlp_sql(model: str, a: str) -> str:
    return _x_sql(model, a) + f""",
{a}_w AS (SELECT layers, weights FROM mlp_weights WHERE model = '{model}'),
{a}_fw(rid, li, off, act) AS (
  SELECT x.rid, 1, 0, x.x FROM {a}_x x
  UNION ALL
  SELECT f.rid, f.li + 1,
         f.off + len(f.act) * w.layers[f.li + 1] + w.layers[f.li + 1],
         list_transform(
           list_transform(range(w.layers[f.li + 1]), lambda j:
             list_sum(list_transform(range(len(f.act)), lambda i:
               f.act[i + 1] * w.weights[f.off + i * w.layers[f.li + 1] + j + 1]))
             + w.weights[f.off + len(f.act) * w.layers[f.li + 1] + j + 1]),
           lambda z: CASE WHEN f.li + 1 < len(w.layers) THEN 1.0 / (1.0 + exp(-z)) ELSE z END)
  FROM {a}_fw f, {a}_w w WHERE f.li < len(w.layers)),
{a}_out AS (
  SELECT f.rid, f.act AS raw,
         [1.0 / (1.0 + exp(f.act[2] - f.act[1])), 1.0 / (1.0 + exp(f.act[1] - f.act[2]))] AS prob,
         1.0 / (1.0 + exp(f.act[1] - f.act[2])) AS score,
         CASE WHEN f.act[2] > f.act[1] THEN 1.0 ELSE 0.0 END AS pred
  FROM {a}_fw f, {a}_w w WHERE f.li = len(w.layers))"""


def _kmeans_sql(model: str, a: str) -> str:
    return _x_sql(model, a) + f""",
{a}_c AS (SELECT DISTINCT cluster_idx, center FROM kmeans_centers WHERE model = '{model}'),
{a}_d AS (
  SELECT x.rid, c.cluster_idx,
         list_sum(list_transform(range(len(x.x)), lambda i: (x.x[i + 1] - c.center[i + 1]) ^ 2)) AS d
  FROM {a}_x x, {a}_c c),
{a}_out AS (
  SELECT rid, cluster_idx AS cluster FROM (
    SELECT rid, cluster_idx, row_number() OVER (PARTITION BY rid ORDER BY d, cluster_idx) AS r
    FROM {a}_d) WHERE r = 1)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE" + ",".join(parts)


_OBS = "v.id, v.target, v.feature1, v.feature2, v.feature3, v.feature4, v.feature5"

SCORE_READINGS_FOREST_SQL = _with(_rows_sql(), _forest_sql(FOREST, "f")) + f"""
SELECT {_OBS}, o.raw AS raw_prediction, o.prob AS probability, o.pred AS prediction
FROM vrows v JOIN f_out o ON o.rid = v.rid"""

def _explain_sql(model: str) -> str:
    """Each step of the walk down every tree, with the change it brings."""
    changes = ", ".join(
        f"sum(CASE WHEN m.feature_cols[n.feature_index + 1] = '{c}' THEN {{q}} ELSE 0 END) / t.trees AS c{i}"
        for i, c in enumerate(FEATURES)).replace("{q}", "k.q - n.q")
    return _with(_rows_sql(), _forest_sql(model, "f"), f"""
shares AS (SELECT *, impurity_stats[2] / (impurity_stats[1] + impurity_stats[2]) AS q FROM f_nodes),
steps AS (
  SELECT w.rid, {changes}
  FROM f_walk w JOIN shares n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.left_child <> -1
  JOIN f_walk d ON d.rid = w.rid AND d.tree_id = w.tree_id AND d.node_id IN (n.left_child, n.right_child)
  JOIN shares k ON k.tree_id = d.tree_id AND k.node_id = d.node_id,
  (SELECT feature_cols FROM saved_models WHERE model = '{model}') m,
  (SELECT count(DISTINCT tree_id) AS trees FROM f_nodes) t
  GROUP BY w.rid, t.trees)""") + f"""
SELECT {_OBS}, o.score, (SELECT avg(q) FROM shares WHERE node_id = 0) AS base,
       {", ".join(f"coalesce(s.c{i}, 0) AS contribution{i + 1}" for i in range(len(FEATURES)))}
FROM vrows v JOIN f_out o ON o.rid = v.rid LEFT JOIN steps s ON s.rid = v.rid"""


EXPLAIN_FOREST_SCORES_SQL = _explain_sql(FOREST)

SCORE_READINGS_MLP_SQL = _with(_rows_sql(), _mlp_sql(MLP, "m")) + f"""
SELECT {_OBS}, o.raw AS raw_prediction, o.prob AS probability, o.pred AS prediction
FROM vrows v JOIN m_out o ON o.rid = v.rid"""

ASSIGN_READING_CLUSTERS_SQL = _with(_rows_sql(), _kmeans_sql(SENTINEL, "k")) + f"""
SELECT {_OBS}, CAST(o.cluster AS INTEGER) AS cluster FROM vrows v JOIN k_out o ON o.rid = v.rid"""

CLUSTER_SIZES_SQL = _with(_rows_sql(), _kmeans_sql(SENTINEL, "k")) + f"""
SELECT CAST(c.cluster_idx AS INTEGER) AS cluster, CAST(count(v.rid) AS BIGINT) AS rows,
       CAST(count(v.target) AS BIGINT) AS labelled,
       CAST(coalesce(sum(CASE WHEN v.target = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positives
FROM (SELECT DISTINCT cluster_idx FROM k_c) c
LEFT JOIN k_out o ON o.cluster = c.cluster_idx LEFT JOIN vrows v ON v.rid = o.rid
GROUP BY c.cluster_idx"""


def _silhouette_sql(assign_cte: str, rows_cte: str) -> str:
    """Mean silhouette from per-cluster moments; ``assign_cte`` has (rid, cluster),
    ``rows_cte`` has (rid, x)."""
    return f"""
sil_pts AS (SELECT a.rid, a.cluster, r.x, list_sum(list_transform(r.x, lambda e: e * e)) AS xx
            FROM {assign_cte} a JOIN {rows_cte} r ON r.rid = a.rid),
sil_m AS (SELECT cluster, count(*) AS n, sum(xx) AS sq,
                 list_transform(range(max(len(x))), lambda i: 0.0) AS zero FROM sil_pts GROUP BY cluster),
sil_t AS (SELECT p.cluster, i, sum(p.x[i + 1]) AS t
          FROM sil_pts p, range(5) r(i) GROUP BY p.cluster, i),
sil_tv AS (SELECT cluster, list(t ORDER BY i) AS t FROM sil_t GROUP BY cluster),
sil_d AS (SELECT p.rid, p.cluster AS own, m.cluster, m.n,
                 p.xx + m.sq / m.n - 2.0 * list_sum(list_transform(range(len(p.x)),
                   lambda i: p.x[i + 1] * t.t[i + 1])) / m.n AS d
          FROM sil_pts p, sil_m m JOIN sil_tv t ON t.cluster = m.cluster),
sil_s AS (SELECT rid, max(CASE WHEN cluster = own THEN n END) AS n_own,
                 max(CASE WHEN cluster = own THEN d * n / (n - 1) END) AS a,
                 min(CASE WHEN cluster <> own THEN d END) AS b
          FROM sil_d GROUP BY rid),
sil AS (SELECT CASE WHEN (SELECT count(*) FROM sil_m) < 2 THEN NULL
                    ELSE avg(CASE WHEN n_own <= 1 OR a = b THEN 0.0
                                  ELSE (b - a) / greatest(a, b) END) END AS silhouette,
               CAST(count(*) AS BIGINT) AS rows,
               CAST((SELECT count(*) FROM sil_m) AS INTEGER) AS clusters
        FROM sil_s)"""


SILHOUETTE_FROZEN_CLUSTERS_SQL = _with(
    _rows_sql(), _kmeans_sql(SENTINEL, "k"),
    _silhouette_sql("k_out", "k_x")) + """
SELECT silhouette, rows, clusters FROM sil"""


def export_frozen_models(spark: SparkSession, tables_dir: str, out: str | None = None,
                         overwrite: bool = False, tolerance: float = 1e-12) -> DataFrame:
    """Write every model with parameter rows as a loadable Spark ML folder (bare
    model plus assembler with the feature order), reload each folder, and check in
    one pass over the readings that the reloaded models score exactly as the
    parameter rows say (within ``tolerance``). Refuses existing folders unless
    ``overwrite``. One row per model: model, kind, class, agrees."""
    from pyspark.ml import PipelineModel

    from scorewatch.models import check as K

    out = out or work_dir(spark, "exported-models")
    tables = Z.parameter_tables(spark, tables_dir)
    names = shelf(spark, tables_dir).models_with_parameters()
    loaded, entries = [], []
    for name in names:
        entry = Z.export_model(spark, tables, name, f"{out}/{name}", overwrite=overwrite)
        pm = PipelineModel.load(f"{out}/{name}/assembled")
        loaded.append(Z.LoadedModel(name, entry.kind, entry.feature_cols, entry.saved_class,
                                    f"{out}/{name}", pm))
        entries.append(entry)
    params = {}
    for m in loaded:
        if m.kind == "forest":
            params[m.name] = K.forest_params(tables.forest_nodes, m.name)
        elif m.kind == "mlp":
            params[m.name] = K.mlp_params(tables.mlp_weights, m.name)
        else:
            params[m.name] = K.kmeans_params(tables.kmeans_centers, m.name)
    scored = R.apply_models(R.scorable_rows(readings(spark, tables_dir)), loaded)
    verdict = K.agreement(scored, loaded, params, tolerance)
    rows = [(e.model, e.kind, e.saved_class, verdict[e.model]) for e in entries]
    return spark.createDataFrame(rows, "model string, kind string, class string, agrees boolean")
