"""Frozen models held as parameter tables, turned into loadable Spark ML models.

A model catalogue (``saved_models``: model, kind, saved_at, feature_cols,
metadata) describes each model; its learned parameters live in ``forest_nodes``
(one row per tree node), ``mlp_weights`` (layers and a flat weight list) or
``kmeans_centers`` (one row per centre). ``export_model`` writes a model as a
standard Spark ML saved-model folder -- the bare model and, beside it, a
``PipelineModel`` of a ``VectorAssembler`` with the model's feature order plus
the model -- so Spark's own readers load it and Spark's own ``transform``
scores with it, on batch and streaming DataFrames alike.

Only the small catalogue row is read on the driver (the JSON metadata of one
model); node, weight and centre rows are written by Spark jobs.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.sources.files import exists, file_versions, remove_own, replace_file

FOREST_CLASS = "org.apache.spark.ml.classification.RandomForestClassificationModel"
TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
MLP_CLASS = "org.apache.spark.ml.classification.MultilayerPerceptronClassificationModel"
KMEANS_CLASS = "org.apache.spark.ml.clustering.KMeansModel"

# Saved class name per model kind, and the Python reader for each saved class.
KIND_CLASS = {"forest": FOREST_CLASS, "mlp": MLP_CLASS, "kmeans": KMEANS_CLASS}
CLASS_READER = {
    FOREST_CLASS: RandomForestClassificationModel,
    MLP_CLASS: MultilayerPerceptronClassificationModel,
    KMEANS_CLASS: KMeansModel,
}

# Default parameters the Spark readers need when the stored metadata omits them.
FOREST_DEFAULTS = {
    "bootstrap": True, "cacheNodeIds": False, "checkpointInterval": 10,
    "featureSubsetStrategy": "auto", "featuresCol": "features", "impurity": "gini",
    "labelCol": "label", "leafCol": "", "maxBins": 32, "maxDepth": 5,
    "maxMemoryInMB": 256, "minInfoGain": 0.0, "minInstancesPerNode": 1,
    "minWeightFractionPerNode": 0.0, "numTrees": 20, "predictionCol": "prediction",
    "probabilityCol": "probability", "rawPredictionCol": "rawPrediction",
    "subsamplingRate": 1.0,
}
TREE_DEFAULTS = {k: v for k, v in FOREST_DEFAULTS.items()
                 if k not in ("bootstrap", "featureSubsetStrategy", "numTrees", "subsamplingRate")}
MLP_DEFAULTS = {
    "blockSize": 128, "featuresCol": "features", "labelCol": "label", "maxIter": 100,
    "predictionCol": "prediction", "probabilityCol": "probability",
    "rawPredictionCol": "rawPrediction", "solver": "l-bfgs", "stepSize": 0.03, "tol": 1e-6,
}
KMEANS_DEFAULTS = {
    "distanceMeasure": "euclidean", "featuresCol": "features", "initMode": "k-means||",
    "initSteps": 2, "k": 2, "maxBlockSizeInMB": 0.0, "maxIter": 20,
    "predictionCol": "prediction", "solver": "auto", "tol": 1e-4,
}


@dataclass(frozen=True)
class ParameterTables:
    """The catalogue and parameter tables of frozen models."""

    saved_models: DataFrame
    forest_nodes: DataFrame
    mlp_weights: DataFrame
    kmeans_centers: DataFrame


@dataclass(frozen=True)
class ModelEntry:
    """One catalogue row, read on the driver."""

    model: str
    kind: str
    feature_cols: tuple[str, ...]
    metadata: dict

    @property
    def saved_class(self) -> str:
        return self.metadata.get("class", "")


def catalogue_entry(tables: ParameterTables, model: str) -> ModelEntry:
    rows = (tables.saved_models.where(F.col("model") == model)
            .select("model", "kind", "feature_cols", "metadata").take(2))
    if not rows:
        raise KeyError(f"model {model!r} is not in the catalogue")
    if len(rows) > 1:
        raise ValueError(f"model {model!r} appears more than once in the catalogue")
    r = rows[0]
    return ModelEntry(r["model"], r["kind"], tuple(r["feature_cols"]), json.loads(r["metadata"]))


def _write_metadata(spark: SparkSession, path: str, meta: dict) -> None:
    line = json.dumps(meta, separators=(",", ":"))
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{path}/metadata")


def _base_metadata(entry: ModelEntry, saved_class: str, defaults: dict) -> dict:
    meta = entry.metadata
    return {
        "class": saved_class,
        "timestamp": int(meta.get("timestamp", 0)),
        "sparkVersion": meta.get("sparkVersion", "4.1.2"),
        "uid": meta.get("uid") or f"{entry.kind}_{entry.model}",
        "paramMap": dict(meta.get("paramMap", {})),
        "defaultParamMap": {**defaults, **meta.get("defaultParamMap", {})},
    }


def preorder_nodes(nodes: DataFrame) -> DataFrame:
    """Renumber each tree's nodes in pre-order (root 0, left subtree before right).

    Spark's tree reader expects ids 0..n-1 with every child numbered after its
    parent. Paths from the root ('' then '0' for left, '1' for right) sort in
    pre-order; they are built level by level with one join per tree level.
    Unreachable rows are dropped. Input columns: tree_id, node_id, left_child,
    right_child, and the node values; output adds ``new_id``, ``new_left``,
    ``new_right``.
    """
    links = nodes.select("tree_id", "node_id", "left_child", "right_child")
    frontier = links.where(F.col("node_id") == 0).select(
        "tree_id", "node_id", F.lit("").alias("path"))
    levels = [frontier]
    most = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while True:
        kids = (frontier.join(links, ["tree_id", "node_id"])
                .where(F.col("left_child") >= 0))
        frontier = kids.select("tree_id", F.col("left_child").alias("node_id"),
                               F.concat("path", F.lit("0")).alias("path")).unionByName(
            kids.select("tree_id", F.col("right_child").alias("node_id"),
                        F.concat("path", F.lit("1")).alias("path")))
        if frontier.isEmpty():
            break
        if len(levels) > most:
            raise ValueError("the links between tree nodes form a cycle")
        levels.append(frontier)
    paths = levels[0]
    for lv in levels[1:]:
        paths = paths.unionByName(lv)
    order = Window.partitionBy("tree_id").orderBy("path")
    ids = paths.select("tree_id", "node_id",
                       (F.row_number().over(order) - 1).cast("int").alias("new_id"))
    left = ids.select("tree_id", F.col("node_id").alias("left_child"),
                      F.col("new_id").alias("new_left"))
    right = ids.select("tree_id", F.col("node_id").alias("right_child"),
                       F.col("new_id").alias("new_right"))
    return (nodes.join(ids, ["tree_id", "node_id"])
            .join(left, ["tree_id", "left_child"], "left")
            .join(right, ["tree_id", "right_child"], "left"))


def _ids_are_preorder(nodes: DataFrame) -> bool:
    """True when ids are 0..n-1 per tree and children are numbered after parents."""
    bad = nodes.groupBy("tree_id").agg(
        F.min("node_id").alias("lo"), F.max("node_id").alias("hi"),
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.when((F.col("left_child") >= 0)
                     & ((F.col("left_child") <= F.col("node_id"))
                        | (F.col("right_child") <= F.col("node_id"))), 1)
              .otherwise(0)).alias("backward"),
    ).where((F.col("lo") != 0) | (F.col("hi") != F.col("cnt") - 1) | (F.col("backward") > 0))
    return bad.isEmpty()


def _export_forest(spark: SparkSession, tables: ParameterTables, entry: ModelEntry,
                   path: str) -> None:
    nodes = tables.forest_nodes.where(F.col("model") == entry.model).dropDuplicates(
        ["tree_id", "node_id"])
    if nodes.isEmpty():
        raise ValueError(f"model {entry.model!r} has no parameter rows")
    if _ids_are_preorder(nodes):
        nodes = nodes.select("*", F.col("node_id").alias("new_id"),
                             F.col("left_child").alias("new_left"),
                             F.col("right_child").alias("new_right"))
    else:
        nodes = preorder_nodes(nodes)
    tree_ids = nodes.select("tree_id").distinct()
    n_trees = tree_ids.count()

    meta = _base_metadata(entry, FOREST_CLASS, FOREST_DEFAULTS)
    meta["paramMap"]["numTrees"] = int(n_trees)
    meta["numFeatures"] = len(entry.feature_cols)
    meta["numClasses"] = int(entry.metadata.get("numClasses", 2))
    meta["numTrees"] = int(n_trees)
    _write_metadata(spark, path, meta)

    leaf = F.col("new_left") < 0
    # A split whose feature or threshold is missing cannot be compared: "x <= threshold"
    # is unknown, so rows go right. Threshold -infinity on feature 0 does exactly that
    # for the finite rows that are scored.
    unknown = F.col("feature_index").isNull() | F.col("threshold").isNull()
    split = F.when(leaf, F.struct(F.lit(-1).alias("featureIndex"),
                                  F.array().cast("array<double>").alias("leftCategoriesOrThreshold"),
                                  F.lit(-1).alias("numCategories"))).otherwise(
        F.struct(F.when(unknown, F.lit(0)).otherwise(F.col("feature_index"))
                 .cast("int").alias("featureIndex"),
                 F.array(F.when(unknown, F.lit(float("-inf")))
                         .otherwise(F.col("threshold")).cast("double"))
                 .alias("leftCategoriesOrThreshold"),
                 F.lit(-1).alias("numCategories")))
    node_data = F.struct(
        F.col("new_id").cast("int").alias("id"),
        F.col("prediction").cast("double").alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.col("impurity_stats").cast("array<double>").alias("impurityStats"),
        F.col("raw_count").cast("long").alias("rawCount"),
        F.when(leaf, F.lit(-1.0)).otherwise(F.col("gain").cast("double")).alias("gain"),
        F.when(leaf, F.lit(-1)).otherwise(F.col("new_left")).cast("int").alias("leftChild"),
        F.when(leaf, F.lit(-1)).otherwise(F.col("new_right")).cast("int").alias("rightChild"),
        split.alias("split"),
    )
    (nodes.select(F.col("tree_id").cast("int").alias("treeID"), node_data.alias("nodeData"))
     .write.parquet(f"{path}/data"))

    tree_meta = {
        "class": TREE_CLASS, "timestamp": meta["timestamp"],
        "sparkVersion": meta["sparkVersion"], "uid": "__UID__",
        "paramMap": {k: v for k, v in meta["paramMap"].items() if k in TREE_DEFAULTS},
        "defaultParamMap": TREE_DEFAULTS,
    }
    head, tail = json.dumps(tree_meta, separators=(",", ":")).split("__UID__")
    (tree_ids.select(
        F.col("tree_id").cast("int").alias("_1"),
        F.concat(F.lit(head), F.lit(f"dtc_{entry.model}_"), F.col("tree_id").cast("string"),
                 F.lit(tail)).alias("_2"),
        F.lit(1.0).alias("_3"))
     .write.parquet(f"{path}/treesMetadata"))


def _export_mlp(spark: SparkSession, tables: ParameterTables, entry: ModelEntry,
                path: str) -> None:
    weights = (tables.mlp_weights.where(F.col("model") == entry.model)
               .select("layers", "weights").distinct())
    rows = weights.take(2)
    if not rows:
        raise ValueError(f"model {entry.model!r} has no parameter rows")
    if len(rows) > 1:
        raise ValueError(f"model {entry.model!r} has several different parameter rows")
    meta = _base_metadata(entry, MLP_CLASS, MLP_DEFAULTS)
    meta["paramMap"]["layers"] = [int(x) for x in rows[0]["layers"]]
    _write_metadata(spark, path, meta)
    (weights.select(array_to_vector(F.col("weights").cast("array<double>")).alias("weights"))
     .write.parquet(f"{path}/data"))


def _export_kmeans(spark: SparkSession, tables: ParameterTables, entry: ModelEntry,
                   path: str) -> None:
    centers = tables.kmeans_centers.where(F.col("model") == entry.model).dropDuplicates(
        ["cluster_idx"])
    k = centers.count()
    if k == 0:
        raise ValueError(f"model {entry.model!r} has no parameter rows")
    meta = _base_metadata(entry, KMEANS_CLASS, KMEANS_DEFAULTS)
    meta["paramMap"]["k"] = int(k)
    _write_metadata(spark, path, meta)
    (centers.select(F.col("cluster_idx").cast("int").alias("clusterIdx"),
                    array_to_vector(F.col("center").cast("array<double>")).alias("clusterCenter"))
     .write.parquet(f"{path}/data"))


_EXPORTERS = {"forest": _export_forest, "mlp": _export_mlp, "kmeans": _export_kmeans}


def load_model(path: str):
    """Load a bare saved model of any of the three classes, dispatching on the
    class recorded in its metadata."""
    from pyspark.sql import SparkSession as _S

    spark = _S.getActiveSession()
    line = spark.read.text(f"{path}/metadata").first()["value"]
    saved_class = json.loads(line)["class"]
    reader = CLASS_READER.get(saved_class)
    if reader is None:
        raise ValueError(f"{path}: unsupported saved class {saved_class}")
    return reader.load(path)


def model_kind(model) -> str:
    if isinstance(model, RandomForestClassificationModel):
        return "forest"
    if isinstance(model, MultilayerPerceptronClassificationModel):
        return "mlp"
    if isinstance(model, KMeansModel):
        return "kmeans"
    raise TypeError(f"unsupported model {type(model).__name__}")


def with_output_columns(model, name: str):
    """Point a bare model at ``<name>_features`` and give it ``<name>_*`` outputs so
    several models can score one DataFrame in a single pass."""
    model = model.copy()
    model.setFeaturesCol(f"{name}_features")
    model.setPredictionCol(f"{name}_prediction")
    if model_kind(model) != "kmeans":
        model.setProbabilityCol(f"{name}_probability")
        model.setRawPredictionCol(f"{name}_raw")
    return model


def assembled_model(model, name: str, feature_cols) -> PipelineModel:
    """A ``PipelineModel`` of an assembler (in the model's feature order) and the model."""
    assembler = VectorAssembler(inputCols=list(feature_cols),
                                outputCol=f"{name}_features", handleInvalid="error")
    return PipelineModel(stages=[assembler, with_output_columns(model, name)])


def export_model(spark: SparkSession, tables: ParameterTables, model: str, path: str,
                 overwrite: bool = False) -> ModelEntry:
    """Write ``<path>/bare`` (the Spark ML model) and ``<path>/assembled`` (assembler
    plus model, recording the feature order). Refuses an existing folder unless
    ``overwrite``; only a folder this call is about to replace is removed."""
    entry = catalogue_entry(tables, model)
    if entry.kind not in _EXPORTERS:
        raise ValueError(f"model {model!r} has unsupported kind {entry.kind!r}")
    if KIND_CLASS[entry.kind] != entry.saved_class:
        raise ValueError(
            f"model {model!r}: kind {entry.kind!r} does not match class {entry.saved_class!r}")
    if exists(spark, path):
        if not overwrite:
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
        remove_own(spark, path)
    _EXPORTERS[entry.kind](spark, tables, entry, f"{path}/bare")
    bare = CLASS_READER[entry.saved_class].load(f"{path}/bare")
    assembled_model(bare, model, entry.feature_cols).write().save(f"{path}/assembled")
    return entry


def publish_model(spark: SparkSession, assembled: PipelineModel, folder: str) -> str:
    """Make ``assembled`` the model that :func:`published_model` gives for ``folder``.

    It is saved whole beside earlier ones first. Then one small file that names the model in force
    is replaced in a single step, so readers get the old model or the new one, never a part.
    """
    version = uuid.uuid4().hex
    assembled.write().save(f"{folder}/versions/{version}")
    replace_file(spark, f"{folder}/current", version)
    return version


def published_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model in force in ``folder``, with its feature order."""
    return PipelineModel.load(f"{folder}/versions/{spark.read.text(f'{folder}/current').first()['value']}")


def parameter_tables(spark: SparkSession, tables_dir: str) -> ParameterTables:
    from scorewatch.sources.tables import read_table

    return ParameterTables(
        read_table(spark, tables_dir, "saved_models"),
        read_table(spark, tables_dir, "forest_nodes"),
        read_table(spark, tables_dir, "mlp_weights"),
        read_table(spark, tables_dir, "kmeans_centers"),
    )


@dataclass(frozen=True)
class LoadedModel:
    """An exported model reloaded from its folder, ready to score."""

    name: str
    kind: str
    feature_cols: tuple[str, ...]
    saved_class: str
    path: str
    assembled: PipelineModel


class ModelShelf:
    """Exports frozen models into one folder and reloads them for scoring.

    Within one Python process a model exported from unchanged files is reused,
    so several jobs over the same tables export each model once.
    """

    _exported: dict = {}
    _loaded: dict = {}

    def __init__(self, spark: SparkSession, tables: ParameterTables, root: str):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        files = []
        for df in (tables.saved_models, tables.forest_nodes, tables.mlp_weights,
                   tables.kmeans_centers):
            files.extend(sorted(df.inputFiles()))
        # A table rewritten in place has new lengths or times, and so gives new exports.
        self._key = tuple(f"{f} {version}" for f, version in file_versions(spark, files))

    def get(self, model: str) -> LoadedModel:
        key = (self._key, model)
        found = self._exported.get(key)
        if found is None or not exists(self.spark, found[0]):
            digest = hashlib.sha1("|".join(self._key).encode()).hexdigest()[:12]
            path = f"{self.root}/{digest}/{model}"
            entry = export_model(self.spark, self.tables, model, path, overwrite=False)
            found = (path, entry)
            self._exported[key] = found
        path, entry = found
        key = (self.spark.sparkContext.applicationId, path)
        loaded = self._loaded.get(key)
        if loaded is None:
            loaded = PipelineModel.load(f"{path}/assembled")
            self._loaded[key] = loaded
        return LoadedModel(model, entry.kind, entry.feature_cols, entry.saved_class, path, loaded)

    def models_with_parameters(self, kinds=("forest", "mlp", "kmeans")) -> list[str]:
        """Catalogue models of the given kinds that have parameter rows, by name."""
        t = self.tables
        have = (t.forest_nodes.select("model").union(t.mlp_weights.select("model"))
                .union(t.kmeans_centers.select("model")).distinct())
        rows = (t.saved_models.where(F.col("kind").isin(list(kinds)))
                .join(have, "model", "left_semi").select("model").collect())
        return sorted(r["model"] for r in rows)
