"""Frozen-model scoring against reference SQL computed from the parameter tables."""

import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from scorewatch.plans import models as M
from tests.oracle import assert_same

JOBS = [
    ("score_readings_forest", M.score_readings_forest, M.SCORE_READINGS_FOREST_SQL),
    ("score_readings_mlp", M.score_readings_mlp, M.SCORE_READINGS_MLP_SQL),
    ("assign_reading_clusters", M.assign_reading_clusters, M.ASSIGN_READING_CLUSTERS_SQL),
    ("cluster_sizes", M.cluster_sizes, M.CLUSTER_SIZES_SQL),
    ("silhouette_frozen_clusters", M.silhouette_frozen_clusters, M.SILHOUETTE_FROZEN_CLUSTERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    tables = f"{data_dir}/{scale}"
    assert_same(job(spark, tables), tables, sql)


def test_export_refuses_existing_folder_and_reloads_by_class(spark, data_dir, tmp_path):
    from pyspark.ml.clustering import KMeansModel

    from scorewatch.models import frozen as Z

    tables = Z.parameter_tables(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "sentinel")
    entry = Z.export_model(spark, tables, "sentinel_v3", path)
    assert entry.kind == "kmeans"
    with pytest.raises(FileExistsError):
        Z.export_model(spark, tables, "sentinel_v3", path)
    Z.export_model(spark, tables, "sentinel_v3", path, overwrite=True)
    model = Z.load_model(f"{path}/bare")
    assert isinstance(model, KMeansModel) and len(model.clusterCenters()) == 5


def test_model_without_parameters_is_not_exported(spark, data_dir, tmp_path):
    from scorewatch.models import frozen as Z

    tables = Z.parameter_tables(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError):
        Z.export_model(spark, tables, "forest_v2", str(tmp_path / "v2"))


def test_rewritten_parameters_give_new_scores(spark, data_dir, tmp_path):
    small = f"{data_dir}/sf0.001"
    for name in ("saved_models", "forest_nodes", "mlp_weights", "kmeans_centers", "readings"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path)
    undecided = F.abs(F.col("probability")[1] - 0.5) < 1e-12
    assert M.score_readings_mlp(spark, str(tmp_path)).where(~undecided).count()
    duckdb.sql(f"SELECT * REPLACE (list_transform(weights, lambda x: 0.0::DOUBLE) AS weights) "
               f"FROM '{small}/mlp_weights.parquet'").write_parquet(f"{tmp_path}/mlp_weights.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert not M.score_readings_mlp(spark, str(tmp_path)).where(~undecided).count()


def test_a_cycle_between_tree_nodes_is_an_error(spark):
    from scorewatch.models import frozen as Z

    nodes = spark.createDataFrame([(0, 0, 1, 2), (0, 1, 0, 2), (0, 2, -1, -1)],
                                  "tree_id int, node_id int, left_child int, right_child int")
    with pytest.raises(ValueError, match="cycle"):
        Z.preorder_nodes(nodes)
