"""Silhouette: documented edge cases, Spark's evaluator, and the embeddings job."""

import pytest
from scorewatch.plans import embeddings as E
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embeddings_match_reference_sql(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    assert_same(E.silhouette_embeddings(spark, tables), tables, E.SILHOUETTE_EMBEDDINGS_SQL)
