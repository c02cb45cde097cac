"""Cluster quality of the shared wide embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators.clustering import silhouette
from scorewatch.sources.tables import read_table


def usable_embeddings(df: DataFrame) -> tuple[DataFrame, int]:
    """Rows with a label and a complete embedding of the most common length (ties:
    the larger length), elements widened to double; returns the rows and the length."""
    vec = F.col("embedding").cast("array<double>")
    clean = (df.where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
             .withColumn("_v", vec)
             .where(~F.exists("_v", lambda e: e.isNull() | F.isnan(e)))
             .withColumn("_len", F.size("_v")))
    top = (clean.groupBy("_len").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.desc("_len")).first())
    dims = int(top["_len"]) if top else 0
    return clean.where(F.col("_len") == dims), dims


def silhouette_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the embeddings with each row's label as its cluster."""
    rows, dims = usable_embeddings(read_table(spark, tables_dir, "embeddings"))
    sil = silhouette(rows, "_v", "label", dims)
    return sil.select("silhouette", "rows", "clusters", F.lit(dims).cast("int").alias("dims"))


SILHOUETTE_EMBEDDINGS_SQL = """
WITH clean AS (
  SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS x FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda e: e IS NULL OR isnan(e))) = 0),
lens AS (SELECT len(x) AS l, count(*) AS n FROM clean GROUP BY 1),
dims AS (SELECT l FROM lens ORDER BY n DESC, l DESC LIMIT 1),
pts AS (SELECT vec_id AS rid, label AS cluster, x, list_sum(list_transform(x, lambda e: e * e)) AS xx
        FROM clean WHERE len(x) = (SELECT l FROM dims)),
m AS (SELECT cluster, count(*) AS n, sum(xx) AS sq FROM pts GROUP BY cluster),
t AS (SELECT p.cluster, i, sum(p.x[i + 1]) AS t
      FROM pts p, range((SELECT l FROM dims)) r(i) GROUP BY p.cluster, i),
tv AS (SELECT cluster, list(t ORDER BY i) AS t FROM t GROUP BY cluster),
d AS (SELECT p.rid, p.cluster AS own, m.cluster, m.n,
             p.xx + m.sq / m.n - 2.0 * list_sum(list_transform(range(len(p.x)),
               lambda i: p.x[i + 1] * tv.t[i + 1])) / m.n AS d
      FROM pts p, m JOIN tv ON tv.cluster = m.cluster),
s AS (SELECT rid, max(CASE WHEN cluster = own THEN n END) AS n_own,
             max(CASE WHEN cluster = own THEN d * n / (n - 1) END) AS a,
             min(CASE WHEN cluster <> own THEN d END) AS b FROM d GROUP BY rid)
SELECT CASE WHEN (SELECT count(*) FROM m) < 2 THEN NULL
            ELSE avg(CASE WHEN n_own <= 1 OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END) END
         AS silhouette,
       CAST(count(*) AS BIGINT) AS rows, CAST((SELECT count(*) FROM m) AS INTEGER) AS clusters,
       CAST((SELECT l FROM dims) AS INTEGER) AS dims
FROM s"""
