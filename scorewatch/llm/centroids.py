"""Clustering vectors around centroids, with an exact search that stops early.

Vectors become integers and pass through the Walsh-Hadamard transform, which multiplies
every squared distance by the number of components. Its first coefficients describe whole
halves and quarters of a vector, the last ones neighbouring components. Distances are summed
from coarse to fine: a centroid whose sum already exceeds the whole distance of another one
is out, and only those left are summed to the end. All numbers are integers, so the nearest
centroid and its distance are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from scorewatch.llm.common import map_batches, read_table

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Integers stay within this, so that the sums of their squares fit 64 bits.
LARGEST = 2 ** 21
#: Coefficients in the first step of a search; each step doubles them.
FIRST = 8


def transform(vectors: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard coefficients of each row, the coarsest first. The number of components
    must be a power of two."""
    n, size = vectors.shape
    out = vectors.reshape(n, 1, size)
    while out.shape[2] > 1:
        left, right = out[:, :, 0::2], out[:, :, 1::2]
        out = np.concatenate([left + right, left - right], axis=1)
    # The sums and differences of neighbours came first, and set the lowest bit of the place.
    bits = size.bit_length() - 1
    place = np.arange(size)
    coarse = sum((place >> b & 1) << (bits - 1 - b) for b in range(bits)) if bits else place
    return out[:, coarse, 0]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equally near ones) and its squared
    distance, both given by their coefficients."""
    def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((a - b) ** 2).sum(-1)
    size = vectors.shape[1]
    so_far = squares(vectors[:, None, :FIRST], centroids[None, :, :FIRST])
    bound = squares(vectors, centroids[so_far.argmin(1)])
    row, centroid = np.nonzero(so_far <= bound[:, None])
    so_far, low = so_far[row, centroid], FIRST
    while low < size:
        so_far = so_far + squares(vectors[row, low:2 * low], centroids[centroid, low:2 * low])
        left = so_far <= bound[row]
        row, centroid, so_far, low = row[left], centroid[left], so_far[left], 2 * low
    least = np.minimum.reduceat(so_far, np.searchsorted(row, np.arange(len(vectors)))) if len(row) else so_far
    hits = np.flatnonzero(so_far == least[row])
    first = hits[np.unique(row[hits], return_index=True)[1]]
    return centroid[first], least // size


def _integers(column: pa.ListArray, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _searcher(centroids: np.ndarray, sums: bool):
    """Assigns the vectors of a partition; with ``sums`` only the sums per cluster come out."""
    count, size = centroids.shape
    known, rows = transform(centroids), max(1, 2 ** 16 // count)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                vectors = _integers(part.column(1), size)
                cluster, distance = nearest(transform(vectors), known)
                if sums:
                    np.add.at(total, cluster, vectors)
                    members += np.bincount(cluster, minlength=count)
                else:
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                        [part.schema.names[0], "cluster", "distance"])
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(count, dtype=np.int32)), pa.array(members), pa.array(list(total))],
                ["cluster", "members", "total"])
    return search


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64,
                    clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """``key, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector.

    The centroids start as the ``clusters`` vectors whose keys have the smallest hashes (with
    ``seed``), in that order. In each of the ``rounds`` every vector joins its nearest centroid
    and centroids move to the mean of their vectors, rounded down; those without any stay.

    Vectors that are null, have another number of components than ``size`` (a power of two from
    8 on), or a component that is null or not finite are left out. Components beyond 8,192 count
    as 8,192. Repeated rows count each; vectors without a key are clustered too, but start no
    centroid while others can. Equally near centroids: the one with the smaller number. An
    empty table gives an empty one.

    The input is read once per round. Only the centroids and the sums per cluster and task
    leave the tasks.
    """
    if size < FIRST or size & (size - 1):
        raise ValueError("size must be a power of two from 8 on")
    spark, limit = rows.sparkSession, float("inf")
    valid = rows.where(F.size(vector) == size).where(F.forall(vector, lambda x: F.abs(x) < limit)).select(
        key, F.col(vector).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = valid.orderBy(order.asc_nulls_last(), "vector").limit(clusters).toArrow().combine_chunks()
    kind = StructType([valid.schema[0], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not first.num_rows:
        return spark.createDataFrame([], kind).selectExpr(
            "*", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    centroids = np.concatenate([_integers(c, size) for c in first.column("vector").chunks])
    for _ in range(rounds):
        found = map_batches(valid, _searcher(centroids, True), "cluster int, members long, total array<long>")
        for r in found.groupBy("cluster").agg(F.sum("members").alias("members"), F.array(
                *[F.sum(F.get("total", F.lit(i))) for i in range(size)]).alias("total")).collect():
            if r["members"]:
                centroids[r["cluster"]] = np.array(r["total"]) // r["members"]
    assigned = map_batches(valid, _searcher(centroids, False), kind)
    inertia = {r["cluster"]: r["inertia"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, n in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among 40."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
