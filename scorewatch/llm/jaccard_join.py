"""Joining documents whose word shingles overlap, by chosen paths.

Each document is its set of five-word shingles. A run splits the sets recursively:
at every level a set follows those of its shingles that a shared random function
selects, about ``1 / threshold`` of them whatever its size, so similar sets tend to
take the same path. A bucket with many sets is split on, unless most of them are much
alike. Where paths end, all sets of a bucket are compared exactly. One run finds a pair at
the threshold about every other time; runs are repeated until almost none is missed.
Equal sets are joined first and count as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import keep, map_batches, read_table, written

SHINGLE, THRESHOLD = 5, 0.8
#: Levels of every path, and runs: a pair at the threshold is found with probability 0.9995.
LEVELS, RUNS = 2, 12
#: Buckets with more sets are split on, up to this level. A set then follows a few more of its
#: shingles, so a pair at the threshold that only meets there is still found with probability 0.99.
LARGE, MOST_LEVELS, MORE = 1024, 6, 1.25
#: Buckets whose sets overlap by this much on average are compared, as splitting wouldn't part them.
ALIKE = 0.5
#: Buckets with more sets are compared block by block, in several tasks.
BLOCK = 1024

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SIGNED = pa.list_(pa.int64())


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _A
    x ^= x >> np.uint64(29)
    x *= _B
    return x


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles (in lower case). A text with fewer
    words is one shingle. Spark gives the Python workers of an application one hash seed."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    out = h[:max(1, len(h) - SHINGLE + 1)].copy()
    for k in range(1, min(SHINGLE, len(h))):
        out = _mix(out) + h[k:k + len(out)]
    return np.unique(_mix(out))


def _follower(sets: list[np.ndarray], threshold: float, more: float = 1.0):
    """A function that takes paths, and the set that each belongs to, one level on."""
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    tokens = np.concatenate([np.zeros(0, np.uint64), *sets])
    chance = np.minimum(1.0, more / (threshold * np.maximum(sizes, 1)))
    limit = np.minimum(chance * 2.0 ** 64, 2.0 ** 64 - 2048).astype(np.uint64)

    def follow(path: np.ndarray, at: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The new paths, their sets, and the places of the paths that they go on from."""
        n = sizes[at]
        place = np.arange(n.sum()) + np.repeat(first[at] - (np.cumsum(n) - n), n)
        seen = _mix(tokens[place] ^ np.repeat(path, n))
        chosen = np.flatnonzero(seen <= np.repeat(limit[at], n))
        came = np.repeat(np.arange(len(at)), n)[chosen]
        return _mix(seen[chosen] + np.uint64(run)), at[came], came
    return follow


def paths(sets: list[np.ndarray], threshold: float = THRESHOLD, levels: int = LEVELS,
          runs: int = RUNS) -> list[np.ndarray]:
    """The ends of the paths that each set takes, over all runs."""
    follow, owners, ends = _follower(sets, threshold), [], []
    for run in range(1, runs + 1):
        at = np.flatnonzero([len(s) for s in sets])
        path = _mix(np.full(len(at), run, np.uint64))
        for _ in range(levels):
            path, at, _ = follow(path, at, run)
        owners.append(at)
        ends.append(path)
    owner, end = np.concatenate(owners), np.concatenate(ends)
    order = np.argsort(owner, kind="stable")
    return np.split(end[order].view(np.int64), np.searchsorted(owner[order], np.arange(1, len(sets))))


def _signer(threshold: float, runs: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                sets = [shingles(x.as_py() or "") for x in part.column("text")]
                ids = [hash(s.tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("hash"), pa.array(ids, pa.int64()),
                     pa.array(paths(sets, threshold, runs=runs), _SIGNED)], ["key", "hash", "set", "ends"])
    return sign


def _shingler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield pa.RecordBatch.from_arrays(
                [part.column("set"), pa.array([shingles(x.as_py()).tobytes() for x in part.column("text")],
                                              pa.binary())], ["set", "shingles"])


def signs(tokens: np.ndarray) -> int:
    """64 random bits, eight from the smallest of a set's tokens in each of eight classes. Two sets
    have the same smallest token as often, on average, as they overlap; other bits agree by chance."""
    kind, first = np.unique(tokens & np.uint64(7), return_index=True)
    least = np.zeros(8, np.uint8)
    least[kind.astype(np.int64)] = _mix(tokens[first]) >> np.uint64(56)
    return int(least.view(np.int64)[0])


def likeness() -> Column:
    """How much the sets of a group overlap on average, by their ``signs``: bits that agree by
    chance cancel out in the mean, those of shared tokens add up."""
    means = [F.avg(F.shiftright("signs", bit).bitwiseAND(F.lit(1)) * 2 - 1) for bit in range(64)]
    return sum((m * m for m in means[1:]), means[0] * means[0]) / 64


def _splitter(threshold: float):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                rows = batch.slice(start, 128).to_pylist()
                sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
                bits = [signs(s) for s in sets]
                at = np.repeat(np.arange(len(rows)), [len(r["ends"]) for r in rows])
                ends = np.array([e for r in rows for e in r["ends"]], np.int64)
                path, _, came = _follower(sets, threshold, MORE)(ends.view(np.uint64), at, 0)
                onward = np.split(path.view(np.int64), np.searchsorted(came, np.arange(1, len(ends))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([rows[i]["set"] for i in at], pa.int64()), pa.array(ends),
                     pa.array([bits[i] for i in at], pa.int64()), pa.array(onward, _SIGNED)],
                    ["set", "end", "signs", "onward"])
    return split


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[token] > 1
    _, token = np.unique(token[shared], return_inverse=True)
    owner, out = owner[shared], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [low, low + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], token[a:b] - low] = 1
        out += held @ held.T
    return out


def _compare(rows: list[dict], threshold: float) -> Iterator[tuple[int, int, int]]:
    """(set, linked documents, smallest set linked with it here) for the sets of a bucket. A pair
    that meets in several buckets is counted in the first; between blocks, only pairs of
    different blocks count, unless the bucket is compared with itself."""
    rows = list({r["set"]: r for r in rows}.values())
    if len(rows) < 2:
        return
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    both = overlaps(sets)
    near = np.triu(both >= threshold * (sizes[:, None] + sizes - both) - 1e-3, 1)
    if len({r["block"] for r in rows}) > 1:
        block = np.array([r["block"] for r in rows])
        near &= block[:, None] != block
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    ends, here = [set(r["ends"]) for r in rows], rows[0]["end"]
    for i, j in np.argwhere(near).tolist():
        a, b = find(i), find(j)
        root[a] = b
        if min(ends[i] & ends[j]) == here:
            links[i] += rows[j]["copies"]
            links[j] += rows[i]["copies"]
    least: dict[int, int] = {}
    for i, r in enumerate(rows):
        least[find(i)] = min(least.get(find(i), r["set"]), r["set"])
    for i, r in enumerate(rows):
        if links[i] or least[find(i)] != r["set"]:
            yield r["set"], links[i], least[find(i)]


def _comparer(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for start in range(0, batch.num_rows, 256)
                for r in batch.slice(start, 256).to_pylist())
        for _, bucket in groupby(rows, key=lambda r: (r["end"], r["pair"])):
            found = list(_compare(list(bucket), threshold))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 ["set", "links", "near"])
    return compare


def _count_buckets(members: DataFrame) -> DataFrame:
    """``end, n, x, y`` for buckets of several sets: their number and two digests of them."""
    return written(members.groupBy("end").agg(
        F.count("*").alias("n"), F.bit_xor("set").alias("x"), F.bit_xor(F.xxhash64("set")).alias("y"))
        .where("n > 1"), "buckets")


def split_large_buckets(members: DataFrame, shingled: Callable[[DataFrame], DataFrame],
                        threshold: float) -> tuple[DataFrame, DataFrame]:
    """``members`` (``set, end``) and their buckets after all that are large, and whose sets
    are not much alike, have been split on. ``shingled`` gives the shingles of sets."""
    buckets, sets = _count_buckets(members), None
    placed, counted, newest = members, buckets, members
    for _ in range(LEVELS, MOST_LEVELS):
        large = written(buckets.where(F.col("n") > LARGE).select("end"), "large-buckets")
        if large.isEmpty():
            break
        inside = written(newest.join(large, "end").groupBy("set").agg(F.collect_list("end").alias("ends")), "inside")
        sets = sets or written(shingled(inside.select("set")), "large-sets")
        onward = written(map_batches(sets.join(inside, "set"), _splitter(threshold),
                                     "set long, end long, signs long, onward array<long>"), "onward")
        split = written(onward.groupBy("end").agg(likeness().alias("likeness"))
                        .where(F.col("likeness") < ALIKE).select("end"), "split")
        newest = written(onward.join(split, "end").select("set", F.explode("onward").alias("end")).distinct(), "members")
        buckets = _count_buckets(newest)
        placed = placed.join(split, "end", "left_anti").select("set", "end").union(newest)
        counted = counted.join(split, "end", "left_anti").union(buckets)
    return placed, counted


def connect(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges`` (``a, b``): the smallest node that it is
    connected with. Labels spread along the edges and then jump to their own label's label,
    so long chains take few rounds."""
    both = keep(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")))
    while True:
        heard = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("heard")))
        spread = labels.join(heard, "node").select("node", "label", F.least("label", "heard").alias("new"))
        onward = spread.select(F.col("node").alias("new"), F.col("new").alias("next"))
        jumped = keep(spread.join(onward, "new", "left").select(
            "node", "label", F.least("new", "next").alias("new")))
        changed = not jumped.where("new != label").isEmpty()
        labels = jumped.select("node", F.col("new").alias("label"))
        if not changed:
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD, runs: int = RUNS) -> DataFrame:
    """One row per document: ``key, class_id, n_links``.

    ``class_id`` is the smallest key among all documents connected with it by links;
    ``n_links`` counts the other documents whose shingles overlap with its own by
    ``threshold`` or more, equal ones included. Pairs are counted where they meet and
    never listed.

    Null, empty and blank texts have no shingles, no links and a class each. Texts under five
    words match only equal ones. Repeated rows are copies of each other. Documents without
    a key take the class of those they are linked with, or none.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                       F.xxhash64(F.col(text)).alias("hash"))
    signed = keep(map_batches(rows, _signer(threshold, runs), "key long, hash long, set long, ends array<long>"))
    held = signed.where("set IS NOT NULL")
    texts = held.groupBy("set").agg(F.count("*").alias("copies"), F.min("key").alias("least"),
                                    F.min(F.struct("key", "hash")).alias("one"))

    def shingled(some: DataFrame) -> DataFrame:
        wanted = some.select("set", F.col("one.key").alias("key"), F.col("one.hash").alias("hash"))
        found = rows.join(wanted, rows["hash"].eqNullSafe(wanted["hash"]) & rows["key"].eqNullSafe(wanted["key"]))
        return map_batches(found.select("set", "text"), _shingler, "set long, shingles binary")
    members, buckets = split_large_buckets(held.select("set", F.explode("ends").alias("end")).distinct(),
                                           lambda some: shingled(some.join(texts, "set")), threshold)
    # Buckets with the same sets say the same: one of them is compared.
    buckets = buckets.groupBy("n", "x", "y").agg(F.min("end").alias("end")).select("end", "n")
    placed = keep(members.join(buckets, "end").groupBy("set").agg(
        F.collect_list(F.struct("end", "n")).alias("buckets")).join(texts, "set"))
    sets = shingled(placed)
    blocks = F.ceil(F.col("b.n") / BLOCK).cast("long")
    spread = (placed.select("set", "copies", F.transform("buckets", lambda b: b["end"]).alias("ends"),
                            F.explode("buckets").alias("b"))
              .withColumn("block", F.pmod(F.xxhash64("set"), blocks))
              .select("set", "copies", "ends", F.col("b.end").alias("end"), "block",
                      F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other:
                                F.least("block", other) * blocks + F.greatest("block", other))).alias("pair")))
    compared = sets.join(spread, "set").repartition("end", "pair").sortWithinPartitions("end", "pair")
    links = keep(map_batches(compared, _comparer(threshold), "set long, links long, near long"))
    labels = connect(links.where("set != near").select(F.col("set").alias("a"), F.col("near").alias("b")))
    counted = links.groupBy("set").agg(F.sum("links").alias("links"))
    known = (texts.select("set", "copies", "least").join(counted, "set", "left")
             .join(labels.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("label", F.coalesce("label", "set")))
    classes = known.groupBy("label").agg(F.min("least").alias("class_id"))
    named = known.join(classes, "label").select(
        "set", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (signed.select("key", "set").join(named, "set", "left")
            .select(F.col("key").alias(key), F.when(F.col("set").isNull(), F.col("key"))
                    .otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
