"""Near-duplicate documents by their SimHash fingerprints, compared around anchor points.

Fingerprints that differ in at most three of 64 bits agree in one half but for one bit. The
anchors of a half are the words of the perfect Hamming code of 31 bits: every point lies
within one bit of exactly one anchor, its home. A fingerprint goes to all anchors within that
radius plus the one bit, at most 16 in each half, so it meets every near one at that one's
home. There, whole fingerprints are compared. A bit of each half takes no part in the anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import map_batches, read_table, written
from scorewatch.llm.jaccard_join import connect

SHINGLE, SEED, MAX_BITS = 3, 42, 3
#: Anchors with more fingerprints are compared block by block, in several tasks.
BLOCK = 2048
#: Shingles whose bits are counted at once.
STEP = 1 << 16

_PLACES = range(1, 32)
#: For each sum of places, the pairs of places that give it.
_PAIRS = np.array([[0] * 15] + [[1 << i | 1 << (i ^ s) for i in _PLACES if i < i ^ s] for s in _PLACES], np.uint64)


def fingerprint(text: str | None) -> int:
    """64 bits, each set if more than half of the text's shingles have it in their hash."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count, ones = max(1, len(words) - SHINGLE + 1), np.zeros(64, np.int64)
    for at in range(0, count, STEP):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + SHINGLE]), SEED)
                              for i in range(at, min(at + STEP, count))), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def _fingerprinter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([fingerprint(t.as_py()) for t in batch.column(1)], pa.int64())],
            ["key", "fingerprint"])


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, whether it is the row's home) for all anchors near enough to each half."""
    half = half & np.uint64(2 ** 32 - 2)
    # The places of the set bits, added without carry, name the bit to flip for the home.
    place = np.zeros(len(half), np.int64)
    for k in range(5):
        held = np.uint64(sum(1 << i for i in _PLACES if i >> k & 1))
        place |= (np.bitwise_count(half & held) & 1).astype(np.int64) << k
    home = np.where(place > 0, half ^ (np.uint64(1) << place.astype(np.uint64)), half)
    row = np.arange(len(half))
    away = np.flatnonzero(place)
    others = half[away, None] ^ _PAIRS[place[away]]
    return (np.concatenate([row, np.repeat(away, 15)]), np.concatenate([home, others.ravel()]),
            np.arange(len(half) + 15 * len(away)) < len(half))


def _placer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        bits = prints.view(np.uint64)
        for side in range(2):
            row, anchor, home = anchors(bits >> np.uint64(32 * side) & np.uint64(2 ** 32 - 1))
            # The lowest bit of an anchor is free, and tells the half.
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.astype(np.int64) + side), pa.array(prints[row]), pa.array(home)],
                ["anchor", "fingerprint", "home"])


def linked(prints: np.ndarray, home: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[int, int]]:
    """Each of the fingerprints with the smallest one it is connected with, by links that have an
    end in ``home``. Fingerprints without a smaller one are left out."""
    prints, first = np.unique(prints, return_index=True)
    bits, here = prints.view(np.uint64), np.flatnonzero(home[first])
    near = np.bitwise_count(bits[here, None] ^ bits) <= max_bits
    label, count = np.arange(len(prints)), len(prints)
    while True:
        least = np.where(near, label, count).min(1)
        new = np.minimum(label, np.where(near, least[:, None], count).min(0))
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(count))
    return zip(prints[moved].tolist(), prints[label[moved]].tolist())


def _comparer(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
            """Links within the sorted groups, where more than one fingerprint met."""
            start = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(1)]))
            end = np.append(start[1:], len(group))
            found = [x for a, b in zip(start[end - start > 1].tolist(), end[end - start > 1].tolist())
                     if home[a:b].any() for x in linked(prints[a:b], home[a:b], max_bits)]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else
                                              [pa.array([], pa.int64())] * 2, ["a", "b"])
        held = None
        for batch in batches:
            new = [np.stack([batch.column(i).to_numpy() for i in (0, 1)], 1), batch.column(2).to_numpy(),
                   batch.column(3).to_numpy(zero_copy_only=False)]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            # The last group may go on in the next batch.
            whole = len(held[0]) - int((held[0][::-1] == held[0][-1]).all(1).argmin() or len(held[0]))
            if whole:
                yield links(*[x[:whole] for x in held])
                held = [x[whole:] for x in held]
        if held is not None and len(held[0]):
            yield links(*held)
    return compare


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints (``fingerprint``) that differ in up
    to ``max_bits`` bits, directly or over others. A group of near ones gives about as many links
    as it has members, not all pairs."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    placed = map_batches(prints.select("fingerprint"), _placer, "anchor long, fingerprint long, home boolean")
    crowded = written(placed.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
                      .where("blocks > 1"), "crowded-anchors")
    block, blocks = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.col("blocks")
    pairs = F.when(blocks.isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.least(block, other) * blocks + F.greatest(block, other)))
    spread = placed.join(crowded, "anchor", "left").select("anchor", F.explode(pairs).alias("pair"), "fingerprint", "home")
    met = spread.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
    return map_batches(met, _comparer(max_bits), "a long, b long").distinct()


def fingerprint_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           max_bits: int = MAX_BITS) -> DataFrame:
    """``key, fingerprint, component_id`` of each document: its fingerprint in hexadecimal digits,
    and the smallest key among all documents that are connected with it.

    Fingerprints link if at most ``max_bits`` bits (0 to 3) differ. They come from all runs of
    three words, in lower case (A-Z); a text with fewer words is one run. Null, empty and blank
    texts have the fingerprint zero and link like any other. Repeated rows have one component.
    Documents without a key take the component of those they are linked with, or none.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    signed = written(map_batches(rows, _fingerprinter, "key long, fingerprint long"), "fingerprints")
    distinct = written(signed.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    labels = written(connect(near_fingerprints(distinct, max_bits)), "fingerprint-labels").withColumnRenamed(
        "node", "fingerprint")
    known = distinct.join(labels, "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    least = known.groupBy("label").agg(F.min("least").alias("component_id"))
    named = known.join(least, "label").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return fingerprint_components(read_table(spark, tables_dir, "documents"))
