"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of a document's hash. Only a bucket
that is too large is split on one more bit, so shards stay within their byte
limit, and as the corpus grows only the shards that overflow are parted; all
others keep their documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import keep, read_table

SHARD_BYTES = 32 * 1024 * 1024
#: Bits of the hash; those after KEY_BITS tell apart rows whose key and text are equal.
BITS, KEY_BITS = 62, 40
#: Bits that the directory looks ahead of the expected depth in one pass.
AHEAD = 4


def _prefix(bits: Column, depth: int | Column) -> Column:
    """The first ``depth`` of the BITS bits, as a number."""
    return F.call_function("shiftright", bits, (F.lit(BITS) - depth).cast("int"))


def _sums(cells: DataFrame, known: int, depth: int) -> DataFrame:
    """Bytes of every bucket from depth ``known`` to ``depth``, rolled up from its cells."""
    return (cells.select(F.explode(F.sequence(F.lit(known), F.lit(depth))).alias("depth"),
                         "cell", "bytes", "rows")
            .select("depth", F.call_function("shiftright", "cell", F.lit(depth) - F.col("depth"))
                    .alias("prefix"), "bytes", "rows")
            .groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))


def shard_directory(sized: DataFrame, limit: int) -> tuple[DataFrame, list[int]]:
    """The directory for ``sized`` (``bits, bytes``): ``depth, prefix, bytes, rows`` of each
    shard, and the depths at which it looked."""
    total = sized.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    known, depth = 0, min(BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + AHEAD)
    rest, shards, looked = sized, None, []
    while True:
        cells = (rest.groupBy(_prefix(F.col("bits"), depth).alias("cell"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        buckets = keep(_sums(cells, known, depth))
        # A bucket is a shard if it fits and the bucket that it was split from did not.
        over = buckets.where(F.col("bytes") > limit)
        parents = over.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        fits = buckets.where(F.col("bytes") <= limit)
        below = (fits.withColumn("parent", F.call_function("shiftright", "prefix", F.lit(1)))
                 .join(parents, ["depth", "parent"], "left_semi").drop("parent"))
        new = below.unionByName(fits.where(F.col("depth") == known)) if known == 0 else below
        if depth == BITS:  # rows that no bit parts: a shard of its own
            new = new.unionByName(over.where(F.col("depth") == BITS))
        shards = new if shards is None else shards.unionByName(new)
        looked.append(depth)
        full = over.where(F.col("depth") == depth).select(F.col("prefix").alias("cell"))
        if depth == BITS or full.isEmpty():
            return shards, looked
        rest = (rest.withColumn("cell", _prefix(F.col("bits"), depth))
                .join(full, "cell", "left_semi").drop("cell"))
        known, depth = depth, min(BITS, depth + 2 * AHEAD)


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``key, n_bytes, shard, depth, shard_bytes, shard_rows``.

    ``shard`` is the hash prefix in binary (empty while everything fits one shard).
    Sizes are UTF-8 bytes of the whole text; a null text has none. A document larger
    than the limit stands alone in a shard above it. Repeated keys are parted by their
    text, and rows equal in both by their place in the input. An empty table gives no
    rows; other columns are ignored.
    """
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << (BITS - KEY_BITS)))
    sized = docs.select(
        F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"),
        (F.call_function("shiftrightunsigned", F.xxhash64(F.col(key), F.col(text)), F.lit(64 - KEY_BITS))
         * F.lit(1 << (BITS - KEY_BITS)) + place).alias("bits"))
    sized = keep(sized)
    shards, looked = shard_directory(sized, limit)
    # A shard covers a run of cells at the first depth looked at that is as deep as itself.
    found = None
    for at, last in zip(looked, [-1, *looked]):
        span = F.lit(at) - F.col("depth")
        here = shards.where((F.col("depth") <= at) & (F.col("depth") > last)).select(
            F.explode(F.sequence(
                F.call_function("shiftleft", "prefix", span),
                F.call_function("shiftleft", F.col("prefix") + 1, span) - 1)).alias("cell"),
            F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), "0").alias("shard"),
            "depth", F.col("bytes").alias("shard_bytes"), F.col("rows").alias("shard_rows"))
        part = sized.withColumn("cell", _prefix(F.col("bits"), at)).join(here, "cell").drop("cell")
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("key").alias(key), F.col("bytes").alias("n_bytes"),
                        "shard", "depth", "shard_bytes", "shard_rows")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, at most 32 MiB of text each."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
