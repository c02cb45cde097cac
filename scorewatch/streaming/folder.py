"""Structured Streaming over a watched folder of observation CSV files.

Source: a whole-text file stream of the folder. Each new file is read once, in
modification-time order, as (file_name, dropped_at, content); a file rewritten
after it was consumed is not read again (the source's checkpointed file log
remembers it). The same array-based parser as the batch jobs turns each file
into numbered rows with the declared schema -- no inference pass, no shuffle.

Sinks:
* append-only parquet folders (exactly once through the file sink's log) for
  parsed and scored rows;
* per-batch monitor tables written from ``foreachBatch``: each micro-batch
  writes its rows into its own ``batch_id`` folder, so a replayed batch replaces
  its rows instead of adding to them.

Queries run with ``availableNow`` (drain what is there, then stop) or a
processing-time trigger; a restart on the same checkpoint resumes after the last
committed batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch import FEATURES
from scorewatch.operators import binary as B
from scorewatch.operators import clustering as C
from scorewatch.operators import dropfiles as D
from scorewatch.operators import score_log as L
from scorewatch.operators import scoring as R
from scorewatch.operators.ordered import running_totals
from scorewatch.session import materialize
from scorewatch.sources.files import exists, is_local, read_file
from scorewatch.sources.observations import WRITE_OPTIONS as CSV_OPTIONS

FILE_COLUMNS = ("file_name", "dropped_at")


def _file_name(encoded: Column) -> Column:
    """Spark gives names as parts of an address, with spaces and other signs encoded."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def watch_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1,
                 max_file_age: str = "36500d") -> DataFrame:
    """A stream of (file_name, dropped_at, content), one row per new file.

    ``max_file_age`` is generous by default so files keep their real drop times
    without being aged out; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(
        _file_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("dropped_at"),
        F.col("value").alias("content"))


def file_rows(files: DataFrame) -> DataFrame:
    """Every data line as (file_name, dropped_at, line_no, id, target, feature1..5)."""
    return D.rows_of(files, FILE_COLUMNS)


def scored_rows(files: DataFrame, models: Sequence) -> DataFrame:
    """Rows with five finite features, scored by every model in one pass."""
    return R.apply_models(R.scorable_rows(file_rows(files)), models)


def marked_scored_rows(files: DataFrame, models: Sequence) -> DataFrame:
    """Every data line plus one marker row (null line_no) per file without data
    lines, scored by every model in one pass, with ``_ok`` true on scorable lines.

    Lines that cannot be scored carry zero features through the models so the
    models' plan never sees a null or NaN; their outputs are ignored. Applying
    the models here, in the streaming plan, broadcasts each model once for the
    whole query instead of once per micro-batch.
    """
    rows = D.rows_of(files, FILE_COLUMNS, outer=True)
    ok = F.col("line_no").isNotNull() & R.all_finite_features()
    rows = rows.withColumn("_ok", ok)
    masked = rows.select(*[F.when(F.col("_ok"), F.col(c)).otherwise(F.lit(0.0)).alias(c)
                           if c in FEATURES else F.col(c) for c in rows.columns])
    return R.apply_models(masked, models)


#: How Spark writes a stream's progress. On local disks its default way starts several shell
#: commands for every micro-batch, which take longer than a small file's own work.
PROGRESS_FILES = "spark.sql.streaming.checkpointFileManagerClass"
BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

#: Tasks that look up a micro-batch's files. Spark's default is a task for every file, which takes far
#: longer to start than to run.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _start(df: DataFrame, writer_setup: Callable, checkpoint: str, trigger: dict | None):
    spark = df.sparkSession
    if spark.conf.get(PROGRESS_FILES, None) is None and is_local(spark, checkpoint):
        spark.conf.set(PROGRESS_FILES, BY_FILE_SYSTEM)
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, 2 * spark.sparkContext.defaultParallelism)
    w = df.writeStream.option("checkpointLocation", checkpoint)
    w = writer_setup(w)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def append_to_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   wait: bool = True, sink_format: str = "parquet"):
    """Append a stream to a folder of ``sink_format`` files (exactly once), or print it
    with ``console``; waits when ``wait``."""
    def setup(writer):
        writer = writer.format(sink_format).outputMode("append")
        return writer if sink_format == "console" else writer.option("path", path)
    q = _start(df, setup, checkpoint, trigger)
    if wait:
        q.awaitTermination()
    return q


def write_batch_partition(result: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's result as partition ``batch_id`` of ``path``,
    replacing only that partition (a replay rewrites, never duplicates)."""
    result.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def consumed_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """(file_name, dropped_at) of the files in a micro-batch, from the source's own record of them
    in the checkpoint. Files without a single byte are only found there: they give no rows."""
    record = f"{checkpoint}/sources/0/{batch_id}"
    if not exists(spark, record):
        record += ".compact"
    entries = [json.loads(line) for line in read_file(spark, record).splitlines() if line.startswith("{")]
    found = [e for e in entries if e["batchId"] == batch_id]
    return spark.createDataFrame(pa.table({
        "file_name": pa.array([unquote(e["path"].rsplit("/", 1)[-1]) for e in found], pa.string()),
        "dropped_at": pa.array([e["timestamp"] * 1000 for e in found], pa.int64()).cast(pa.timestamp("us", "UTC"))}))


def deliver(df: DataFrame, sinks: Mapping[str, str | None], checkpoint: str, trigger: dict | None = None,
            wait: bool = True):
    """Write every micro-batch of a stream to all ``sinks``: a folder for each file format, and
    ``console`` (with None) to print its rows.

    Each batch has its own ``batch_id`` folder in each sink. A batch that is run again, say after
    a failure between two sinks, replaces what it had written, so files neither lose nor repeat
    rows. The console may print them again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()  # scored by all tasks at once: the console takes one part after another
            for sink, path in sinks.items():
                if sink == "console":
                    print(f"batch {batch_id}", *batch.columns, sep="\t")
                    for row in batch.toLocalIterator():
                        print(*row, sep="\t")
                else:
                    (batch.write.format(sink).options(**(CSV_OPTIONS if sink == "csv" else {}))
                     .mode("overwrite").save(f"{path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    q = _start(df, lambda w: w.foreachBatch(handle), checkpoint, trigger)
    if wait:
        q.awaitTermination()
    return q


def monitor(files: DataFrame, per_batch: Callable, path: str, checkpoint: str,
            models: Sequence = (), trigger: dict | None = None, wait: bool = True):
    """Run ``per_batch(files, scored, batch_id)`` for every micro-batch and keep its
    result in ``path`` partitioned by batch_id.

    The models score the stream itself (see ``marked_scored_rows``); each
    micro-batch arrives scored and is cached while the monitor's aggregations
    run. ``files`` passed on lists the batch's files (header-only ones too),
    ``scored`` holds its scorable rows.
    """
    stream = marked_scored_rows(files, models)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            names = consumed_files(batch.sparkSession, checkpoint, batch_id)
            scored = batch.where(F.col("_ok")).drop("_ok")
            if len(names.take(2)) == 1:  # one file is read by one task, which can go on with its rows
                names, scored = names.coalesce(1), scored.coalesce(1)
            write_batch_partition(per_batch(names, scored, batch_id), path, batch_id)
        finally:
            batch.unpersist()

    q = _start(stream, lambda w: w.foreachBatch(handle), checkpoint, trigger)
    if wait:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------------------
# Per-batch monitors. Each takes the batch's files and its scored rows and
# returns rows keyed by file (files without scorable rows included).
# ---------------------------------------------------------------------------

def _names(files: DataFrame) -> DataFrame:
    return files.select(*FILE_COLUMNS).distinct()


def _long_pairs(scored: DataFrame, classifiers: Sequence) -> DataFrame:
    long = R.scores_long(scored, classifiers, ["file_name", "target"])
    return long.withColumnRenamed("target", "label")


def auroc_per_file(classifiers: Sequence) -> Callable:
    """Per (file, model): positives, negatives, AUROC (null when a class is missing)."""

    def run(files: DataFrame, scored: DataFrame, batch_id: int) -> DataFrame:
        counts = B.threshold_counts(_long_pairs(scored, classifiers), ["file_name", "model"],
                                    ranges=1)
        per = B.auroc_from_counts(counts, ["file_name", "model"])
        keys = _names(files).select(
            "file_name", F.explode(F.array(*[F.lit(m.name) for m in classifiers])).alias("model"))
        return (keys.join(per, ["file_name", "model"], "left")
                .select("file_name", "model",
                        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                        "auroc"))

    return run


def arrival_rank(files: DataFrame) -> DataFrame:
    """(file_name, dropped_at, _j): the batch's files numbered 1..k by arrival
    (dropped_at, then file_name)."""
    timed = _names(files).withColumn("_t", F.unix_micros("dropped_at"))
    return running_totals(timed, [], "_t", [], then_by=["file_name"]).select(
        *FILE_COLUMNS, F.col("position").alias("_j"))


#: Blocks of running counts that are merged into a larger one.
MERGED = 8


def _blocks(batches: int) -> list[tuple[int, int]]:
    """The fewest (level, number) blocks that hold the first ``batches`` micro-batches. A block of
    level k holds MERGED ** k of them."""
    out, at = [], 0
    while at < batches:
        level = 0
        while at % MERGED ** (level + 1) == 0 and at + MERGED ** (level + 1) <= batches:
            level += 1
        out.append((level, at // MERGED ** level))
        at += MERGED ** level
    return out


class RunningCounts:
    """Class counts per model and score over all micro-batches so far, kept in blocks.

    Each micro-batch writes its own counts only. Every eighth one also merges the last eight
    blocks into one of the next level. So what is stored grows with the input, and few blocks
    give the counts up to any batch. A block depends on its batches alone: a replay writes the
    same again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, blocks: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{self.path}/level={level}/block={number}" for level, number in blocks]
        found = [p for p in paths if exists(self.spark, p)]
        schema = "model string, score double, p long, n long"
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def before(self, batch_id: int) -> DataFrame:
        """Counts of all earlier micro-batches; a score may stand in several rows."""
        return self._read(_blocks(batch_id))

    def add(self, counts: DataFrame, batch_id: int) -> None:
        level, number = 0, batch_id
        while True:
            totals = counts.groupBy("model", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
            (totals.withColumns({"level": F.lit(level), "block": F.lit(number)}).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("level", "block").parquet(self.path))
            if (number + 1) % MERGED:
                break
            counts = self._read([(level, number - i) for i in range(MERGED)])
            level, number = level + 1, number // MERGED


def running_auroc(classifiers: Sequence, state_path: str,
                  bins: int | None = None) -> Callable:
    """Per (file, model): AUROC over every pair consumed up to and including the file.

    The counts behind it are kept in ``state_path`` (see ``RunningCounts``), so a replay or a
    restart gives the same values. A batch may hold any number of files: each one's value uses the
    earlier batches and the batch's files up to it, in arrival order, and all are worked out at
    once (see ``score_log.running_areas``). Areas come from the exact counts of all scores, never
    an average of per-file areas. With ``bins`` scores are binned first: no block holds more than
    ``bins`` rows per model, and ``error_bound`` tells how far the area may be from the exact one.
    """

    def run(files: DataFrame, scored: DataFrame, batch_id: int) -> DataFrame:
        state = RunningCounts(files.sparkSession, state_path)
        pairs = B.labelled_scores(_long_pairs(scored, classifiers), "score", "label",
                                  ["file_name", "model"])
        if bins:
            pairs = B.binned_scores(pairs, "score", bins)
        ranked = materialize(arrival_rank(files))
        per_file = materialize(pairs.join(ranked, "file_name")
                               .groupBy("model", F.col("_j").alias("batch_id"), "score")
                               .agg(F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("n")))
        state.add(per_file, batch_id)
        # All earlier batches count as one that came before the first file.
        earlier = state.before(batch_id).groupBy("model", F.lit(0).cast("long").alias("batch_id"), "score").agg(
            F.sum("p").alias("p"), F.sum("n").alias("n"))
        names = F.explode(F.array(*[F.lit(m.name) for m in classifiers])).alias("model")
        keys = ranked.select("file_name", F.col("_j").alias("batch_id"), names)
        start = files.sparkSession.range(1).select(F.col("id").alias("batch_id"), names)
        found = L.running_areas(materialize(earlier.unionByName(per_file)),
                                keys.drop("file_name").unionByName(start))
        return keys.join(found, ["batch_id", "model"]).select(
            "file_name", "model", "positives", "negatives", "auroc", *(["error_bound"] if bins else []))

    return run


def _vector():
    return F.array(*[F.col(c).cast("double") for c in FEATURES])


def _clusters(sentinel) -> int:
    return len(sentinel.assembled.stages[-1].clusterCenters())


def silhouette_per_file(sentinel) -> Callable:
    """Per file: rows, non-empty clusters and the silhouette of its rows under the
    sentinel's fixed centres (null with fewer than two clusters). Values are
    never combined across files."""

    def run(files: DataFrame, scored: DataFrame, batch_id: int) -> DataFrame:
        scored = scored.withColumn("_v", _vector())
        sil = C.silhouette(scored, "_v", f"{sentinel.name}_cluster", len(FEATURES),
                           by=["file_name"], clusters=_clusters(sentinel))
        return (_names(files).select("file_name").join(sil, "file_name", "left")
                .select("file_name",
                        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                        F.coalesce("clusters", F.lit(0)).cast("int").alias("clusters"),
                        "silhouette"))

    return run


def cluster_share_per_file(sentinel, clusters: Sequence[int]) -> Callable:
    """Per (file, cluster of the sentinel): rows in the cluster and their share of
    the file's scored rows (null when the file has none). Every cluster appears
    for every file."""
    ids = sorted({int(c) for c in clusters})

    def run(files: DataFrame, scored: DataFrame, batch_id: int) -> DataFrame:
        counts = scored.groupBy("file_name", F.col(f"{sentinel.name}_cluster").alias("cluster")) \
            .agg(F.count(F.lit(1)).alias("rows"))
        keys = _names(files).select(
            "file_name", F.explode(F.array(*[F.lit(c) for c in ids])).alias("cluster"))
        out = (keys.join(counts, ["file_name", "cluster"], "left")
               .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))
        total = F.sum("rows").over(Window.partitionBy("file_name"))
        return out.select("file_name", F.col("cluster").cast("int").alias("cluster"), "rows",
                          F.when(total > 0, F.col("rows") / total).alias("share"))

    return run


def batch_quality(forest, mlp, sentinel) -> Callable:
    """One monitoring row per file: rows scored, positives, negatives, both
    classifiers' AUROC (null when a class is missing), the mean forest score and
    the sentinel's silhouette."""
    aurocs = auroc_per_file([forest, mlp])

    def run(files: DataFrame, scored: DataFrame, batch_id: int) -> DataFrame:
        base = scored.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).alias("positives"),
            F.sum(F.when(F.col("target") == 0, 1).otherwise(0)).alias("negatives"),
            F.avg(f"{forest.name}_score").alias("mean_forest_score"))
        a = aurocs(files, scored, batch_id)
        fa = a.where(F.col("model") == forest.name).select("file_name",
                                                          F.col("auroc").alias("forest_auroc"))
        ma = a.where(F.col("model") == mlp.name).select("file_name",
                                                       F.col("auroc").alias("mlp_auroc"))
        sil = C.silhouette(scored.withColumn("_v", _vector()), "_v", f"{sentinel.name}_cluster",
                           len(FEATURES), by=["file_name"]).select("file_name", "silhouette")
        return (_names(files).select("file_name")
                .join(base, "file_name", "left").join(fa, "file_name", "left")
                .join(ma, "file_name", "left").join(sil, "file_name", "left")
                .select("file_name",
                        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                        "forest_auroc", "mlp_auroc", "mean_forest_score", "silhouette"))

    return run
