"""Folder streams: parsing, restart, rewrites and replay-safe monitor writes."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from scorewatch.sources.files import drop_files
from scorewatch.streaming import folder as S

HEADER = "id,target,feature1,feature2,feature3,feature4,feature5"


def _drop(folder, name, text, seconds):
    # Made-up observation files for the test; modification time orders arrival.
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (seconds, seconds))


def test_batch_partition_write_replaces_on_replay(spark, tmp_path):
    path = str(tmp_path / "results")
    first = spark.createDataFrame([("f", 1)], "file_name string, n int")
    S.write_batch_partition(first, path, 3)
    S.write_batch_partition(spark.createDataFrame([("g", 2)], "file_name string, n int"), path, 4)
    S.write_batch_partition(first, path, 3)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("file_name", "n", "batch_id")
                 .collect())
    assert got == [("f", 1, 3), ("g", 2, 4)]


def test_marker_rows_keep_header_only_files(spark):
    files = spark.createDataFrame(
        [("h.csv", HEADER + "\n"), ("r.csv", HEADER + "\nR,1,1,1,1,1,1\nS,0,1,1,1,1,n/a\n")],
        "file_name string, content string").withColumn("dropped_at", F.current_timestamp())
    marked = S.marked_scored_rows(files, [])
    got = sorted((r["file_name"], r["line_no"], r["_ok"]) for r in marked.collect())
    assert got == [("h.csv", None, False), ("r.csv", 1, True), ("r.csv", 2, False)]


def _counts(spark, rows):
    return spark.createDataFrame(rows, "model string, score double, p long, n long")


def test_running_counts_are_few_and_survive_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "MERGED", 2)
    state = S.RunningCounts(spark, str(tmp_path / "state"))

    def total(batch):
        return state.before(batch).agg(F.sum("p"), F.sum("n")).first()
    for batch in (0, 1, 2, 3, 3, 4):
        assert (total(batch)[0] or 0) == 2 ** batch - 1
        state.add(_counts(spark, [("m", 0.5, 2 ** batch, 1)]), batch)
    assert tuple(total(5)) == (31, 5) and state.before(4).count() == 1
    assert S._blocks(5) == [(2, 0), (0, 4)] and S._blocks(0) == []


def test_files_without_a_byte_give_monitor_rows(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    _drop(str(folder), "a b+.csv", f"{HEADER}\nA,1,1,1,1,1,1\n", 1000)
    _drop(str(folder), "empty.csv", "", 2000)
    _drop(str(folder), "z.csv", f"{HEADER}\nB,0,1,1,1,1,1\nC,1,1,1,1,1,1\n", 3000)

    def count(files, scored, batch_id):
        return files.join(scored.groupBy("file_name").count(), "file_name", "left")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    S.monitor(S.watch_folder(spark, str(folder)), count, out, checkpoint)
    for i in range(12):  # enough micro-batches for the source to compact its records
        _drop(str(folder), f"more{i}.csv", "" if i % 2 else f"{HEADER}\nD,0,1,1,1,1,1\n", 4000 + i)
    S.monitor(S.watch_folder(spark, str(folder)), count, out, checkpoint)
    got = {r["file_name"]: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"a b+.csv": 1, "empty.csv": None, "z.csv": 2} | {f"more{i}.csv": None if i % 2 else 1 for i in range(12)}


def test_dropped_files_keep_their_times_and_replace_older_ones(spark, tmp_path):
    folder = tmp_path / "in"
    for text in ("old", "new\r\n"):
        files = spark.createDataFrame([("a b.csv", text, 1000), ("c.csv", "", 2000)], "file_name string, content string, t long")
        drop_files(files.select("file_name", "content", F.timestamp_seconds("t").alias("dropped_at")), f"file://{folder}")
    assert {p.name: (p.read_bytes(), p.stat().st_mtime) for p in folder.iterdir()} == {
        "a b.csv": (b"new\r\n", 1000), "c.csv": (b"", 2000)}


def _scoring_by_feature1(name):
    def transform(df):
        both = array_to_vector(F.array(1 - F.col("feature1"), F.col("feature1")))
        return df.withColumns({f"{name}_raw": both, f"{name}_probability": both, f"{name}_prediction": F.lit(0.0)})
    return SimpleNamespace(name=name, kind="forest", assembled=SimpleNamespace(transform=transform))


def _areas_after_each_file(arrived):
    """By brute force: (positives, negatives, area, share of ties) after each file."""
    out, pos, neg = {}, [], []
    for name, rows in arrived:
        for score, target in rows:
            (pos if target else neg).append(score)
        pairs = len(pos) * len(neg)
        ties = sum(x == y for x in pos for y in neg) / 2
        out[name] = (len(pos), len(neg), *([(sum(x > y for x in pos for y in neg) + ties) / pairs, ties / pairs]
                                           if pairs else [None, None]))
    return out


def _tasks(spark, query):
    """How many tasks each stage of a stream had."""
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    return [info.numTasks for info in map(tracker.getStageInfo, stages) if info]


def test_many_small_files_are_listed_by_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(40):
        _drop(str(tmp_path / "in"), f"{i}.csv", f"{HEADER}\nA,1,1,1,1,1,1\n", 1000 + i)
    rows = S.file_rows(S.watch_folder(spark, str(tmp_path / "in"), None))
    query = S.append_to_sink(rows, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40
    assert 0 < max(_tasks(spark, query)) <= 2 * spark.sparkContext.defaultParallelism


def test_rows_for_the_console_are_worked_out_by_several_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(12):
        _drop(str(tmp_path / "in"), f"{i}.csv", f"{HEADER}\nA,1,1,1,1,1,1\n", 1000 + i)
    query = S.deliver(S.file_rows(S.watch_folder(spark, str(tmp_path / "in"), None)), {"console": None}, str(tmp_path / "ck"))
    assert max(_tasks(spark, query)) > 1
