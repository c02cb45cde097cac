"""The corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Prose, copies, a leaked benchmark item, a shared passage, junk and odd rows."""
    r = random.Random(3)

    def prose(n):
        return " ".join(f"word{r.randrange(5000)}" for _ in range(n))
    item, passage = prose(40), prose(70)
    texts = [prose(r.randint(60, 200)) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", prose(50) + " " + item + " " + prose(50), f"{prose(80)}\n{passage}",
              f"{prose(90)}\n{passage}", "few words", None, "", " \n", "same " * 100]
    rows = [(i, t, "en" if i % 9 else None, "s", len(t or ""), i) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[6], None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                "n_deleted_words int").repartition(7).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_does_its_work(spark, tables, tmp_path):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    good, cut, single, clean = kept
    assert not set(range(65, 70)) & set(good) and set(range(60)) <= set(good)
    # The second holder of the passage loses it, and the copies lose everything.
    assert good[64]["text"].startswith(cut[64]["text"].strip()) and len(cut[64]["text"].split()) == 90
    assert cut[64]["n_chars"] == len(cut[64]["text"]) and cut[64]["n_deleted_words"] == 64
    assert 60 not in cut and single and 62 in single and 62 not in clean
    result = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in result.collect()} == set(clean)


def test_rows_keep_their_numbers_however_many_tasks_read_them(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")

    def numbers():
        rows, row = corpus_pipeline._numbered(docs)
        return rows.rdd.getNumPartitions(), {r[row]: (r["doc_id"], r["text"]) for r in rows.collect()}
    tasks, before = numbers()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        more, after = numbers()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert tasks != more and before == after and len(before) == docs.count()


def test_an_empty_table_passes_all_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
