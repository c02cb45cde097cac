"""From raw documents to token ids: the stages that prepare a training corpus.

``STAGES`` lists them in order. Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame; :func:`run` writes each result as Parquet and gives it, reread, to the next.
All but the last return the columns of ``documents``.

Null, empty and blank texts have no words, so the quality rules reject them. Repeated rows are
copies: of each group the row that comes first in the files stays. Rows without an id are
treated like others. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.llm.common import read_table, written
from scorewatch.llm.decontaminate import find_leaks
from scorewatch.llm.jaccard_join import near_duplicates
from scorewatch.llm.line_dedup import delete_repeated_lines
from scorewatch.llm.pieces import encode_texts, read_model
from scorewatch.llm.quality import judge_documents
from scorewatch.session import work_dir


def _unused(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, as ids may repeat or be missing.

    The number is the row's place in its file, after a number for the file. However many tasks
    read the files, and however often, each row keeps its number.
    """
    if not docs.inputFiles():
        docs = written(docs, "documents")
    path, row = F.col("_metadata.file_path"), _unused(docs, "row")
    files = written(docs.select(path.alias("_path")).distinct().withColumn(
        "_file", F.row_number().over(Window.orderBy("_path"))), "files")
    placed = docs.select("*", path.alias("_path"), F.col("_metadata.row_index").alias("_index"))
    return placed.join(files, "_path").withColumn(
        row, F.shiftleft(F.col("_file").cast("long"), 36) + F.col("_index")).select(*docs.columns, row), row


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    rows, row = _numbered(docs)
    rejected = judge_documents(rows, key=row).where("NOT kept").select(row)
    return rows.join(rejected, row, "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that earlier documents hold are cut; a document that held nothing else goes."""
    gone = _unused(docs, "n_deleted_words")
    cut = delete_repeated_lines(docs, count=gone)
    left = cut.where((F.col(gone) == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(gone) == 0, F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that nearly equal each other, the first stays."""
    rows, row = _numbered(docs)
    others = near_duplicates(rows, key=row).where(F.col(row) != F.col("class_id")).select(row)
    return rows.join(others, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    rows, row = _numbered(docs)
    leaks = find_leaks(rows, read_table(spark, tables_dir, "benchmark"), key=row).select(row).distinct()
    return rows.join(leaks, row, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of each document's pieces."""
    return encode_texts(docs, read_model(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
