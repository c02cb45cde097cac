"""Batch jobs over the files dropped into the watched folder (``drop_files``:
file_name, dropped_at, content -- one row per file version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch import FEATURES, OBSERVATION_COLUMNS
from scorewatch.operators import dropfiles as D
from scorewatch.operators.drift import feature_drift
from scorewatch.operators import scoring as R
from scorewatch.operators.score_log import utc_day
from scorewatch.plans import models as M
from scorewatch.session import work_dir
from scorewatch.sources.tables import read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drop_files")


def current_files(files: DataFrame) -> DataFrame:
    """The version of each file the folder holds now: its latest drop."""
    return D.version_order(files).where("latest").drop("consumed", "latest")


def consumed_files(files: DataFrame) -> DataFrame:
    """The version a folder stream reads: each name's earliest drop (a rewrite of a
    consumed file is never read again)."""
    return D.version_order(files).where("consumed").drop("consumed", "latest")


def read_drop_files_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the folder's current files as a row with the declared
    seven-column schema, positional binding and bad values as null."""
    return D.rows_of(current_files(_files(spark, tables_dir)))


def validate_drop_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header status, data-line count and consumption of every file version."""
    return D.validate_headers(_files(spark, tables_dir))


def quarantine_drop_file_rows(spark: SparkSession, tables_dir: str,
                              out: str | None = None) -> DataFrame:
    """Data lines of the consumed files that cannot be scored, with their raw text
    and first reason, written to their own table."""
    out = out or work_dir(spark, "drop-quarantine")
    D.quarantined_lines(consumed_files(_files(spark, tables_dir))).write.parquet(out)
    return spark.read.parquet(out)


def stream_ingest_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every dropped file version: consumed or not, arrival order, lines scored and
    set aside; written as a table beside the scored output."""
    out = out or work_dir(spark, "ingest-audit")
    D.ingest_audit(_files(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and feature, how far the values in newly arrived files lie from those of
    ``readings``, and how many are unusable: drift and broken inputs show before labels do."""
    arrived = D.rows_of(consumed_files(_files(spark, tables_dir)), ("file_name", "dropped_at"))
    return feature_drift(read_table(spark, tables_dir, "readings"),
                         arrived.withColumn("day", utc_day("dropped_at")), FEATURES, "day")


def score_drop_files_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the folder's current files with the saved forest, network and sentinel
    in one pass; AUROC per classifier and the sentinel's silhouette, with the
    number of rows each used."""
    rows = R.scorable_rows(read_drop_files_batch(spark, tables_dir))
    sh = M.shelf(spark, tables_dir)
    models = [sh.get(n) for n in (M.FOREST, M.MLP, M.SENTINEL)]
    scored = M.score_once(R.apply_models(rows, models), models)
    from scorewatch.operators import binary as B
    from scorewatch.operators import clustering as C

    classifiers = [m for m in models if m.kind != "kmeans"]
    long = R.scores_long(scored, classifiers, ["target"])
    counts = B.threshold_counts(long.withColumnRenamed("target", "label"), ["model"])
    names = spark.createDataFrame([(m.name,) for m in classifiers], "model string")
    aurocs = (names.join(B.binary_summary(counts, ["model"]), "model", "left")
              .select("model", F.lit("auroc").alias("metric"),
                      F.coalesce("auroc", F.lit(0.0)).alias("value"),
                      (F.coalesce("positives", F.lit(0)) + F.coalesce("negatives", F.lit(0)))
                      .cast("long").alias("rows")))
    km = [m for m in models if m.kind == "kmeans"][0]
    vec = F.array(*[F.col(c).cast("double") for c in FEATURES])
    sil = C.silhouette(scored.withColumn("_v", vec), "_v", f"{km.name}_cluster", len(FEATURES))
    sil = sil.select(F.lit(km.name).alias("model"), F.lit("silhouette").alias("metric"),
                     F.col("silhouette").alias("value"), "rows")
    return aurocs.unionByName(sil)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, lists 1-based) used by the tests.
# ---------------------------------------------------------------------------

_CR = "chr(13)"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = "('nan','+nan','-nan','inf','+inf','-inf','infinity','+infinity','-infinity')"


def _dbl(expr: str) -> str:
    t = f"trim({expr})"
    return (f"CASE WHEN regexp_full_match({t}, '{_NUM}') OR lower({t}) IN {_SPECIAL} "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _versions_sql() -> str:
    return """
versions AS (
  SELECT d.*, d.dropped_at = min(d.dropped_at) OVER (PARTITION BY d.file_name) AS consumed,
         d.dropped_at = max(d.dropped_at) OVER (PARTITION BY d.file_name) AS latest
  FROM drop_files d)"""


def _lines_sql(which: str) -> str:
    return _versions_sql() + f""",
split_files AS (
  SELECT file_name, dropped_at, consumed,
         list_transform(string_split(content, chr(10)),
           lambda s: CASE WHEN ends_with(s, {_CR}) THEN left(s, length(s) - 1) ELSE s END) AS lines
  FROM versions WHERE {which}),
data_files AS (
  SELECT file_name, dropped_at, list_filter(lines[2:], lambda s: s <> '') AS dl FROM split_files),
numbered AS (
  SELECT file_name, dropped_at, dl, unnest(range(1, len(dl) + 1)) AS line_no FROM data_files),
parsed AS (
  SELECT file_name, CAST(line_no AS INTEGER) AS line_no, dl[line_no] AS raw_line,
         string_split(dl[line_no], ',') AS f FROM numbered),
obs AS (
  SELECT file_name, line_no, raw_line, f, len(f) AS n_fields,
         CASE WHEN f[1] <> '' THEN f[1] END AS id,
         CASE WHEN regexp_full_match(trim(f[2]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS target,
         {_dbl('f[3]')} AS feature1, {_dbl('f[4]')} AS feature2, {_dbl('f[5]')} AS feature3,
         {_dbl('f[6]')} AS feature4, {_dbl('f[7]')} AS feature5
  FROM parsed)"""


READ_DROP_FILES_BATCH_SQL = "WITH" + _lines_sql("latest") + """
SELECT file_name, line_no, id, target, feature1, feature2, feature3, feature4, feature5 FROM obs"""

_HEADER = ",".join(OBSERVATION_COLUMNS)
_HEADER_SORTED = "[" + ",".join(f"'{h}'" for h in sorted(OBSERVATION_COLUMNS)) + "]"

VALIDATE_DROP_FILE_HEADERS_SQL = "WITH" + _versions_sql() + f""",
firsts AS (
  SELECT file_name, dropped_at, consumed,
         list_transform(string_split(content, chr(10)),
           lambda s: CASE WHEN ends_with(s, {_CR}) THEN left(s, length(s) - 1) ELSE s END) AS lines
  FROM versions),
st AS (
  SELECT file_name, dropped_at, consumed,
         CASE WHEN lines[1] = '{_HEADER}' THEN 'ok'
              WHEN list_sort(string_split(lines[1], ',')) = {_HEADER_SORTED} THEN 'reordered'
              ELSE 'missing' END AS header_status,
         CAST(len(list_filter(lines[2:], lambda s: s <> '')) AS INTEGER) AS data_lines
  FROM firsts)
SELECT file_name, dropped_at, header_status, data_lines,
       header_status <> 'missing' AND data_lines = 0 AS header_only, consumed FROM st"""

_FINITE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})" for c in FEATURES)

QUARANTINE_DROP_FILE_ROWS_SQL = "WITH" + _lines_sql("consumed") + """,
reasons AS (
  SELECT file_name, line_no, raw_line,
    CASE WHEN n_fields < 7 THEN 'short_row'
         WHEN (coalesce(f[3], '') <> '' AND feature1 IS NULL) OR (coalesce(f[4], '') <> '' AND feature2 IS NULL)
           OR (coalesce(f[5], '') <> '' AND feature3 IS NULL) OR (coalesce(f[6], '') <> '' AND feature4 IS NULL)
           OR (coalesce(f[7], '') <> '' AND feature5 IS NULL) THEN 'bad_number'
         WHEN coalesce(f[3], '') = '' OR coalesce(f[4], '') = '' OR coalesce(f[5], '') = ''
           OR coalesce(f[6], '') = '' OR coalesce(f[7], '') = '' THEN 'missing_feature'
         WHEN isnan(feature1) OR isnan(feature2) OR isnan(feature3) OR isnan(feature4)
           OR isnan(feature5) THEN 'nan_feature'
         WHEN isinf(feature1) OR isinf(feature2) OR isinf(feature3) OR isinf(feature4)
           OR isinf(feature5) THEN 'infinite_feature' END AS reason
  FROM obs)
SELECT file_name, line_no, raw_line, reason FROM reasons WHERE reason IS NOT NULL"""

STREAM_INGEST_AUDIT_SQL = "WITH" + _lines_sql("consumed") + f""",
scored AS (SELECT file_name, count(*) AS n FROM obs WHERE {_FINITE} GROUP BY file_name),
all_lines AS (
  SELECT file_name, dropped_at, consumed,
         len(list_filter(list_transform(string_split(content, chr(10)),
           lambda s: CASE WHEN ends_with(s, {_CR}) THEN left(s, length(s) - 1) ELSE s END)[2:],
           lambda s: s <> '')) AS data_lines
  FROM versions)
SELECT a.file_name, a.dropped_at, a.consumed,
       CASE WHEN a.consumed THEN row_number() OVER (
         PARTITION BY a.consumed ORDER BY a.dropped_at, a.file_name) END AS arrival_seq,
       CAST(a.data_lines AS INTEGER) AS data_lines,
       CAST(CASE WHEN a.consumed THEN coalesce(s.n, 0) ELSE 0 END AS INTEGER) AS scored,
       CAST(CASE WHEN a.consumed THEN a.data_lines - coalesce(s.n, 0) ELSE 0 END AS INTEGER) AS set_aside
FROM all_lines a LEFT JOIN scored s ON s.file_name = a.file_name AND a.consumed"""

_ARRIVED_FEATURES = " UNION ALL ".join(
    f"SELECT CAST(timezone('UTC', v.dropped_at) AS DATE) AS day, '{c}' AS feature, o.{c} AS value "
    "FROM obs o JOIN versions v ON v.file_name = o.file_name AND v.consumed" for c in FEATURES)
_BASE_FEATURES = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS value FROM readings" for c in FEATURES)

FEATURE_DRIFT_BY_DAY_SQL = "WITH" + _lines_sql("consumed") + f""",
arrived AS ({_ARRIVED_FEATURES}),
baseline AS ({_BASE_FEATURES}),
sizes AS (SELECT day, feature, count(*) FILTER (isfinite(value)) AS finite,
                 count(*) - count(*) FILTER (isfinite(value)) AS invalid FROM arrived GROUP BY ALL),
here AS (SELECT day, feature, value, count(*) AS n FROM arrived WHERE isfinite(value) GROUP BY ALL),
base AS (SELECT feature, value, count(*) AS n FROM baseline WHERE isfinite(value) GROUP BY ALL),
points AS (SELECT feature, value FROM here UNION SELECT feature, value FROM base),
grid AS (
  SELECT s.day, p.feature, p.value, coalesce(h.n, 0) AS a, coalesce(b.n, 0) AS b
  FROM sizes s JOIN points p ON p.feature = s.feature
  LEFT JOIN here h ON h.day = s.day AND h.feature = p.feature AND h.value = p.value
  LEFT JOIN base b ON b.feature = p.feature AND b.value = p.value),
shares AS (
  SELECT day, feature, sum(a) OVER w / nullif(sum(a) OVER (PARTITION BY day, feature), 0) AS f,
         sum(b) OVER w / nullif(sum(b) OVER (PARTITION BY day, feature), 0) AS g
  FROM grid WINDOW w AS (PARTITION BY day, feature ORDER BY value ROWS UNBOUNDED PRECEDING)),
gaps AS (SELECT day, feature, max(abs(f - g)) AS ks FROM shares GROUP BY ALL)
SELECT s.day, s.feature, s.finite, s.invalid, g.ks
FROM sizes s LEFT JOIN gaps g ON g.day = s.day AND g.feature = s.feature"""
