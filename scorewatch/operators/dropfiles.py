"""Parsing and auditing of observation CSV files dropped into a watched folder.

A folder listing is a DataFrame of (file_name, dropped_at, content): one row per
file version, with the whole text of the file. This is what a whole-text read
of the folder yields (``sources.folder``), so batch reports, streams and audits
share one parser.

Parsing rules: lines end at ``\\n`` and a trailing ``\\r`` is dropped; line 1 is
the header and is skipped whatever it holds; every further non-empty line is a
row, numbered from 1. Fields split at commas and bind by position
(id, target, feature1..feature5); missing, empty or unparsable fields are null,
``NaN`` parses as NaN and ``Inf``/``-Inf`` as infinities; the id is kept as
written and an empty id is a missing one. The work is array functions on each
file's text: no shuffle, no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch import FEATURES, OBSERVATION_COLUMNS

HEADER_FIELDS = list(OBSERVATION_COLUMNS)
HEADER = ",".join(HEADER_FIELDS)

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL = ("nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def parse_double(text: Column) -> Column:
    """A decimal or scientific number, NaN or +-Inf as double; anything else null."""
    t = F.trim(text)
    ok = t.rlike(_NUMBER) | F.lower(t).isin(*_SPECIAL)
    return F.when(ok, t.try_cast("double"))


def parse_int(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def _lines(content: Column) -> Column:
    # A carriage return just before a line end (or at the very end) belongs to the
    # line end; one replace over the whole text, then a split, all built-ins.
    text = F.regexp_replace(content, "\r(\n|\\z)", "$1")
    return F.split(text, "\n", -1)


def first_line(content: Column) -> Column:
    return _lines(content)[0]


def data_lines(content: Column) -> Column:
    """The non-empty lines after line 1, in order."""
    lines = _lines(content)
    return F.array_remove(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), "")


def data_line_count(content: Column) -> Column:
    return F.size(data_lines(content)).cast("int")


def explode_lines(files: DataFrame, keep=("file_name", "dropped_at"),
                  outer: bool = False) -> DataFrame:
    """One row per data line: keep..., line_no (from 1), raw_line. With ``outer`` a
    file without data lines still gives one row, with null line_no and raw_line."""
    explode = F.posexplode_outer if outer else F.posexplode
    return files.select(*keep, explode(data_lines(F.col("content"))).alias("_pos", "raw_line")) \
        .select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the positional fields of ``raw_line``: id, target, feature1..5, plus
    ``n_fields`` and the raw feature texts ``_f1``..``_f5`` for diagnosis."""
    fields = F.split(F.col("raw_line"), ",", -1)
    d = lines.withColumn("_fields", fields)

    def field(i: int) -> Column:
        return F.try_element_at(F.col("_fields"), F.lit(i + 1))

    out = d.select(
        "*",
        F.size("_fields").cast("int").alias("n_fields"),
        F.when(field(0) != "", field(0)).alias("id"),
        parse_int(field(1)).alias("target"),
        *[parse_double(field(i + 2)).alias(c) for i, c in enumerate(FEATURES)],
        *[field(i + 2).alias(f"_f{i + 1}") for i in range(len(FEATURES))],
    )
    return out.drop("_fields")


def line_problem() -> Column:
    """First reason a parsed line cannot give five finite features, or null.

    Order: short_row (fewer than 7 fields), bad_number (a non-empty feature field
    that is not a number), missing_feature (an empty feature field), nan_feature,
    infinite_feature.
    """
    raws = [F.col(f"_f{i + 1}") for i in range(len(FEATURES))]
    vals = [F.col(c) for c in FEATURES]
    bad = F.lit(False)
    missing = F.lit(False)
    nan = F.lit(False)
    inf = F.lit(False)
    for r, v in zip(raws, vals):
        bad = bad | (F.coalesce(r, F.lit("")) != "") & v.isNull()
        missing = missing | (F.coalesce(r, F.lit("")) == "")
        nan = nan | F.coalesce(F.isnan(v), F.lit(False))
        inf = inf | F.coalesce(F.abs(v) == F.lit(float("inf")), F.lit(False))
    return (F.when(F.col("n_fields") < 7, F.lit("short_row"))
            .when(bad, F.lit("bad_number"))
            .when(missing, F.lit("missing_feature"))
            .when(nan, F.lit("nan_feature"))
            .when(inf, F.lit("infinite_feature")))


def version_order(files: DataFrame) -> DataFrame:
    """Add ``consumed`` (the earliest version of each file name) and ``latest``
    (the newest version, the one the folder holds now)."""
    first = files.groupBy("file_name").agg(F.min("dropped_at").alias("_first"),
                                           F.max("dropped_at").alias("_last"))
    return (files.join(first, "file_name")
            .withColumn("consumed", F.col("dropped_at") == F.col("_first"))
            .withColumn("latest", F.col("dropped_at") == F.col("_last"))
            .drop("_first", "_last"))


def header_status(content: Column) -> Column:
    """ok, reordered (the seven names in another order) or missing."""
    line = first_line(content)
    names = F.split(line, ",", -1)
    same_set = F.array_sort(names) == F.array_sort(F.array(*[F.lit(h) for h in HEADER_FIELDS]))
    return (F.when(line == HEADER, F.lit("ok"))
            .when(same_set, F.lit("reordered"))
            .otherwise(F.lit("missing")))


def validate_headers(files: DataFrame) -> DataFrame:
    """(file_name, dropped_at, header_status, data_lines, header_only, consumed)."""
    v = version_order(files)
    status = header_status(F.col("content"))
    n = data_line_count(F.col("content"))
    return v.select(
        "file_name", "dropped_at", status.alias("header_status"), n.alias("data_lines"),
        ((status != "missing") & (n == 0)).alias("header_only"), "consumed")


def scored_line_count(content: Column) -> Column:
    """Data lines that yield five finite features (computed per file, in place)."""
    def finite(s):
        return s.isNotNull() & ~F.isnan(s) & (F.abs(s) != F.lit(float("inf")))

    def line_ok(line):
        fields = F.split(line, ",", -1)
        cond = F.size(fields) >= 7
        for i in range(len(FEATURES)):
            cond = cond & F.coalesce(finite(parse_double(F.try_element_at(fields, F.lit(i + 3)))),
                                     F.lit(False))
        return cond

    return F.size(F.filter(data_lines(content), line_ok)).cast("int")


def ingest_audit(files: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per file version: consumed, arrival_seq (consumed files numbered by
    dropped_at then file_name), data_lines, scored and set_aside."""
    from scorewatch.operators.ordered import running_totals

    v = version_order(files)
    n = data_line_count(F.col("content"))
    scored = F.when(F.col("consumed"), scored_line_count(F.col("content"))).otherwise(F.lit(0))
    base = v.select("file_name", "dropped_at", "consumed",
                    F.when(F.col("consumed"), n).otherwise(F.lit(0)).alias("_lines_if"),
                    n.alias("data_lines"), scored.alias("scored"))
    consumed = base.where("consumed").select(
        "file_name", "dropped_at", F.unix_micros("dropped_at").alias("_t"), F.lit(1).alias("one"))
    seq = running_totals(consumed, [], "_t", ["one"], then_by=["file_name"], ranges=ranges)
    seq = seq.select("file_name", "dropped_at",
                     F.col("position").cast("long").alias("arrival_seq"))
    out = base.join(seq, ["file_name", "dropped_at"], "left")
    return out.select(
        "file_name", "dropped_at", "consumed", "arrival_seq", "data_lines",
        F.col("scored").cast("int").alias("scored"),
        F.when(F.col("consumed"), F.col("data_lines") - F.col("scored")).otherwise(F.lit(0))
        .cast("int").alias("set_aside"))


def rows_of(files: DataFrame, keep=("file_name",), outer: bool = False) -> DataFrame:
    """Parsed observation rows of the given file versions: keep..., line_no, id,
    target, feature1..5 (every data line, bad values as null; with ``outer`` a
    file without data lines gives one row with null line_no)."""
    parsed = parse_lines(explode_lines(files, list(dict.fromkeys([*keep, "file_name"])), outer))
    return parsed.select(*dict.fromkeys([*keep, "file_name"]), "line_no", *OBSERVATION_COLUMNS)


def quarantined_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, raw_line, reason) for lines that cannot be scored."""
    parsed = parse_lines(explode_lines(files, ["file_name"]))
    return (parsed.withColumn("reason", line_problem()).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "raw_line", "reason"))

