"""Quality rules: robust outliers among documents of one language and source.

Each document becomes a short vector of text statistics on scales where ordinary
prose is close to normal. For every language and source the minimum covariance
determinant (MCD) gives the centre and the scatter of the most regular part of
the documents; those too far from it, by Mahalanobis distance, are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import OTHER_SPACE, keep, read_table, words

#: Character classes that are counted.
SYMBOLS, PUNCTUATION, CAPITALS = "#*$%&|<>", r"!-/:-@\[-`{-~", "A-ZÀ-ÖØ-Þ"

#: Statistics in the vector, each with the least standard deviation it is given. Most
#: documents have no symbols or repeated lines at all; without a least scale one would
#: make a document an outlier.
FEATURES = {"word_length": 0.08, "symbols": 0.12, "punctuation": 0.12, "capitals": 0.12, "repeats": 0.12}
#: The share of documents that the estimates rest on.
SUPPORT = 0.75
#: Concentration steps; each lowers the determinant, and they settle after a few.
STEPS = 4
#: Sources (and languages) with fewer documents are judged by the estimates of their whole language (of all).
LEAST_GROUP = 100
#: Fewer documents than this in all allow no estimate.
LEAST_TABLE = 50
#: Squared distance beyond which a document is rejected: the chi-square law with five degrees
#: of freedom passes it about once in 100,000.
CUTOFF = 30.0


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated_words(word_list: Column, window: int) -> Column:
    """How many words lie in windows of ``window`` words that occur twice or more."""
    def covered(hashes):
        def marked(found):
            # Equal windows stand side by side once sorted.
            twice = F.filter(found, lambda x, i: (
                (x["hash"] == F.get(found, i - 1)["hash"]) | (x["hash"] == F.get(found, i + 1)["hash"])))
            return F.array_sort(F.transform(twice, lambda x: x["at"]))
        places = F.flatten(F.transform(
            F.array(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))),
            marked))
        return F.aggregate(
            places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-window).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(window), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"])

    none = F.lit(0).cast("long")
    hashes = F.when(F.size(word_list) > window, F.slice(
        F.transform(word_list, lambda w, i: F.xxhash64(
            w, *[F.get(word_list, i + k) for k in range(1, window)])),
        1, F.size(word_list) - window + 1)).otherwise(F.array().cast("array<bigint>"))
    counted = F.transform(F.array(hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(none))
    return F.element_at(counted, 1)


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text, and the features of its vector."""
    text = F.coalesce(text, F.lit(""))
    word_list = words(text)
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(" " + OTHER_SPACE)) != "")
    line_counts = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    word_counts = F.transform(F.array(word_list), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w, 5).alias("n_repeat_words")))
    return {"of_words": F.element_at(word_counts, 1),
            "n_symbols": _count(text, SYMBOLS).cast("long"),
            "n_dup_lines": F.element_at(line_counts, 1).cast("long"),
            "n_punctuation": _count(text, PUNCTUATION),
            "n_capitals": _count(text, CAPITALS)}


def _vector() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log((F.col("word_chars") + 50) / (n + 10)),
            "symbols": F.sqrt(F.col("n_symbols") / n),
            "punctuation": F.sqrt(F.col("n_punctuation") / (n + 10)),
            "capitals": F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 20)),
            "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def _distance(rows: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``: the squared Mahalanobis distance, by forward substitution with the
    Cholesky factor ``l_i_j`` and the centre ``m_i``."""
    total = F.lit(0.0)
    for i, name in enumerate(names):
        known = reduce(lambda a, j: a - F.col(f"l_{i}_{j}") * F.col(f"y_{j}"), range(i),
                       F.col(name) - F.col(f"m_{i}"))
        rows = rows.withColumn(f"y_{i}", known / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"y_{i}") * F.col(f"y_{i}")
    return rows.withColumn("distance", total)


def _scatter(rows: DataFrame, group: list[str], features: dict[str, float]) -> DataFrame:
    """Per group the number of rows, the centre, the Cholesky factor of the covariance (each
    variance raised by its least scale) and the logarithm of its determinant."""
    names = list(features)
    out = rows.groupBy(*group).agg(
        F.count("*").alias("n"), *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
        *[F.covar_pop(x, y).alias(f"c_{i}_{j}") for i, x in enumerate(names)
          for j, y in enumerate(names[:i + 1])])
    for i, name in enumerate(names):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j),
                          F.col(f"c_{i}_{j}") + (features[name] ** 2 if i == j else 0))
            least = F.lit(features[name] ** 2 / 4)
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, least)) if i == j
                                 else rest / F.col(f"l_{j}_{j}"))
    size = reduce(lambda a, i: a + F.log(F.col(f"l_{i}_{i}")), range(len(names)), F.lit(0.0))
    return out.withColumn("determinant", 2 * size).drop(
        *[f"c_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def robust_distances(rows: DataFrame, group: list[str], features: dict[str, float] = FEATURES,
                     support: float = SUPPORT, steps: int = STEPS) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the MCD estimates of
    their group.

    Two deterministic starts are concentrated side by side: the rows nearest to the medians,
    and those whose farthest feature is nearest to its median. The one with the smaller
    determinant wins. Every step is an aggregation over all rows with partial sums, so a
    group may hold any share of them.
    """
    names = list(features)
    middle = rows.groupBy(*group).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"median_{x}") for x in names])
    near = rows.join(middle, group)
    off = {x: F.pow((F.col(x) - F.col(f"median_{x}")) / features[x], 2) for x in names}
    starts = F.array(F.struct(F.lit(0).alias("start"), reduce(Column.__add__, off.values()).alias("distance")),
                     F.struct(F.lit(1).alias("start"), F.greatest(*off.values()).alias("distance")))
    near = near.select(*group, *names, F.explode(starts).alias("s")).select(*group, *names, "s.*")
    by = [*group, "start"]
    both = rows.select(*group, *names, F.explode(F.array(F.lit(0), F.lit(1))).alias("start"))
    for _ in range(steps):
        half = near.groupBy(*by).agg(F.percentile_approx("distance", support, 1000).alias("most"))
        fit = keep(_scatter(near.join(half, by).where("distance <= most"), by, features))
        near = _distance(both.join(fit, by), names).select(*by, *names, "distance")
    best = fit.groupBy(*group).agg(F.min_by(F.struct(*[c for c in fit.columns if c not in by]),
                                            F.struct("determinant", "start")).alias("fit"))
    sized = rows.join(best.select(*group, "fit.*"), group)
    return _distance(sized, names)


def _pools(rows: DataFrame) -> DataFrame:
    """``lang, source, pools, enough``: whose estimates judge a source's documents, followed by the
    larger pools whose estimates they only add to, because smaller sources or languages need them."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least_source"))
    whole = languages.agg(F.sum("n_lang").alias("n"), F.min("n_lang").alias("least")).first()
    by_source = F.struct(F.lit("source").alias("of"), "lang", "source")
    by_language = F.struct(F.lit("language").alias("of"), "lang", F.lit("").alias("source"))
    by_all = F.struct(F.lit("all").alias("of"), F.lit("").alias("lang"), F.lit("").alias("source"))
    large = F.col("n_lang") >= LEAST_GROUP
    return sizes.join(languages, "lang").select(
        "lang", "source", F.lit((whole["n"] or 0) >= LEAST_TABLE).alias("enough"),
        F.filter(F.array(F.when(large & (F.col("n") >= LEAST_GROUP), by_source),
                         F.when(large & (F.col("least_source") < LEAST_GROUP), by_language),
                         F.when(F.lit((whole["least"] or 0) < LEAST_GROUP), by_all)), lambda x: x.isNotNull()).alias("pools"))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                    source: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: ``key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, distance``.

    ``base_failed``: under ten words, or more than a fifth of the words in repeated
    five-word windows. ``kept``: passed that and lies within ``cutoff`` of its group.

    A null text has no words (and fails). Null languages and sources count as empty ones.
    Documents of a source with under 100 in their language are judged by the estimates of the
    whole language, and those of a smaller language by the estimates of all documents. A table
    with under 50 documents is too small for any estimate: only the base rule applies.
    Repeated rows count as often as they occur.
    """
    stats = text_statistics(F.col(text))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(language), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source), F.lit("")).alias("source"),
                       *[c.alias(n) for n, c in stats.items()])
    rows = rows.select("*", "of_words.*").drop("of_words").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    rows = keep(rows)
    passed = rows.where(~F.col("base_failed"))
    vectors = keep(passed.join(_pools(passed), ["lang", "source"]).withColumns(_vector()))
    spread = vectors.select("*", F.posexplode("pools").alias("level", "pool"))
    judged = robust_distances(spread, ["pool"]).where(F.col("level") == 0)
    judged = judged.withColumn("kept", (F.col("distance") <= cutoff) | ~F.col("enough"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    failed = rows.where("base_failed").withColumns({"kept": F.lit(False), "distance": F.lit(None).cast("double")})
    return judged.select(F.col("key").alias(key), *columns, "kept", "distance").unionByName(
        failed.select(F.col("key").alias(key), *columns, "kept", "distance"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
