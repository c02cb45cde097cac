"""Removing passages that earlier documents already hold, wherever they begin and end.

A passage is a run of at least ``min_words`` words, across line ends or inside a line. It is
found by winnowing: every window of that size names the place of its smallest word hash, and the
words there are its fingerprint. Equal windows name the same place, so a shared passage is sure
to have a fingerprint in both texts, though only about one place in twenty is chosen.

Neighbouring windows that name one place stretch over a span. Equal spans are matched as a whole.
Only where spans around one fingerprint differ, at the ends of shared passages, matches are
extended window by window, so that they reach to the last shared word on both sides. The first
occurrence stays, later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import read_table, words, written

#: Words from which a repeated run counts as a passage.
MIN_WORDS = 50
#: The low bits of a winnowed value hold the place of its word.
PLACES = 2 ** 28 - 1

_SPACE = r"[ \t\n\x0b\f\r]"


def _word_hashes() -> Column:
    return F.transform(words(F.col("text")), lambda w: F.xxhash64(w))


def _run_hash(first: Column, length: Column) -> Column:
    """The hash of ``length`` words from ``first`` on, in a row with the ``hashes`` of its words. Spark
    compiles this for rows of places; within functions of arrays it takes several times as long."""
    return F.xxhash64(F.slice("hashes", first + 1, length))


def _each(rows: DataFrame, places: str) -> DataFrame:
    """A row ``doc, hashes, x`` for each of the ``places``. For a bare column Spark would add a filter
    on it, and work out the places twice."""
    return rows.select("doc", "hashes", F.explode(F.coalesce(places, F.array())).alias("x"))


def _bind(value: Column, of) -> Column:
    """``of(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), of), F.lit(0))


def _place(value: Column) -> Column:
    return value.bitwiseAND(F.lit(PLACES)).cast("int")


def _named(hashes: Column, window: int) -> Column:
    """For each ``window`` of words its smallest hash, with the place in the low bits."""
    def with_next(gap: int):
        return lambda values: F.transform(values, lambda x, i: F.least(x, F.get(values, i + gap)))
    least, size = F.transform(hashes, lambda w, i: w.bitwiseAND(F.lit(~PLACES)).bitwiseOR(i.cast("long"))), 1
    while size < window:
        # The least of more places, from two windows that meet or overlap.
        gap = min(size, window - size)
        least, size = _bind(least, with_next(gap)), size + gap
    return least


def spans(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc, first, last, print, span``: for each place named in a text, the first and last of the
    windows that name it, the hash of the words there, and that of all words of these windows."""
    length = max(1, min_words // 6)  # words in a fingerprint
    window = min_words - length + 1  # places where it may begin

    def found(hashes: Column) -> Column:
        last = F.size(hashes) - min_words
        named = F.array_distinct(F.slice(_named(hashes, window), F.lit(1), last + 1))

        def first(named: Column, i: Column) -> Column:
            """A window names the next place when its word enters and is smaller, or when the old one leaves."""
            own, before = F.get(named, i), F.get(named, i - 1)
            return F.when(own < before, _place(own) - (window - 1)).when(own > before, _place(before) + 1)

        def ends(named: Column, x: Column, i: Column) -> Column:
            return F.struct(F.coalesce(first(named, i), F.lit(0)).alias("first"),
                            F.coalesce(first(named, i + 1) - 1, last).alias("last"), _place(x).alias("place"))
        return _bind(named, lambda named: F.transform(named, lambda x, i: ends(named, x, i)))
    hashed = docs.select("doc", _word_hashes().alias("hashes"))
    named = hashed.select("doc", "hashes", F.when(F.size("hashes") >= min_words, found(F.col("hashes"))).alias("places"))
    places = _each(named, "places").select("doc", "hashes", "x.*")
    return places.select("doc", "first", "last", _run_hash(F.col("place"), F.lit(length)).alias("print"),
                         _run_hash(F.col("first"), F.col("last") - F.col("first") + min_words).alias("span"))


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, first, last``: runs of places in each document of ``docs`` (``doc, text``) from which
    ``min_words`` words stand earlier too. The order of ``doc`` says what is earlier."""
    found = written(spans(docs, min_words), "spans")
    shared = written(found.groupBy("print").agg(F.count("*").alias("n"), (F.min("span") != F.max("span")).alias("differ"))
                     .where("n > 1").select("print", "differ"), "shared-prints")
    found = written(found.join(shared, "print"), "shared-spans")
    place = F.struct("doc", "first", "last")
    kinds = written(found.groupBy("print", "span", "differ").agg(F.min(place).alias("earliest"), F.count("*").alias("n")),
                    "span-kinds")
    again = found.join(kinds.where("n > 1").select("print", "span", "earliest"), ["print", "span"]).where(
        place > F.col("earliest")).select("doc", "first", "last")

    ends = kinds.where("differ").groupBy("earliest.doc").agg(F.collect_list(F.struct(
        "earliest.first", "earliest.last")).alias("spans"))
    hashed = docs.join(ends, "doc").select("doc", _word_hashes().alias("hashes"), F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["first"], s["last"]))).alias("places"))
    windows = written(_each(hashed, "places").select(
        "doc", F.col("x").alias("first"), _run_hash(F.col("x"), F.lit(min_words)).alias("window")), "windows")
    start = F.struct("doc", "first")
    earliest = (windows.groupBy("window").agg(F.min(start).alias("earliest"), F.max(start).alias("latest"))
                .where("earliest != latest").select("window", "earliest"))
    single = windows.join(earliest, "window").where(start > F.col("earliest")).select(
        "doc", "first", F.col("first").alias("last"))
    return again.union(single)


def _without(text: Column, gone: Column) -> Column:
    """``text`` without the words at the positions ``gone``. Where a cut crosses a line end, one
    stays between what is left."""
    def join(parts: Column, kept: Column) -> Column:
        def part(i: Column, k: Column) -> Column:
            own, following = F.get(parts, i), F.get(kept, k + 1)
            before = F.get(parts, following - 1)
            bare = F.regexp_replace(own, f"{_SPACE}+$", "")
            return (F.when((following == i + 1) | (i == F.size(parts) - 1), own)
                    .when(following.isNull(), bare)
                    .when(F.contains(before, F.lit("\n")) & ~F.contains(own, F.lit("\n")),
                          F.concat(bare, F.regexp_extract(before, f"{_SPACE}+$", 0)))
                    .otherwise(own))
        return F.array_join(F.transform(kept, part), "")

    def cut(parts: Column) -> Column:
        lead = F.when(F.get(parts, F.lit(0)).rlike(f"^{_SPACE}"), 1).otherwise(0)
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.transform(gone, lambda i: i + lead))
        return F.element_at(F.transform(F.array(kept), lambda kept: join(parts, kept)), 1)
    # Each word with the white space after it; white space before the first word is a part too.
    parts = F.split(text, f"(?<={_SPACE})(?={_SPACE.replace('[', '[^')})")
    return F.element_at(F.transform(F.array(parts), cut), 1)


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                          count: str = "n_deleted_words") -> DataFrame:
    """``docs`` with the later copies of repeated passages cut from ``text``, and their number of
    words in a last column called ``count`` (an old column of that name is left out).

    The smallest key holds the first occurrence, and within a text the earlier words. Under
    equal keys texts are ordered by hash; rows equal in key and text are one document and
    keep the same words. Null keys come first. White space doesn't matter in comparing; it
    goes with the word before it. A text that only repeats earlier ones becomes empty; null
    and empty texts stay as they are.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"))
    known = repeated_windows(docs.select(doc.alias("doc"), F.col(text).alias("text")), min_words)
    found = written(known.distinct().groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")),
                    "repeats")

    def gone(run: Column, i: Column) -> Column:
        low = F.greatest(run["first"], F.get("runs", i - 1)["last"] + min_words)
        high = run["last"] + min_words - 1
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
    places = found.select("doc", F.flatten(F.transform("runs", gone)).alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), doc.alias("doc"), F.col(text).alias("text"))
    return rows.join(places, "doc", "left").select(
        *[F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("gone"))).alias(c)
          if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != count],
        F.coalesce(F.size("gone"), F.lit(0)).alias(count))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that earlier ones hold."""
    return delete_repeated_lines(read_table(spark, tables_dir, "documents"))
