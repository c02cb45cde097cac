"""Finding benchmark items inside training documents.

The items are few and the documents many, so the items get the inverted index and
every training passage is a query against it. The terms are pairs of neighbouring
words: passages of ordinary prose share most single words with some item, but few
pairs. Scores are BM25, divided by what an
item scores against itself, so one threshold serves items of any length. Block-max
WAND retrieves all items above it while skipping blocks of postings that can't reach
it. An item counts as leaked only if the passage also holds enough of its question
and of its answer, word for word.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import keep, map_batches, read_table

#: Items whose index is held in memory at once; more are searched in blocks of this size.
ITEMS_PER_BLOCK = 20_000
#: BM25's saturation and length normalisation.
K1, B = 1.2, 0.75
#: The share of an item's own score that a passage must reach to be compared.
THRESHOLD = 0.5
#: The share of the question's and of the answer's word runs that must stand in the passage.
OVERLAP = 0.6
#: Words in such a run.
RUN = 3
POSTINGS_PER_BLOCK = 64
#: A passage has at least twice so many words, and twice those of the longest item.
LEAST_STRIDE = 64

SCHEMA = "key long, item_id long, start long, score double, question_overlap double, answer_overlap double"
_TYPES = pa.schema([("key", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()),
                    ("score", pa.float64()), ("question_overlap", pa.float64()),
                    ("answer_overlap", pa.float64())])
_PUNCTUATION = string.punctuation.encode()
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def tokens(text: str) -> list[bytes]:
    """Words in lower case, parted by white space and ASCII punctuation."""
    return text.lower().encode(errors="replace").translate(_TO_SPACE).split()


def split_item(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's question and answer: its last line or, within one line, its last sentence is
    the answer. An item of one sentence is a question only."""
    text = text.strip()
    cut = text.rfind("\n")
    if cut < 0:
        cut = max((m.end() for m in re.finditer(r"[.?!:]\s", text)), default=-1)
    question, answer = (tokens(text[:cut]), tokens(text[cut:])) if cut > 0 else (tokens(text), [])
    return (question, answer) if question else (answer, [])


def runs(words: list[bytes]) -> set:
    return {tuple(words[i:i + RUN]) for i in range(max(1, len(words) - RUN + 1))} if words else set()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item a row with its size in terms, and one for each distinct term."""
    for batch in batches:
        rows = []
        for block, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            question, answer = split_item(text)
            terms = list(pairwise(question + answer))
            if terms:
                rows += [(block, len(terms), None), *((block, None, b" ".join(t)) for t in set(terms))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.binary()))], ["block", "size", "term"])


class ItemIndex:
    """Postings of (item, impact) per term in item order, with the largest impact per block.

    ``totals`` are the number of items, their mean and largest size and the number of items
    with each term, if ``items`` are only some of all."""

    def __init__(self, items: list[tuple[int, str]], totals: tuple[int, float, int, dict[tuple, int]] | None = None):
        parted = [(i, *split_item(text)) for i, text in items]
        parted = [x for x in parted if len(x[1]) + len(x[2]) > 1]
        self.ids = [x[0] for x in parted]
        self.question = [runs(x[1]) for x in parted]
        self.answer = [runs(x[2]) for x in parted]
        bags = [Counter(pairwise(x[1] + x[2])) for x in parted]
        sizes = [sum(b.values()) for b in bags]
        count, mean, longest, found = totals or (
            len(bags), sum(sizes) / max(1, len(sizes)), max(sizes, default=0), Counter(w for b in bags for w in b))
        self.longest = 1 + longest
        idf = {w: math.log(1 + (count - n + 0.5) / (n + 0.5)) for w, n in found.items()}
        self.postings: dict[tuple, tuple[list[int], list[float], list[float]]] = {}
        for item, (bag, size) in enumerate(zip(bags, sizes)):
            impact = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean)) for w, n in bag.items()}
            own = sum(impact.values())
            for w, x in impact.items():
                at, impacts, _ = self.postings.setdefault(w, ([], [], []))
                at.append(item)
                impacts.append(x / own)
        for _, impacts, blocks in self.postings.values():
            blocks += [max(impacts[i:i + POSTINGS_PER_BLOCK]) for i in range(0, len(impacts), POSTINGS_PER_BLOCK)]
        self.most = {w: max(blocks) for w, (_, _, blocks) in self.postings.items()}

    def search(self, terms: set[tuple], threshold: float) -> Iterator[tuple[int, float]]:
        """All (item, score) of at least ``threshold``, by block-max WAND."""
        # A cursor: next item, position, postings, largest impact of the term.
        cursors = [[self.postings[w][0][0], 0, self.postings[w], self.most[w]] for w in terms & self.most.keys()]
        slack = threshold - 1e-9
        while cursors:
            cursors.sort(key=lambda c: c[0])
            bound, pivot = 0.0, None
            for c in cursors:
                bound += c[3]
                if bound >= slack:
                    pivot = c[0]
                    break
            if pivot is None:
                return
            upto = [c for c in cursors if c[0] <= pivot]
            bound, leave = 0.0, None
            for c in upto:  # the blocks in which the pivot would stand
                at, _, blocks = c[2]
                block = bisect_left(at, pivot, c[1]) // POSTINGS_PER_BLOCK
                if block < len(blocks):
                    bound += blocks[block]
                    end = at[min(len(at), (block + 1) * POSTINGS_PER_BLOCK) - 1] + 1
                    leave = end if leave is None else min(leave, end)
            if bound >= slack:
                score = 0.0
                for c in upto:
                    i = bisect_left(c[2][0], pivot, c[1])
                    if i < len(c[2][0]) and c[2][0][i] == pivot:
                        score += c[2][1][i]
                if score >= slack:
                    yield pivot, score
                target = pivot + 1
            else:  # none up to the end of the nearest block, or to the next term's item, can reach it
                after = [c[0] for c in cursors if c[0] > pivot]
                target = max(pivot + 1, min([x for x in (leave, *after[:1]) if x is not None]))
            for c in upto:
                c[1] = bisect_left(c[2][0], target, c[1])
                c[0] = c[2][0][c[1]] if c[1] < len(c[2][0]) else None
            cursors = [c for c in cursors if c[0] is not None]

    def leaks(self, text: str, threshold: float, overlap: float) -> Iterator[tuple]:
        """(item, first word of the passage, score, question overlap, answer overlap): the best
        passage for each item that the text holds."""
        words = tokens(text)
        stride = max(LEAST_STRIDE, self.longest)
        # No passage scores more than the sum of its terms' largest impacts.
        sums = np.zeros(len(words) + 1)
        if len(words) > 1:
            impacts = map(self.most.get, pairwise(words), repeat(0.0))
            np.cumsum(np.fromiter(impacts, np.float64, len(words) - 1), out=sums[2:])
        starts = np.arange(0, max(1, len(words) - stride), stride)
        ends = np.minimum(starts + 2 * stride, len(words))
        best: dict[int, tuple] = {}
        for start in starts[sums[ends] - sums[starts] >= threshold - 1e-9].tolist():
            passage = words[start:start + 2 * stride]
            held = None
            for item, score in self.search(set(pairwise(passage)), threshold):
                held = held or runs(passage) | {tuple(passage[i:i + k]) for k in range(1, RUN)
                                                for i in range(len(passage) - k + 1)}
                q, a = self.question[item], self.answer[item]
                asked = len(q & held) / len(q)
                answered = len(a & held) / len(a) if a else 1.0
                if min(asked, answered) >= overlap and (item not in best or score > best[item][1]):
                    best[item] = start, score, asked, answered
        for item, found in best.items():
            yield self.ids[item], *found


def _searcher(index, threshold: float, overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            rows = [(key.as_py(), *x) for key, text in zip(*batch.columns)
                    for x in items.leaks(text.as_py(), threshold, overlap)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 6, _TYPES)], schema=_TYPES)
    return search


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD,
               overlap: float = OVERLAP, per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """One row per document and item that it holds: ``key, item_id, start, score,
    question_overlap, answer_overlap``, for the best passage (``start`` is its first word).

    Null and empty texts, and items of fewer than two words, match nothing. Items are read in blocks
    of ``per_block``, and every document is searched with each block; scores don't depend on
    the blocks, as term frequencies and sizes are those of all items. Repeated documents
    repeat their rows; equal items are all found. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"),
                                                      F.col(text).alias("text"))
    asked = items.where(F.col(item_text).isNotNull()).select(
        F.col(item).cast("long").alias("item"), F.col(item_text).alias("text")).distinct()
    blocks = max(1, math.ceil(asked.count() / per_block))
    found = totals = None
    number = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    if blocks > 1:
        terms = keep(map_batches(asked.select(number.alias("block"), "text"), _item_terms,
                                 "block long, size long, term binary"))
        count, mean, longest = terms.agg(F.count("size"), F.avg("size"), F.max("size")).first()
        frequencies = keep(terms.where("term IS NOT NULL").groupBy("term").agg(F.count("*").alias("n")))
    for block in range(blocks):
        part = asked.where(number == block) if blocks > 1 else asked
        if blocks > 1:
            own = frequencies.join(terms.where(F.col("block") == block), "term", "left_semi")
            totals = count, mean, longest or 0, {tuple(bytes(r["term"]).split(b" ")): r["n"] for r in own.collect()}
        index = spark.sparkContext.broadcast(ItemIndex(sorted(map(tuple, part.collect()),
                                                              key=lambda x: (x[0] is None, x)), totals))
        hits = map_batches(rows, _searcher(index, threshold, overlap), SCHEMA)
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("key", key)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
