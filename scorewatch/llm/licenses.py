"""Finding license wordings by conditional compression.

A block of text that repeats a license compresses far better when the compressor
already knows that license. Each candidate block is compressed with each known
wording as raw dictionary; the wordings that save most are then compared word by
word, and the differences decide and are reported.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import map_batches, read_table
from scorewatch.llm.license_texts import LICENSE_TEXTS

#: A sentence with one of these (in lower case) may belong to a license.
CUES = ("licens", "licenc", "permission", "redistribut", "warrant", "public domain",
        "creative commons", "without restriction", "copyright notice", " mpl ",
        "or distribute")
_CUE = re.compile("|".join(CUES))
_UNIT = re.compile(r"(?<=[.;:!?])\s+|\n+")
_WORD = re.compile(r"[^\W_]+(?:[-.'][^\W_]+)*")
#: How many of the best-compressing wordings are compared word by word.
FINALISTS = 4
#: The share of a wording's words that a block must have, in order.
COVERAGE = 0.8

SCHEMA = ("key long, license string, block string, start long, saved double, coverage double, "
          "missing array<string>, extra array<string>")


def tokens(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class _Wording:
    def __init__(self, name: str, marks: set[str], text: str):
        self.name, self.marks, self.words = name, marks, tokens(text)
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False,
                                                   write_dict_id=False)


@lru_cache(maxsize=1)
def _wordings() -> tuple[list[_Wording], zstandard.ZstdCompressor]:
    return ([_Wording(*x) for x in LICENSE_TEXTS],
            zstandard.ZstdCompressor(level=3, write_content_size=False))


def _finalists(block: str) -> Iterator[tuple[float, _Wording]]:
    """The wordings that save most in compressing a block, with the share they save."""
    wordings, plain = _wordings()
    data = block.encode()
    alone = len(plain.compress(data))
    ranked = sorted(((1 - len(w.compressor.compress(data)) / alone, -i) for i, w in enumerate(wordings)),
                    reverse=True)
    return ((saved, wordings[-i]) for saved, i in ranked[:FINALISTS])


@lru_cache(maxsize=20_000)
def identify(block: str) -> tuple | None:
    """(license, saved share, coverage, missing words, extra words) of a block, or None."""
    found, best = set(tokens(block)), None
    for saved, w in _finalists(block):
        if not w.marks <= found:
            continue
        words = tokens(block)
        missing, extra, same = [], [], 0
        for op, a, b, c, d in difflib.SequenceMatcher(None, w.words, words, autojunk=False).get_opcodes():
            if op == "equal":
                same += b - a
            else:
                missing += w.words[a:b]
                extra += words[c:d]
        coverage = same / len(w.words)
        rank = (-(len(missing) + len(extra)), saved)
        if coverage >= COVERAGE and (best is None or rank > best[0]):
            best = rank, (w.name, saved, coverage, missing, extra)
    return best and best[1]


def _span(block: str) -> tuple[int, int] | None:
    """Where in a block the wording stands that explains most of its own stretch."""
    places = list(_WORD.finditer(block))
    words = [m.group().lower() for m in places]
    best = None
    for saved, w in _finalists(block):
        if not w.marks <= set(words):
            continue
        same = difflib.SequenceMatcher(None, w.words, words, autojunk=False).get_matching_blocks()[:-1]

        def stray(left, right, size: int) -> bool:
            """Whether a match at the end is a chance one, far from the others."""
            return (right.b - left.b) - (right.a - left.a) > size + 5
        while len(same) > 1 and stray(same[0], same[1], same[0].size):
            same = same[1:]
        while len(same) > 1 and stray(same[-2], same[-1], same[-1].size):
            same = same[:-1]
        n = sum(m.size for m in same)
        if n < COVERAGE * len(w.words):
            continue
        first, last = same[0].b, same[-1].b + same[-1].size
        rank = n - (len(w.words) - n) - (last - first - n), saved
        if best is None or rank > best[0]:
            best = rank, (places[first].start(), places[last - 1].end())
    return best and best[1]


@lru_cache(maxsize=20_000)
def separate(block: str) -> list[tuple[int, str, tuple]]:
    """(offset, stretch, what :func:`identify` says of it) of each license in a block. What is
    confirmed is taken out, and what is left on either side is searched again."""
    found, left = [], [(0, len(block))]
    while left:
        start, stop = left.pop()
        if not _WORD.search(block, start, stop) or not (span := _span(block[start:stop])):
            continue
        a, b = start + span[0], start + span[1]
        if known := identify(block[a:b]):
            found.append((a, block[a:b], known))
        left += [(start, a), (b, stop)]
    return sorted(found)


def blocks(text: str) -> Iterator[tuple[int, str]]:
    """(offset, block): runs of sentences with a cue; one sentence without may stand between."""
    start = end = None
    gap, at = 0, 0
    for cut in [*_UNIT.finditer(text), None]:
        stop = cut.start() if cut else len(text)
        if _CUE.search(text[at:stop].lower()):
            start, end, gap = at if start is None else start, stop, 0
        elif start is not None and stop > at:
            gap += 1
            if gap > 1:
                yield start, text[start:end]
                start = None
        at = cut.end() if cut else stop
    if start is not None:
        yield start, text[start:end]


def findings(text: str) -> Iterator[tuple]:
    """Licenses in a text. A block with several notices is read sentence by sentence, or by the
    stretches that wordings cover if that tells more licenses apart."""
    for start, block in blocks(text):
        if (found := identify(block)) and not found[4]:
            yield found[0], block, start, *found[1:]
            continue
        parts, at = [], 0
        for cut in [*_UNIT.finditer(block), None]:
            stop = cut.start() if cut else len(block)
            if stop > at and (part := identify(block[at:stop])):
                parts.append((part[0], block[at:stop], start + at, *part[1:]))
            at = cut.end() if cut else stop
        several = separate(block)
        if len(several) > max(len(parts), 1):
            yield from ((x[0], part, start + at, *x[1:]) for at, part, x in several)
        elif parts:
            yield from parts
        elif found:
            yield found[0], block, start, *found[1:]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    types = pa.schema([("key", pa.int64()), ("license", pa.string()), ("block", pa.string()),
                       ("start", pa.int64()), ("saved", pa.float64()), ("coverage", pa.float64()),
                       ("missing", pa.list_(pa.string())), ("extra", pa.list_(pa.string()))])
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            low = text.lower()
            if any(c in low for c in CUES):
                rows += [dict(zip(names, (key, *x))) for x in findings(text)]
        yield pa.RecordBatch.from_pylist(rows, schema=types)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per license found: ``key, license, block, start, saved, coverage, missing, extra``.

    ``start`` is the block's character offset, ``saved`` the share of its compressed size
    that knowing the license saves, ``coverage`` the share of the license's words present
    in order; ``missing`` and ``extra`` are the exact differences in wording. Between
    equally close wordings the one that saves more wins, then the earlier in the list.

    Null and empty texts have no license. A repeated row repeats its findings, a null key
    stays null. Whole texts are scanned; other columns are ignored.
    """
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long").alias("key"),
                                                      F.col(text).alias("text"))
    return map_batches(rows, _scan, SCHEMA).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license wording in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
