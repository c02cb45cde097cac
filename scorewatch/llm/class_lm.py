"""A class-based bigram language model that scores documents.

Exchange clustering moves words between classes until the likelihood of the class
bigrams stops rising. The most frequent words are moved one by one and give the classes
their start; then all frequent words move at once, each to the class that its neighbours' classes
fit best, until that no longer pays. With those classes settled, every other word takes the class
that fits its neighbours. Only words too rare to have a context of their own, and unseen ones, belong to
a class by their ending. A text's probability is the product of class transitions and of word emissions:
``P(word | before) = P(class | class before) * P(word | class)``. Transitions are
smoothed with class frequencies, and emissions keep a discounted share for words that
training never saw. Those share it by their spelling, learnt from the words seen once, so that
the probabilities of all words, however many, sum to one at most.

Word counts, word bigrams and the classes of words cover the whole training corpus and stay
distributed. Only tables of fixed size (the frequent words, the class bigrams) are held in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.llm.common import map_batches, read_table, written
from scorewatch.session import work_dir
from scorewatch.sources.files import remove_own

#: Words that are clustered one by one, frequent words in all, endings that stand for other words, and classes.
CLUSTERED, FREQUENT, ENDINGS, CLASSES = 1500, 8192, 16, 48
#: Words from this count on get a class by their neighbours.
MIN_COUNT = 3
#: Words whose counts and classes every worker knows; all others are looked up by a join.
KNOWN = 100_000
#: Hashed words have numbers from here on.
HASHED = 1 << 62
#: Passes over the words one by one, and at most over all frequent words; moves become rare after a few.
PASSES, JOINT_PASSES = 6, 20
#: Passes go on while one raises the likelihood by this share of the first rise.
WORTHWHILE = 0.02
#: The weight of the class bigram against the class frequency.
BIGRAM_WEIGHT = 0.9
#: The end of a text as a word: no word holds a space.
END = b" "


def tokens(text: bytes) -> list[bytes]:
    """Words (parted by ASCII white space, A-Z in lower case) and one end."""
    return [*text.lower().split(), END]


class Numbers:
    """Numbers words. The last four bits are the word's ending; before them stands the rank of
    a frequent word or the hash of any other."""

    def __init__(self, words: list[bytes]):
        self.number = {w: i * ENDINGS + w[-1] % ENDINGS for i, w in enumerate(words)}

    def of(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        rest = np.flatnonzero(found < 0)
        if len(rest):
            others = np.empty(len(rest), object)
            others[:] = [words[i] for i in rest.tolist()]
            ending = np.fromiter((w[-1] % ENDINGS for w in others), np.int64, len(rest))
            hashed = (pd.util.hash_array(others) >> np.uint64(2)).astype(np.int64)
            found[rest] = hashed // ENDINGS * ENDINGS + ending + HASHED
        return found


def exchange(bigrams: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """The class of each type, from the counts of neighbouring types (row: before).

    Types start in turn, by frequency. Each is taken out of its class and put where the
    likelihood of the class bigrams is highest, until a pass moves none.
    """
    size, total = len(bigrams), bigrams.sum(0) + bigrams.sum(1)
    of = np.empty(size, np.int64)
    of[np.argsort(-total, kind="stable")] = np.arange(size) % classes
    member = np.zeros((size, classes))
    member[np.arange(size), of] = 1
    after, before = bigrams @ member, bigrams.T @ member  # type x class, in either direction
    pairs = member.T @ after

    def gain(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    for _ in range(passes):
        moved = 0
        for w in np.argsort(-total, kind="stable").tolist():
            if not total[w]:
                continue
            own, self_count = of[w], bigrams[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[own] -= self_count
            left[own] -= self_count
            pairs[own] -= right
            pairs[:, own] -= left
            pairs[own, own] -= self_count
            # What each class would gain: its row and its column, without counting the corner twice.
            row, column, corner = pairs + right, pairs + left[:, None], np.diag(pairs)
            value = (gain(row) - gain(pairs)).sum(1) + (gain(column) - gain(pairs)).sum(0)
            value += (gain(corner + right + left + self_count) - gain(corner)
                      - (gain(corner + right) - gain(corner)) - (gain(corner + left) - gain(corner)))
            rows, columns = pairs.sum(1), pairs.sum(0)
            value -= gain(rows + right.sum() + self_count) - gain(rows)
            value -= gain(columns + left.sum() + self_count) - gain(columns)
            best = int(np.argmax(value))
            if value[best] <= value[own] + 1e-9:
                best = own
            pairs[best] += right
            pairs[:, best] += left
            pairs[best, best] += self_count
            if best != own:
                moved += 1
                of[w] = best
                after[:, own] -= bigrams[:, w]
                after[:, best] += bigrams[:, w]
                before[:, own] -= bigrams[w]
                before[:, best] += bigrams[w]
        if not moved:
            break
    return of


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()),
                                           pa.array(list(found.values()), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column(0):
            found.update(tokens(text.as_py()))
            if len(found) > 500_000:
                yield out()
                found.clear()
    yield out()


def _neighbours(shared):
    """Counts pairs of neighbours. All but the frequent words are nothing but their ending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                words = [END, *chain.from_iterable(tokens(t.as_py()) for t in batch.column(0).slice(start, 2048))]
                found = numbers.of(words)
                found = np.where(found < FREQUENT * ENDINGS, found, found % ENDINGS + HASHED)
                distinct, place = np.unique(found, return_inverse=True)
                pair, n = np.unique(place[:-1] * len(distinct) + place[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct[pair // len(distinct)]), pa.array(distinct[pair % len(distinct)]),
                     pa.array(n, pa.int64())], ["a", "b", "n"])
    return count


def _surroundings(shared):
    """Counts the classes before and after each word that isn't frequent (``id, around, n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, of, endings = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                words = [END, *chain.from_iterable(tokens(t.as_py()) for t in batch.column(0).slice(start, 2048)), END]
                found = numbers.of(words)
                frequent = found < FREQUENT * ENDINGS
                kind = endings[found % ENDINGS]
                kind[frequent] = of[found[frequent] // ENDINGS]
                at = np.flatnonzero(~frequent[1:-1]) + 1
                distinct, place = np.unique(found[at], return_inverse=True)
                around, n = np.unique((place * CLASSES + kind[at - 1]) * CLASSES + kind[at + 1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(distinct[around // CLASSES ** 2]), pa.array((around % CLASSES ** 2).astype(np.int32)),
                     pa.array(n, pa.int64())], ["id", "around", "n"])
    return count


def _numbered(shared):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.value.of(batch.column(0).to_pylist())), *batch.columns], ["id", "word", "n"])
    return number


def _values(values: np.ndarray, place: Column) -> Column:
    return F.get(F.array(*[F.lit(x) for x in values.tolist()]), place.cast("int"))


def _ending(number: Column) -> Column:
    return number.bitwiseAND(F.lit(ENDINGS - 1))


def _likelihood(pairs: np.ndarray) -> float:
    return sum(sign * float((n * np.log(np.maximum(n, 1))).sum())
               for sign, n in ((1, pairs), (-1, pairs.sum(0)), (-1, pairs.sum(1))))


def _fit(pairs: np.ndarray) -> np.ndarray:
    """How well each class (column) fits a neighbour's: those after it first, then those before it."""
    log = np.log(pairs + 1)
    return np.vstack([(log - np.log(pairs.sum(1) + CLASSES)[:, None]).T, log - np.log(pairs.sum(0) + CLASSES)])


def _chooser(pairs: np.ndarray):
    """Gives each word the class in which its neighbours are likeliest."""
    fit = _fit(pairs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around = batch.column(1)
            seen = np.zeros((batch.num_rows, 2 * CLASSES))
            items = around.flatten()
            seen[np.repeat(np.arange(batch.num_rows), np.diff(around.offsets.to_numpy())),
                 items.field("side").to_numpy()] = items.field("n").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((seen @ fit).argmax(1).astype(np.int32))],
                                             ["id", "class"])
    return choose


def _settler(pairs: np.ndarray, endings: np.ndarray):
    """Gives words that aren't frequent their class (``id, class``), and tells how that changes the
    class bigrams, in which their endings stood for them (``pair, n``)."""
    fit = _fit(pairs)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            lists, items = batch.column(1), batch.column(1).flatten()
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            before, after = np.divmod(items.field("around").to_numpy(), CLASSES)
            n, ids = items.field("n").to_numpy(), batch.column(0).to_numpy()
            seen = np.bincount(np.concatenate([row * 2 * CLASSES + after, row * 2 * CLASSES + CLASSES + before]),
                               np.concatenate([n, n]), batch.num_rows * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            chosen = (seen @ fit).argmax(1)
            for of, sign in ((chosen, 1), (endings[ids % ENDINGS], -1)):
                np.add.at(change, (before, of[row]), sign * n)
                np.add.at(change, (of[row], after), sign * n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(chosen.astype(np.int32)), pa.nulls(len(ids), pa.int32()),
                 pa.nulls(len(ids), pa.float64())], ["id", "class", "pair", "n"])
        pair = np.flatnonzero(change)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(pair), pa.int64()), pa.nulls(len(pair), pa.int32()), pa.array(pair.astype(np.int32)),
             pa.array(change.ravel()[pair])], ["id", "class", "pair", "n"])
    return settle


def settle_others(training: DataFrame, numbers: Numbers, frequent: DataFrame, endings: np.ndarray,
                  pairs: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """``(id, class)`` of all words that occur ``MIN_COUNT`` times or more, and their class bigrams.

    Where two words that aren't frequent meet, each is counted beside the other's ending.
    """
    spark, of = training.sparkSession, np.zeros(FREQUENT, np.int64)
    settled = frequent.toArrow()
    of[settled.column("id").to_numpy() // ENDINGS] = settled.column("class").to_numpy()
    shared = spark.sparkContext.broadcast((numbers, of, endings))
    # Dealt by word once: both groupings then stay where they are.
    around = (map_batches(training, _surroundings(shared), "id long, around int, n long").repartition("id")
              .groupBy("id", "around").agg(F.sum("n").alias("n"))
              .groupBy("id").agg(F.collect_list(F.struct("around", "n")).alias("around"), F.sum("n").alias("n"))
              .where(F.col("n") >= MIN_COUNT).select("id", "around"))
    others = written(map_batches(around, _settler(pairs, endings), "id long, class int, pair int, n double"),
                     "other-word-classes")
    pairs = pairs.copy()
    for r in others.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[divmod(r["pair"], CLASSES)] += r["n"]
    return frequent.unionByName(others.where("id IS NOT NULL").select("id", "class")), np.maximum(pairs, 0)


def cluster(bigrams: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``(id, class)`` of each word in ``vocabulary`` (``id``), the classes of the endings that
    stand for all others, and the class bigrams, from the counts of word bigrams (``a, b, n``)."""
    spark = bigrams.sparkSession

    def kind(number: str) -> Column:
        return F.when(F.col(number) < CLUSTERED * ENDINGS, F.floor(F.col(number) / ENDINGS)).otherwise(
            CLUSTERED + _ending(F.col(number)))
    size = CLUSTERED + ENDINGS
    frequent = bigrams.groupBy((kind("a") * size + kind("b")).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size ** 2)
    table[frequent.column("pair").to_numpy()] = frequent.column("n").to_numpy()
    start = exchange(table.reshape(size, size))
    classes = vocabulary.select("id", _values(start, kind("id")).cast("int").alias("class"))
    endings, best, first = start[CLUSTERED:], None, 0.0
    contexts_of = None
    for number in range(JOINT_PASSES + 1):
        def side(name: str, classes: DataFrame = classes, endings: np.ndarray = endings) -> tuple[DataFrame, Column]:
            ending = _ending(F.col(name))
            return (classes.select(F.col("id").alias(name), F.col("class").alias(f"class_{name}")),
                    F.struct(F.when(F.col(f"class_{name}").isNull(), -1 - ending).otherwise(F.col(name)).alias("id"),
                             F.coalesce(f"class_{name}", _values(endings, ending)).cast("int").alias("class")))
        (left, a), (right, b) = side("a"), side("b")
        both = bigrams.join(left, "a", "left").join(right, "b", "left").select(a.alias("a"), b.alias("b"), "n")
        around = both.select("n", F.explode(F.array(
            F.struct(F.col("a.id").alias("id"), F.col("a.class").alias("class"), F.col("b.class").alias("side")),
            F.struct(F.col("b.id").alias("id"), F.col("b.class").alias("class"),
                     (F.col("a.class") + CLASSES).alias("side")))).alias("x")).select("x.*", "n")
        folder = work_dir(spark, "word-contexts")
        around.groupBy("id", "class", "side").agg(F.sum("n").alias("n")).write.parquet(folder)
        if contexts_of:
            remove_own(spark, contexts_of)
        around, contexts_of = spark.read.parquet(folder), folder
        pairs = np.zeros((CLASSES, CLASSES))
        for r in around.where(F.col("side") < CLASSES).groupBy("class", "side").agg(F.sum("n").alias("n")).collect():
            pairs[r["class"], r["side"]] = r["n"]
        value = _likelihood(pairs)
        if best and value <= best[0]:
            break
        rise = value - best[0] if best else 0.0
        first = first or rise
        best = value, classes, endings, pairs
        if number == JOINT_PASSES or rise < WORTHWHILE * first:
            break
        folder = work_dir(spark, "word-classes")
        contexts = around.groupBy("id").agg(F.collect_list(F.struct("side", "n")).alias("around"))
        map_batches(contexts, _chooser(pairs), "id long, class int").write.parquet(folder)
        chosen = spark.read.parquet(folder)
        endings = endings.copy()
        for r in chosen.where("id < 0").collect():
            endings[-1 - r["id"]] = r["class"]
        classes = chosen.where("id >= 0")
    remove_own(spark, contexts_of)
    return best[1:]


def _byte_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows another in the words; a space stands between them."""
    found = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, 50_000):
            text = np.frombuffer(b" " + b" ".join(batch.column(0).slice(start, 50_000).to_pylist()) + b" ", np.uint8)
            found += np.bincount(text[:-1].astype(np.int64) * 256 + text[1:], minlength=1 << 16)
    pair = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(found[pair])], ["pair", "n"])


def spelling(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(log10 chance of each byte after another, chance of each ending) of words that are spelt byte
    by byte, from the counts of byte pairs. The chances of all words together are one at most."""
    chance = (pairs + 0.01) / (pairs + 0.01).sum(1, keepdims=True)
    space = END[0]
    inner = chance.copy()
    inner[space] = inner[:, space] = 0
    first = chance[space].copy()
    first[space] = 0
    # How often a word passes each byte, on average, and how often it ends there.
    passed = np.linalg.solve(np.eye(256) - inner.T, first)
    last = passed * chance[:, space]
    return np.log10(chance), np.bincount(np.arange(256) % ENDINGS, last, ENDINGS)


def _spelt(word: Column, table: np.ndarray) -> Column:
    """The log10 chance of a word's spelling."""
    values = F.split(F.lit(",".join(f"{x:.6f}" for x in table.ravel())), ",").cast("array<double>")

    def byte(i: Column) -> Column:
        return F.conv(F.hex(F.substring(spaced, i, F.lit(1))), 16, 10).cast("int")
    spaced = F.concat(F.lit(END), word, F.lit(END))
    return F.aggregate(F.sequence(F.lit(1), F.octet_length(word) + 1), F.lit(0.0), lambda total, i: total + F.get(
        values, byte(i) * 256 + byte(i + 1)))


class Model:
    """What scoring needs besides the counts and classes of rare words; all tables are of fixed size."""

    def __init__(self, known: dict[bytes, int], of: np.ndarray, endings: np.ndarray, pairs: np.ndarray,
                 sizes: np.ndarray, rare_words: np.ndarray, discount: float, total: int, distinct: int):
        out = pairs.sum(1)
        single = (sizes + 1) / (sizes.sum() + CLASSES)
        weight = np.where(out > 0, BIGRAM_WEIGHT, 0.0)[:, None]
        self.transition = np.log10(weight * pairs / np.maximum(out, 1)[:, None] + (1 - weight) * single)
        # Each ending keeps room for unseen words, which share it by their spelling.
        self.size = sizes + np.bincount(endings, minlength=CLASSES)
        self.unseen = (discount * rare_words + 1) / self.size[endings]
        self.place = {w: i for i, w in enumerate(known)}
        self.of = of
        counts = np.fromiter(known.values(), np.int64, len(known))
        self.emission = np.log10((counts - np.where(counts < MIN_COUNT, discount, 0)) / self.size[of])
        self.base = np.log10((counts + 1) / (total + distinct + 1))

    def score(self, words: list[bytes]) -> tuple[int, float, float, Counter, np.ndarray]:
        """(known words, base score, score without rare words, rare words, transitions from or to
        rare words). In the latter, a rare word's place among them stands after all classes."""
        words = [END, *words]
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        rest = np.flatnonzero(place < 0).tolist()
        # The end before the text is no word of it, but its class is needed.
        rare = Counter(words[i] for i in rest if i)
        rank = {w: CLASSES + i for i, w in enumerate(rare)}
        kind = np.empty(len(words), np.int64)
        kind[place >= 0] = self.of[place[place >= 0]]
        kind[rest] = [rank[words[i]] for i in rest]
        before, after = kind[:-1], kind[1:]
        sure = (before < CLASSES) & (after < CLASSES)
        found = place[1:][place[1:] >= 0]
        score = self.transition[before[sure], after[sure]].sum() + self.emission[found].sum()
        return len(found), float(self.base[found].sum()), float(score), rare, (before << 32 | after)[~sure]


SCORED = ("row long, key long, held_out boolean, word binary, place int, times int, n_tokens long, known long, "
          "base double, score double, open array<long>")
_SCORED = pa.schema([("row", pa.int64()), ("key", pa.int64()), ("held_out", pa.bool_()), ("word", pa.binary()),
                     ("place", pa.int32()), ("times", pa.int32()), ("n_tokens", pa.int64()), ("known", pa.int64()),
                     ("base", pa.float64()), ("score", pa.float64()), ("open", pa.list_(pa.int64()))])


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = []
                for row, key, held, text in zip(*(c.slice(start, 256) for c in batch.columns)):
                    row, words = row.as_py(), tokens(text.as_py())
                    known, base, value, rare, between = model.score(words)
                    # A text's own row has a word that joins with none.
                    rows.append((row, key.as_py(), held.as_py(), b" %d" % row, None, 0, len(words), known, base,
                                 value, between))
                    rows += [(row, None, None, w, i, n, 0, 0, 0.0, 0.0, None) for i, (w, n) in enumerate(rare.items())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCORED)],
                                                 schema=_SCORED)
    return score


def fit_and_score(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the documents that aren't ``held_out`` and score all: ``key, held_out, n_tokens,
    n_known, train_tokens, base_score, score, unseen_score``.

    Scores are log10 probabilities of the whole text with its end. ``base_score`` is that of
    single words with one added to each count. It gives every unseen word the room of one, while
    ``score`` gives each only its share, by its spelling. ``unseen_score`` is the part of ``score``
    for the unseen words within their classes: leave it out to compare known words alone. Null texts are empty: only their end is
    scored. Repeated rows are scored each, and count as often in training. A null
    ``held_out`` is false. Without training texts every word is unseen.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    folder = work_dir(spark, "word-counts")
    (map_batches(training, _count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .write.parquet(folder))
    counts = spark.read.parquet(folder)
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    known = dict(zip(top.column("word").to_pylist(), top.column("n").to_pylist()))
    ending = F.conv(F.hex(F.substring("word", -1, 1)), 16, 10).cast("int") % ENDINGS
    summary = counts.groupBy(ending.alias("ending")).agg(
        F.count("*").alias("words"), F.sum("n").alias("n"), F.count_if(F.col("n") < MIN_COUNT).alias("rare"),
        F.sum(F.when(F.col("n") < MIN_COUNT, F.col("n")).otherwise(0)).alias("rare_tokens"),
        F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
    total, distinct = sum(r.n for r in summary), sum(r.words for r in summary)
    once, twice = sum(r.once for r in summary), sum(r.twice for r in summary)
    rare_words, rare_tokens = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in summary:
        rare_words[r.ending], rare_tokens[r.ending] = r.rare, r.rare_tokens
    discount = once / (once + 2 * twice) if once and twice else 0.5

    bytes_after = np.zeros(1 << 16)
    for r in map_batches(counts.where("n = 1").select("word"), _byte_pairs, "pair long, n long").groupBy("pair").agg(
            F.sum("n").alias("n")).collect():
        bytes_after[r["pair"]] = r["n"]
    letters, ends_in = spelling(bytes_after.reshape(256, 256))

    numbers = Numbers([w for w, n in known.items() if n >= MIN_COUNT])
    shared = spark.sparkContext.broadcast(numbers)
    numbered = written(map_batches(counts.where(F.col("n") >= MIN_COUNT), _numbered(shared),
                                   "id long, word binary, n long"), "numbered-words")
    folder = work_dir(spark, "word-bigrams")
    (map_batches(training, _neighbours(shared), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
     .write.parquet(folder))
    frequent, endings, pairs = cluster(spark.read.parquet(folder),
                                       numbered.where(F.col("id") < FREQUENT * ENDINGS).select("id"))
    remove_own(spark, folder)
    classes, pairs = settle_others(training, numbers, frequent, endings, pairs)
    classed = written(numbered.join(classes, "id").select("id", "word", "n", "class"), "classed-words")
    # The words of each class; those without a class of their own count by their ending.
    sizes = np.bincount(endings, rare_tokens, CLASSES)
    for r in classed.groupBy("class").agg(F.sum("n").alias("n")).collect():
        sizes[r["class"]] += r["n"]
    of = endings[np.fromiter((w[-1] % ENDINGS for w in known), np.int64, len(known))]
    ranked = classed.where(F.col("id") < KNOWN * ENDINGS).select("id", "class").toArrow()
    of[ranked.column("id").to_numpy() // ENDINGS] = ranked.column("class").to_numpy()
    model = Model(known, of, endings, pairs, sizes, rare_words, discount, total, distinct)
    scored = map_batches(rows, _scorer(spark.sparkContext.broadcast(model)), SCORED)

    classed = classed.select("word", "n", "class").unionByName(
        counts.where(F.col("n") < MIN_COUNT).withColumn("class", F.lit(None).cast("int")))
    n = F.coalesce("n", F.lit(0))
    own = F.coalesce("class", _values(endings, ending)).cast("int")
    joined = scored.join(classed, "word", "left")
    emission = F.when(n > 0, F.log10((n - F.when(n < MIN_COUNT, discount).otherwise(0.0)) / _values(model.size, own))
                      ).otherwise(F.log10(_values(model.unseen / ends_in, ending)) + _spelt(F.col("word"), letters))
    sums = joined.groupBy("row").agg(
        F.max("key").alias("key"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10((n + 1) / F.lit(float(total + distinct + 1)))).alias("base_score"),
        F.sum(F.col("score") + F.when(F.col("times") > 0, F.col("times") * emission).otherwise(0.0)).alias("score"),
        F.sum(F.when((F.col("times") > 0) & (n == 0), F.col("times") * emission).otherwise(0.0)).alias("unseen_score"),
        F.max("open").alias("open"),
        F.array_sort(F.collect_list(F.when(F.col("times") > 0, F.struct("place", own.alias("class"))))).alias("rare"))

    def class_of(code: Column) -> Column:
        return F.when(code < CLASSES, code.cast("int")).otherwise(
            F.get("rare", (code - CLASSES).cast("int"))["class"])
    between = F.aggregate("open", F.lit(0.0), lambda s, x: s + _values(
        model.transition.ravel(), class_of(F.shiftright(x, 32)) * CLASSES + class_of(x.bitwiseAND(F.lit(2 ** 32 - 1)))))
    sums = sums.withColumn("score", F.col("score") + between)
    return sums.select(F.col("key").alias(key), "held_out", "n_tokens", "n_known",
                       F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "unseen_score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document; one in seven is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return fit_and_score(read_table(spark, tables_dir, "documents"), held_out)
