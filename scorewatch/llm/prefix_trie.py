"""The trie of conversation beginnings: which conversations share their first turns, and how many
tokens are saved if shared beginnings are processed once.

A burst trie: its top is a trie of heads, below which containers hold what is left of the
conversations, as whole suffixes. A head stands where more conversations begin alike than a
container may hold; they are dealt out again by their next turn. So a first turn that a third
of all conversations share is spread over many containers. Each container is then sorted, and
one sweep over its suffixes gives its nodes. Sums of the containers go up to their heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.llm.common import map_batches, read_table, words, written

#: Conversations in a container before it bursts.
CONTAINER = 1000
#: Turns that one pass looks ahead for heads.
LEVELS = 8
#: Bytes of a turn's id.
ID = 16

_EMPTY = hashlib.sha256().hexdigest()
_SWEPT = pa.schema([("kind", pa.string()), ("head", pa.binary()), ("conv", pa.int64()), ("depth", pa.int64()),
                    ("parent", pa.int64()), ("n", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()),
                    ("saved", pa.int64()), ("ends", pa.string()), ("words", pa.list_(pa.int32()))])
_SWEPT_SQL = ("kind string, head binary, conv long, depth long, parent long, n long, children long, leaves long, "
              "saved long, ends string, words array<int>")


def numbered_turns(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """``conv, place, id, words``: each turn's place from 1 on, an id of its role and text, and the
    number of words. Equal ``order`` values go by the id; null ones come first."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    short = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(order).alias("order"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.size(words(text)).alias("words"))
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.col("order").asc_nulls_first(), "id"))
    return short.select("conv", place.alias("place"), "id", "words")


def _prefix(path: str, depth: Column | int) -> Column:
    return F.substring(F.col(path), F.lit(1), depth * F.lit(ID))


def _with_heads(paths: DataFrame, container: int) -> DataFrame:
    """``paths`` with ``depth``, that of the deepest head on each path. The root is always one."""
    def levels(df: DataFrame, low: int) -> DataFrame:
        """The beginnings of ``low`` and more turns; a hash stands for each."""
        last = F.least(F.length("path") / ID, F.lit(low + LEVELS - 1)).cast("int")
        return df.where(F.length("path") >= low * ID).select(
            "*", F.explode(F.sequence(F.lit(low), last)).alias("level")).withColumn(
            "beginning", F.xxhash64("level", _prefix("path", F.col("level"))))
    inside, low, found = paths.select("conv", "path"), 1, []
    while True:
        ahead = levels(inside, low)
        crowded = written(ahead.groupBy("beginning", "level").count().where(F.col("count") > container)
                          .select("beginning", "level"), "trie-heads")
        met = written(ahead.join(crowded, ["beginning", "level"], "left_semi").select("conv", "level"), "head-members")
        found.append(met)
        deepest = met.where(F.col("level") == low + LEVELS - 1)
        if deepest.isEmpty():
            break
        inside, low = inside.join(deepest.select("conv"), "conv", "left_semi"), low + LEVELS
    members = found[0]
    for more in found[1:]:
        members = members.union(more)
    # Only an unbroken row of heads from the root on counts, whatever the hashes say.
    depth = F.size(F.filter(F.array_sort(F.collect_set("level")), lambda level, i: level == i + 1))
    return paths.join(members.groupBy("conv").agg(depth.alias("depth")), "conv", "left").na.fill(0, ["depth"])


class _Node:
    __slots__ = ("depth", "words", "n", "conv", "children", "leaves", "saved", "ends", "parent")

    def __init__(self, depth: int, words: int, parent: _Node | None):
        self.depth, self.words, self.parent = depth, words, parent
        self.n = self.children = self.leaves = self.saved = 0
        self.conv, self.ends = None, None

    def end(self, conv: int) -> None:
        """A conversation ends here. They come in ascending order."""
        if self.ends is None:
            self.ends = hashlib.sha256(b"%d" % conv)
        else:
            self.ends.update(b",%d" % conv)
        self.join(conv, 1)

    def join(self, conv: int, n: int) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(self.conv, conv)

    def close(self) -> None:
        """No more conversation passes: hand the sums to the parent."""
        if not self.children:
            self.leaves = 1
        self.saved += (self.n - 1) * self.words
        up = self.parent
        up.join(self.conv, self.n)
        up.children += 1
        up.leaves += self.leaves
        up.saved += self.saved

    def row(self, kind: str, head: bytes | None, words: list[int] | None) -> tuple:
        return (kind, head, self.conv, self.depth, self.parent.conv if kind == "node" else None, self.n, self.children,
                self.leaves, self.saved, self.ends and self.ends.hexdigest(), words)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each container, from its sorted suffixes. The kind tells a container's topmost
    node (root) and what its head gets from it (head) from all others (node)."""
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), _SWEPT)], schema=_SWEPT)

    def finish() -> Iterator[pa.RecordBatch]:
        while len(path) > 1:
            path.pop().close()
        bottom, head = path[0], before[:path[0].depth * ID]
        out = [x.row("root", head, None) if x.parent is bottom else x.row("node", None, None) for x in nodes]
        out.append(bottom.row("head", head, counts[:bottom.depth]))
        for at in range(0, len(out), 10_000):
            yield batch(out[at:at + 10_000])

    group, path, nodes, before, counts = None, [], [], b"", []
    for new in (r for b in batches for r in rows(b)):
        container, depth, suffix, sizes, conv = new
        if container != group:
            if group is not None:
                yield from finish()
            group, path, nodes, before = container, [_Node(depth, 0, None)], [], suffix[:depth * ID]
        shared = depth
        if suffix == before:
            shared = len(suffix) // ID
        else:
            while suffix[shared * ID:(shared + 1) * ID] == before[shared * ID:(shared + 1) * ID] != b"":
                shared += 1
        while path[-1].depth > shared:
            path.pop().close()
        for at in range(shared, len(suffix) // ID):
            path.append(_Node(at + 1, sizes[at], path[-1]))
            nodes.append(path[-1])
        path[-1].end(conv)
        before, counts = suffix, sizes
    if group is not None:
        yield from finish()


def _upward(heads: DataFrame, *sums: Column) -> DataFrame:
    """Sums over each head and all heads below it."""
    return heads.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth"))).alias("up")).groupBy(
        _prefix("head", F.col("up").cast("int")).alias("head"), F.col("up").alias("depth")).agg(*sums)


def trie_nodes(turns: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie of conversations, given as ``conv, place, id, words`` (see
    :func:`numbered_turns`; a row with a null id stands for a conversation without turns).

    ``conv_id`` is the smallest conversation that begins with the node's ``depth`` turns,
    ``parent_conv_id`` its parent's (null at the root, which has no turn), ``n_convs`` their
    number, ``n_children`` and ``n_leaves`` the nodes right below and the childless ones in the
    subtree. ``saved_tokens`` are the words that needn't be processed again there, and
    ``ends_sha256`` hashes the sorted, comma-joined ids of conversations that end at the node.

    Equal conversations are all counted. Without any conversation there is no node. A container
    is held by one task, and so are the turn ids of one conversation (16 bytes each). Ids of
    equal conversations stream through one task, as their hash needs them in order.
    """
    turn = F.when(F.col("id").isNotNull(), F.struct("place", "id", "words"))
    listed = turns.groupBy("conv").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    paths = written(listed.select("conv", F.unhex(F.array_join(F.col("turns.id"), "")).alias("path"),
                                  F.col("turns.words").alias("words")), "conversation-paths")
    placed = _with_heads(paths, container).select(
        _prefix("path", F.col("depth") + 1).alias("container"), "depth", "path", "words", "conv")
    swept = written(map_batches(placed.repartition("container").sortWithinPartitions("container", "path", "conv"),
                                _sweep, _SWEPT_SQL), "trie-nodes")

    own = F.col("up") == F.col("depth")
    top = written(_upward(
        swept.where("kind = 'head'"), F.sum("n").alias("n"), F.min("conv").alias("conv"),
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
        F.sum(F.when(own, F.col("children")).otherwise(0)).alias("children"), F.max(F.when(own, F.col("ends"))).alias("ends"),
        F.max(F.coalesce(F.get("words", F.col("up").cast("int") - 1), F.lit(0))).alias("words")), "trie-top")
    parent = F.when(F.col("depth") > 0, _prefix("head", F.col("depth").cast("int") - 1))
    below = top.groupBy(parent.alias("head")).agg(F.count("*").alias("heads"))
    top = top.withColumn("parent_head", parent).join(below, "head", "left").withColumn(
        "children", F.col("children") + F.coalesce("heads", F.lit(0)))
    gained = _upward(top, F.sum((F.col("n") - 1) * F.col("words")).alias("own_saved"),
                     F.sum((F.col("children") == 0).cast("long")).alias("own_leaves")).drop("depth")
    parents = top.select(F.col("head").alias("parent_head"), F.col("conv").alias("parent"))
    heads = top.join(gained, "head").join(parents, "parent_head", "left").withColumn(
        "saved", F.col("saved") + F.col("own_saved")).withColumn("leaves", F.col("leaves") + F.col("own_leaves"))
    roots = swept.where("kind = 'root'").drop("parent").withColumnRenamed("head", "parent_head").join(
        parents, "parent_head")
    columns = ["conv", "depth", "parent", "n", "children", "leaves", "saved", "ends"]
    nodes = swept.where("kind = 'node'").select(columns).union(roots.select(columns)).union(heads.select(columns))
    return nodes.select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.lit(_EMPTY)).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                      text: str = "text", container: int = CONTAINER) -> DataFrame:
    """The trie of the conversations in ``turns``: see :func:`trie_nodes`. Null roles and texts are
    empty; turns without a conversation's key are left out."""
    return trie_nodes(numbered_turns(turns, key, order, role, text), container)


def with_shared_beginnings(turns: DataFrame, every: int = 20, most: int = 3) -> DataFrame:
    """Numbered turns in which conversations begin like the first of their block of ``every`` ids,
    for a number of turns from 0 to ``most`` that depends on the id. They replace as many turns
    of their own."""
    head = F.crc32(F.col("conv").cast("string").cast("binary")) % (most + 1)
    turns = turns.withColumn("head", head)
    own = turns.where(F.col("place") > F.col("head")).select(
        "conv", (F.col("place") + most).alias("place"), "id", "words")
    first = turns.where((F.col("place") <= most) & (F.pmod("conv", F.lit(every)) == 0)).select(
        F.col("conv").alias("block"), "place", "id", "words")
    convs = turns.where("place = 1").select("conv", "head", (F.col("conv") - F.pmod("conv", F.lit(every))).alias("block"))
    begun = convs.join(first, "block").where(F.col("place") <= F.col("head")).select("conv", "place", "id", "words")
    none = convs.select("conv", F.lit(0).alias("place"), F.lit(None).cast("string").alias("id"), F.lit(0).alias("words"))
    return own.union(begun).union(none)


def shared_conversation_beginnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each begun like the first of its block of twenty."""
    turns = numbered_turns(read_table(spark, tables_dir, "conversations"))
    return trie_nodes(with_shared_beginnings(turns))
