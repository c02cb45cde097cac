"""SentencePiece encoding and decoding of whole texts with bounded memory.

For the byte-pair models of SentencePiece, the encoding of every prefix of a text
ends in exactly one piece: the one that stays apart when its characters are merged
together with those of the piece before. So a Viterbi pass needs one backpointer per
position, and only those within the longest piece of the current position can still be
extended. Whenever all of them lead back to one boundary, the ids before it are final:
they are committed and forgotten. Text without end can stream through.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from scorewatch.llm.common import map_batches, read_table

SPACE = "▁"
_STRETCH = re.compile(" +[^ ]*")
#: Words after which a worker begins to forget those that don't come again.
KNOWN_WORDS = 400_000


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, read from its file's content."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(sp.vocab_size())
        self.unknown = sp.unk_id()
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in size if sp.is_byte(i)}
        self.ids = {sp.id_to_piece(i): i for i in size
                    if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.text = [b"" if sp.is_control(i) or sp.is_unknown(i) else
                     bytes([int(sp.id_to_piece(i)[1:-1], 16)]) if sp.is_byte(i) else
                     sp.id_to_piece(i).replace(SPACE, " ").encode() for i in size]
        self._apart: dict[tuple[str, str], bool] = {}
        # Pieces that merging can't make never occur in an encoding.
        self.made = {p for p in self.ids if len(p) == 1 or self._merge(p) == [p]}
        # The sizes, longest first, of the pieces that may end a text, by its last three
        # characters (or two, where only a pair may).
        ends: dict[str, set[int]] = {p: {2} for p in self.made if len(p) == 2}
        for p in self.made:
            if len(p) > 2:
                ends.setdefault(p[-3:], {2} if p[-2:] in ends else set()).add(len(p))
        self.sizes = {k: sorted(v, reverse=True) for k, v in ends.items()}
        # The ids of recent words, and of those before them.
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """The pieces of a short string, by merging the best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their characters are merged."""
        pair = left, right
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) > KNOWN_WORDS:
                self._apart.clear()
            known = self._apart[pair] = (left + right not in self.made
                                         and self._merge(left + right) == [left, right])
        return known

    def _extend(self, window: str, last: list[str | None]) -> None:
        """Give every prefix of ``window`` its last piece, from those that have one on. That of
        the empty prefix is the piece before the window, or None."""
        made, sizes, known = self.made, self.sizes, self._apart
        for end in range(len(last), len(window) + 1):
            found = window[end - 1]
            ending = window[end - 3 if end > 3 else 0:end]
            for size in sizes.get(ending) or sizes.get(ending[-2:], ()):
                piece = window[end - size:end]
                if piece in made and size <= end:
                    left = last[end - size]
                    apart = left is None or known.get((left, piece))
                    if apart or apart is None and self.apart(left, piece):
                        found = piece
                        break
            last.append(found)

    def stream(self, parts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of a text without end that comes in parts (spaces as SPACE), in final stretches."""
        window, last = "", [None]
        for part in parts:
            window += part
            self._extend(window, last)
            root = self._common(last) if len(window) > 2 * self.longest else 0
            if root:
                yield self._ids(last, root)
                window, last = window[root:], last[root:]
        if window:
            yield self._ids(last, len(window))

    def _common(self, last: list[str | None]) -> int:
        """The latest boundary on all backpointer paths that can still be extended: those that
        end within the longest piece from here."""
        ends = set(range(max(0, len(last) - self.longest), len(last)))
        while len(ends) > 1:
            latest = max(ends)
            ends.remove(latest)
            ends.add(latest - len(last[latest]))
        return ends.pop()

    def _ids(self, last: list[str | None], end: int) -> list[int]:
        out: list[int] = []
        while end:
            piece = last[end]
            known = self.ids.get(piece)
            if known is None:
                out += [self.bytes.get(b, self.unknown) for b in reversed(piece.encode())]
            else:
                out.append(known)
            end -= len(piece)
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text.

        No piece has a space after another character, so all paths meet before each space
        that follows a word: each stretch of spaces and a word is one stream. Its ids are
        remembered, as most words come again. Long stretches are fed in slices, so that the
        window stays short.
        """
        if not text:
            return np.zeros(0, np.int32)
        text, known = text.replace(SPACE, " "), self._words
        plain = "  " not in text and text[0] != " " != text[-1]
        stretches = text.split(" ") if plain else [x[1:] for x in _STRETCH.findall(" " + text)]
        if len(known) > KNOWN_WORDS:
            self._older, self._words = known, {}
            known = self._words
        step = 4 * self.longest
        for word in set(stretches).difference(known):
            ids = self._older.get(word)
            if ids is not None:
                known[word] = ids
                continue
            characters = (SPACE + word).replace(" ", SPACE)
            slices = (characters[i:i + step] for i in range(0, len(characters), step))
            known[word] = np.array([i for part in self.stream(slices) for i in part], np.int32).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, stretches)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces side by side, without the space put before the first."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    return PieceModel(content)


_TYPES = pa.schema([("ids", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("exact", pa.bool_())])


def _encoder(content: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # long texts make long lists
                part = batch.slice(at, 256)
                texts = part.column("_text").to_pylist()
                ids = [None if t is None else model.encode(t) for t in texts]
                exact = [None if t is None else model.decode(i) == t.replace(SPACE, " ")
                         for t, i in zip(texts, ids)]
                sizes = [0 if i is None else len(i) for i in ids]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                    pa.array(np.concatenate([np.zeros(0, np.int32), *(i for i in ids if i is not None)])),
                    mask=pa.array([i is None for i in ids]))
                kept = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, lists, pa.array(sizes, pa.int64()), pa.array(exact, pa.bool_())],
                    names=[*part.schema.names[:-1], *_TYPES.names])
    return encode


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all but the text, unless given) and ``ids, n_ids, exact``.

    ``model`` is the content of a SentencePiece byte-pair model file. ``exact`` tells that
    the ids, decoded, give the text back (its ``▁`` read as spaces, which pieces can't tell
    apart). A null text has null ids, an empty one none. Kept columns that are called like
    a new one are left out.
    """
    new = {"_text", *_TYPES.names}
    kept = [c for c in (keep if keep is not None else docs.columns) if c != text and c not in new]
    rows = docs.select(*kept, F.col(text).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("ids", ArrayType(IntegerType())),
                         StructField("n_ids", LongType()), StructField("exact", BooleanType())])
    return map_batches(rows, _encoder(model), schema)


def _decoder(content: bytes):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [None if not i.is_valid else model.decode(i.values.drop_null().to_numpy(zero_copy_only=False))
                         for i in part.column("_ids")]
                kept = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names[:-1], "text"])
    return decode


def decode_texts(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """The columns of ``encoded`` but ``ids``, and the ``text`` that the ids stand for.

    Null ids give a null text, no ids an empty one. Ids of control pieces and null elements give
    nothing; bytes that are no UTF-8 give replacement characters. An id that the model doesn't
    have is an error. An old column called ``text`` is left out.
    """
    rows = encoded.select(*[c for c in encoded.columns if c not in (ids, "_ids", "text")],
                          F.col(ids).cast("array<int>").alias("_ids"))
    schema = StructType([*rows.schema.fields[:-1], StructField("text", StringType())])
    return map_batches(rows, _decoder(model), schema)


def read_model(path: str | None = None) -> bytes:
    """A model file's content: ``path``, or the 32,000 pieces in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_model(), keep=["doc_id"])
