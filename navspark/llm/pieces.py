"""SentencePiece encoding and decoding through a weighted transducer.

A sentencepiece model is compiled into a transducer from characters to piece
ids: its normaliser marks spaces, every piece is an arc, and a character without
a piece is an arc to its UTF-8 byte pieces.  Composing it with an input gives a
lattice over the input's positions, whose cheapest path in the tropical semiring
(weights add along a path, the least path wins) is the encoding.

Unigram models weigh an arc by the negative score of its piece.  Merge (BPE)
models have no such weights: two pieces may follow each other only if merging
their joined characters gives just these two back.  That rule makes the weight
of an arc 0 or infinite, depending on the piece before it, and leaves one path
per input, the same that merging step by step gives.

No piece contains a space after another character, so inputs are composed word
by word, and each worker keeps the paths of words that it has seen.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
BATCH_TEXTS = 500
UNKNOWN_PENALTY = 10.0

_WORDS = re.compile(r" *[^ \n]+| +|\n+")
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_NO_ARC = -2


class PieceTransducer:
    """Encodes and decodes texts with one sentencepiece model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models whose normaliser keeps every character are supported")
        if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        self._merges = proto.trainer_spec.model_type == _BPE
        self._prefix = " " if rules.add_dummy_prefix else ""
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._bytes: dict[int, int] = {}
        self._texts = [b""] * len(proto.pieces)
        for i, piece in enumerate(proto.pieces):
            if piece.type in (_NORMAL, _USER_DEFINED):
                text = piece.piece.replace(SPACE, " ")
                self._ids[text] = i
                self._scores[text] = piece.score
                self._texts[i] = text.encode()
            elif piece.type == _BYTE:
                value = int(piece.piece[3:5], 16)
                self._bytes[value] = i
                self._texts[i] = bytes([value])
        if any("\n" in text or " " in text.lstrip(" ") for text in self._ids):
            raise ValueError("a piece of this model runs over the end of a word")
        if len(self._bytes) != 256:
            raise ValueError("only models with byte fallback are supported")
        self._arcs = {text[:end]: -1 for text in self._ids for end in range(1, len(text))} | self._ids
        # For each piece, its length and the next shorter piece that it begins with; the last
        # entry, -1, is the arc of a character without a piece.
        self._lengths, self._shorter = [1] * (len(proto.pieces) + 1), [_NO_ARC] * (len(proto.pieces) + 1)
        for text, i in self._ids.items():
            self._lengths[i] = len(text)
            if len(text) > 1:
                self._shorter[i] = next((self._ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._ids), -1)
        self._floor = min(self._scores.values()) - UNKNOWN_PENALTY
        self._follows: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Merge characters step by step: the best-scored pair first, then the leftmost."""
        parts = list(text)
        while True:
            pairs = [
                (-self._scores[joined], i)
                for i in range(len(parts) - 1)
                if (joined := parts[i] + parts[i + 1]) in self._scores
            ]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, before: str, piece: str) -> bool:
        return self._merged(before + piece) == [before, piece]

    def _merge_path(self, word: str) -> list[int]:
        """The one path of finite weight through the lattice of a BPE model.

        Longer arcs are tried first.  A position has one path from the start only, so one
        from which the end can't be reached is never tried again.
        """
        arcs, follows, lengths, size = self._arcs, self._follows, self._lengths, len(word)
        path: list[tuple[int, int]] = []
        closed: set[int] = set()
        start, before, piece = 0, -1, None
        while start < size:
            if piece is None:
                piece, end = -1, start + 1
                while end <= size and (found := arcs.get(word[start:end])) is not None:
                    if found >= 0:
                        piece = found
                    end += 1
            while piece != _NO_ARC:
                end = start + lengths[piece]
                if end not in closed:
                    if before < 0 or piece < 0:
                        break
                    key = before << 24 | piece
                    allowed = follows.get(key)
                    if allowed is None:
                        allowed = follows[key] = self._may_follow(word[path[-1][0] : start], word[start:end])
                    if allowed:
                        break
                piece = self._shorter[piece]
            if piece == _NO_ARC:
                closed.add(start)
                start, piece = path.pop()
                piece, before = self._shorter[piece], path[-1][1] if path else -1
            else:
                path.append((start, piece))
                start, before, piece = end, piece, None
        return self._pieces(word, path)

    def _cheapest_path(self, word: str) -> list[int]:
        """The path of least summed weight through the lattice of a unigram model."""
        size = len(word)
        cost = [0.0] + [float("inf")] * size
        last, came = [None] * (size + 1), [0] * (size + 1)
        for start in range(size):
            for end in range(start + 1, size + 1):
                text = word[start:end]
                piece = self._arcs.get(text)
                if piece is None and end > start + 1:
                    break
                known = piece is not None and piece >= 0
                if known or end == start + 1:
                    through = cost[start] - (self._scores[text] if known else self._floor)
                    if through < cost[end]:
                        cost[end], last[end], came[end] = through, piece if known else -1, start
                if piece is None:
                    break
        path, end = [], size
        while end:
            path.append((came[end], last[end]))
            end = came[end]
        return self._pieces(word, path[::-1])

    def _pieces(self, word: str, path: list[tuple[int, int]]) -> list[int]:
        """The piece ids of a path; characters without a piece give those of their bytes."""
        ids = []
        for start, piece in path:
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend(self._bytes[b] for b in word[start].encode("utf-8", "replace"))
        return ids

    def _word(self, word: str) -> bytes:
        path = self._merge_path(word) if self._merges else self._cheapest_path(word)
        return array("i", path).tobytes()

    def encode(self, text: str) -> bytes:
        """The piece ids of a text, as 32-bit integers."""
        if not text:
            return b""
        words = _WORDS.findall(self._prefix + text.replace(SPACE, " "))
        known = self._known
        new = set(words).difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = set(words)
        paths = {word: self._word(word) for word in new}
        known.update((word, path) for word, path in paths.items() if len(word) <= CACHED_LENGTH)
        return b"".join([known[word] if word in known else paths[word] for word in words])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; marked spaces come back as spaces."""
        text = b"".join(map(self._texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[len(self._prefix) :] if text.startswith(self._prefix) else text


_TRANSDUCERS: dict[bytes, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """This worker's transducer for a model; tasks share the words it has seen."""
    if model not in _TRANSDUCERS:
        _TRANSDUCERS[model] = PieceTransducer(model)
    return _TRANSDUCERS[model]


def _model_bytes(context: SparkContext, model_file: str):
    with open(model_file, "rb") as source:
        return context.broadcast(source.read())


def _id_lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """All columns of ``docs`` and ``piece_ids``, the piece ids of its ``text``.

    ``model_file`` is a sentencepiece model with byte fallback and a normaliser
    that keeps every character; its ids equal those of the sentencepiece library.
    With ``decode``, a column ``decoded`` holds what the ids decode to: the text
    itself, except that a literal ``▁`` (U+2581), which stands for a space in such
    models, becomes one.

    There is one result per row, also for repeated rows.  NULL and empty texts have
    no pieces and decode to an empty text.  Columns of ``docs`` that have the names of
    new ones are replaced.
    """
    model = _model_bytes(docs.sparkSession.sparkContext, model_file)
    new = ["piece_ids", "decoded"] if decode else ["piece_ids"]
    docs = docs.drop(*new)
    schema = docs.withColumn("piece_ids", F.lit(None).cast("array<int>"))
    schema = schema.withColumn("decoded", F.lit(None).cast("string")).schema if decode else schema.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                ids = [transducer.encode(text.as_py() or "") for text in part.column("text")]
                columns = [*part.columns, _id_lists(ids)]
                if decode:
                    texts = [transducer.decode(np.frombuffer(x, np.int32)) for x in ids]
                    columns.append(pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *new])

    return docs.mapInArrow(run, schema)
