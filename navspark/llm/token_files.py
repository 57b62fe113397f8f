"""Token-id files that are read one document at a time.

A token file holds one zstandard frame per document and ends with two
skippable frames, which any zstandard reader passes over:

* the document table: magic 0x184D2A50, byte length, then per document its
  doc_id (int64) and one byte that is 0 where the doc_id is NULL;
* the seek table of the public seekable format: magic 0x184D2A5E, byte length,
  then per frame its compressed size, raw size and the low 32 bits of the XXH64
  of its raw bytes, then the number of frames, a descriptor byte (128: with
  checksums) and the magic number 0x8F92EAB1.

All numbers are little-endian; token ids are unsigned 32-bit.  A reader takes the
last bytes of a file, then only the frames of the documents it wants.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.llm.scratch import Scratch

DOCUMENTS_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 128
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("check", "<u4")])
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("present", "u1")])
CACHED_WORDS = 800_000
GROUPED_TEXTS = 200

_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
_PIECE = re.compile(rf"[ \t-\r]*[{_LETTERS}]+(?=[ \t-\r,.]|\Z)|[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_WORD = re.compile(f" ?[{_LETTERS}]+")
_WIDE_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


class TokenFileWriter:
    """Writes documents to an open binary file, one frame each."""

    def __init__(self, out, level: int = 3) -> None:
        self._out = out
        self._packer = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document's ids, given as little-endian unsigned 32-bit values."""
        packed = self._packer.compress(ids)
        self._out.write(packed)
        self._frames.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self._documents.append((doc_id or 0, doc_id is not None))

    def close(self) -> None:
        """Write the two tables; the file itself stays open."""
        documents = np.array(self._documents, DOCUMENT_ENTRY).tobytes()
        seek = np.array(self._frames, SEEK_ENTRY).tobytes()
        footer = len(self._frames).to_bytes(4, "little") + bytes([WITH_CHECKSUMS]) + FOOTER_MAGIC.to_bytes(4, "little")
        for magic, body in ((DOCUMENTS_MAGIC, documents), (SEEK_MAGIC, seek + footer)):
            self._out.write(magic.to_bytes(4, "little") + len(body).to_bytes(4, "little") + body)


class TokenFileReader:
    """Reads single documents of a token file that supports seeking."""

    def __init__(self, source) -> None:
        self._source = source
        self._unpacker = zstandard.ZstdDecompressor()
        end = source.seek(0, 2)
        footer = self._at(end - 9, 9)
        if int.from_bytes(footer[5:], "little") != FOOTER_MAGIC:
            raise ValueError("not a token file: no seek table at its end")
        count = int.from_bytes(footer[:4], "little")
        seek_start = end - 9 - count * SEEK_ENTRY.itemsize
        self.frames = np.frombuffer(self._at(seek_start, count * SEEK_ENTRY.itemsize), SEEK_ENTRY)
        table = self._at(seek_start - 8 - count * DOCUMENT_ENTRY.itemsize, count * DOCUMENT_ENTRY.itemsize)
        documents = np.frombuffer(table, DOCUMENT_ENTRY)
        self.doc_ids = [int(i) if present else None for i, present in documents]
        self._starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])

    def __len__(self) -> int:
        return len(self.frames)

    def _at(self, start: int, size: int) -> bytes:
        self._source.seek(int(start))
        return self._source.read(int(size))

    def read(self, index: int) -> bytes:
        """The ids of the document at ``index``, checked against its checksum."""
        _, size, check = (int(x) for x in self.frames[index])
        packed = self._at(self._starts[index], self.frames["packed"][index])
        ids = self._unpacker.decompress(packed, max_output_size=size) if size else b""
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {index} is damaged")
        return ids


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once.

    Such a tokenizer never joins a character to white space that follows it, nor
    a letter to a comma or full stop, so a text falls into pieces that are
    encoded alike wherever they stand.  The
    exceptions are runs that mix ASCII with other white space; texts with those
    are encoded whole.  The cache is emptied when it is full.
    """

    def __init__(self, encode: Callable[[Sequence[str]], list[Sequence[int]]], limit: int = CACHED_WORDS) -> None:
        self._encode = encode
        self._limit = limit
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit values."""
        texts = iter(texts)
        while group := list(islice(texts, GROUPED_TEXTS)):
            pieces = [[text] if _WIDE_SPACE.search(text) else _PIECE.findall(text) for text in group]
            new = set().union(*pieces).difference(self._known)
            if len(self._known) + len(new) > self._limit:
                self._known.clear()
                new = set().union(*pieces)
            ordered = list(new)
            self._known.update(zip(ordered, (array("I", ids).tobytes() for ids in self._encode(ordered)), strict=True))
            for own in pieces:
                yield b"".join(map(self._known.__getitem__, own))


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell a space and the letters of ``_WORD``:
    printable Latin-1 bytes as themselves, the others as U+0100 onwards."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    spelled = [chr(b if b in printable else next(others)) for b in range(256)]
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(32, 256)}


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition; tasks share its cache."""
    if tokenizer_json not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True

        model, letters = tokenizer.model, _byte_letters()

        def encode(pieces: Sequence[str]) -> list[Sequence[int]]:
            """Single words go straight to the merge model, which is what the
            full tokenizer would do with them; the rest takes the full way."""
            rest = [piece for piece in pieces if not _WORD.fullmatch(piece)]
            known = dict(zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True))
            return [
                known[piece].ids if piece in known else [t.id for t in model.tokenize(piece.translate(letters))]
                for piece in pieces
            ]

        _ENCODERS[tokenizer_json] = WordEncoder(encode)
    return _ENCODERS[tokenizer_json]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write token files in doc_id order.

    Returns what was written, lazily: one row per file with its ``part`` (files
    are in ascending doc_id order), ``path``, ``n_documents`` and ``n_tokens``.
    Store those rows: a repeated task writes a file of another name, and only the
    files that they name count.  ``folder`` may be any location that pyarrow's
    file systems reach and all executors share.

    Each document ends with ``end_id``.  NULL and empty texts have that id
    alone.  Rows with a NULL doc_id come first; rows that repeat a doc_id are
    documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        encoder = word_encoder(definition.value)
        name = f"{base}/{uuid.uuid4().hex}.tokens"
        part, documents, tokens, out, writer = 0, 0, 0, None, None
        for batch in batches:
            if out is None and batch.num_rows:
                part = batch.column("part")[0].as_py()
                out = system.open_output_stream(name)
                writer = TokenFileWriter(out)
            texts = (text.as_py() or "" for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id"), encoder(texts), strict=True):
                writer.add(doc_id.as_py(), ids + end)
                documents += 1
                tokens += len(ids) // 4 + 1
        if out is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [name], "n_documents": [documents], "n_tokens": [tokens]}
            )

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id().cast("bigint"))
    )
    return ordered.mapInArrow(run, "part bigint, path string, n_documents bigint, n_tokens bigint")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read back the files listed by ``write_token_files``, one task each.

    Per document: doc_id, ``start`` (number of ids of all documents before it),
    and ``ids`` (binary, little-endian unsigned 32-bit).
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(row["path"]) as source:
                    yield from _documents(TokenFileReader(source), row["start"])

    return placed.repartition(F.col("part")).mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def _documents(reader: TokenFileReader, start: int, step: int = 1000) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(reader), step):
        chosen = range(first, min(first + step, len(reader)))
        ids = [reader.read(i) for i in chosen]
        starts = start + np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)])
        start = int(starts[-1])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(reader.doc_ids[first : chosen.stop], pa.int64()),
                pa.array(starts[:-1], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            ["doc_id", "start", "ids"],
        )


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as token files, read them back and describe each document:
    doc_id, start, n_tokens (with the end id) and ids_crc32."""
    with Scratch(docs.sparkSession, "token-files") as scratch:
        folder = scratch.path("files")
        files = scratch.store(write_token_files(docs, folder, tokenizer_file, end_id), "index")
        described = read_token_files(files, folder).select(
            "doc_id",
            "start",
            F.expr("length(ids) div 4").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        )
        return scratch.keep(described)
