"""Exact removal of long byte strings that occur more than once in a corpus.

A byte goes when some 400-byte string over it also starts anywhere else.  Sorting
every suffix of a corpus to find those strings moves many times its size, so the
order is induced from few sampled places instead:

1. Every string has an anchor, its 32-byte piece with the least hash.  Strings with
   the same anchor start at consecutive bytes and form a run; equal strings have
   equal anchors.  One row per run stands for some 130 suffixes.
2. Runs whose anchor occurs once hold no repeat.  Runs of the same content are
   repeats throughout.
3. What is left are runs that agree around the anchor but differ further out.  One
   of each content is cut into blocks of 16 starts.  The bytes that all strings of a
   block share must occur twice for any to repeat, and blocks of the same content
   repeat throughout.
4. Only blocks in which a repeated passage begins or ends are compared string by
   string.

Each step groups by content hashes, so a passage that very many documents share is
one row for each task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.narrow import possible_matches, split_matches
from navspark.llm.scratch import SMALL_BATCH, Scratch
from navspark.llm.words import blocks, mix, prefix_hash, sliding_minimum, span_hash

LENGTH = 400
GRAM = 32
BLOCK = 16
_PLACE_BITS = 24


def anchored_runs(sums: np.ndarray, start: int, end: int, length: int) -> tuple[np.ndarray, ...]:
    """Split the ``length``-byte strings of a text by the anchor that each contains.

    The anchor is the ``GRAM``-byte piece with the least hash, the leftmost of
    equals, so equal strings have equal anchors at the same place.  Strings with
    one anchor start at consecutive bytes.  Returns, per such run, the anchor's
    hash, the first start, the anchor's distance from it and the number of starts.
    """
    size = end - start
    if size < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    at = np.arange(start, end - GRAM + 1)
    grams = span_hash(sums, at, at + GRAM)
    segment = (1 << _PLACE_BITS) - length
    firsts, anchors = [], []
    for low in range(0, size - length + 1, segment):
        part = grams[low : low + segment + length - GRAM]
        places = np.arange(len(part), dtype=np.uint64)
        mask = np.uint64((1 << _PLACE_BITS) - 1)
        least = sliding_minimum((part & ~mask) | places, length - GRAM + 1)
        place = (least & mask).astype(np.int64) + low
        change = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        firsts.append(change + low)
        anchors.append(place[change])
    first, anchor = np.concatenate(firsts), np.concatenate(anchors)
    count = np.diff(np.append(first, size - length + 1))
    return grams[anchor], first, anchor - first, count


def _find_runs(length: int):
    """Arrow function: texts to their runs of anchored strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "row_key")]
            for block in blocks(batch.column("text")):
                sums = prefix_hash(block.data)
                found = []
                for i in range(block.size):
                    start, end = block.offsets[i], block.offsets[i + 1]
                    anchor, first, lead, count = anchored_runs(sums, start, end, length)
                    at = start + first
                    content = span_hash(sums, at, at + count + length - 1)
                    found.append((np.full(len(first), block.first + i), anchor, content, first, lead, count))
                row, anchor, content, first, lead, count = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        pa.array(keys[1][row]),
                        pa.array(anchor.view(np.int64)),
                        pa.array(content.view(np.int64)),
                        *(pa.array(x.astype(np.int32)) for x in (first, lead, count)),
                    ],
                    ["doc_id", "row_key", "anchor", "content", "first", "lead", "n"],
                )

    return run


RUN_SCHEMA = "doc_id bigint, row_key bigint, anchor bigint, content bigint, first int, lead int, n int"


def _cut_slices(length: int):
    """Arrow function: texts with some of their runs to the bytes of those runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, row_key, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                for r in runs:
                    piece = data[r["first"] : r["first"] + r["n"] + length - 1]
                    rows.append({"doc_id": doc_id, "row_key": row_key, **r, "bytes": piece})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(SLICE_FIELDS))

    return run


SLICE_FIELDS = [
    ("doc_id", pa.int64()),
    ("row_key", pa.int64()),
    ("anchor", pa.int64()),
    ("copies", pa.int64()),
    ("first", pa.int32()),
    ("lead", pa.int32()),
    ("n", pa.int32()),
    ("bytes", pa.binary()),
]
SLICE_SCHEMA = (
    "doc_id bigint, row_key bigint, anchor bigint, copies bigint, first int, lead int, n int, bytes binary"
)


def _cut_blocks(length: int):
    """Arrow function: slices to their blocks of ``BLOCK`` starts, aligned to the anchor.

    ``core`` hashes the bytes that all strings of a full block share, ``whole``
    those of the strings that the slice has of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _joined(batch.column("bytes"))
            sums = prefix_hash(data)
            lead, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("lead", "n"))
            low, high = (lead - n + 1) // BLOCK, lead // BLOCK
            row = np.repeat(np.arange(batch.num_rows), high - low + 1)
            block = np.arange(len(row)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
            block += low[row]
            nearest, farthest = lead[row] - block * BLOCK, lead[row] - block * BLOCK - BLOCK + 1
            begin, end = np.maximum(farthest, 0), np.minimum(nearest, n[row] - 1)
            base = offsets[row]
            core = span_hash(sums, base + nearest, base + farthest + length)
            whole = span_hash(sums, base + begin, base + end + length)
            anchor = batch.column("anchor").to_numpy().view(np.uint64)[row]
            key = mix(anchor ^ mix(core + block.astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row)) for c in ("doc_id", "row_key", "first", "copies")),
                    pa.array(key.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                    pa.array(begin.astype(np.int32)),
                    pa.array((end - begin + 1).astype(np.int32)),
                ],
                ["doc_id", "row_key", "first", "copies", "core", "whole", "begin", "n"],
            )

    return run


BLOCK_SCHEMA = (
    "doc_id bigint, row_key bigint, first int, copies bigint, core bigint, whole bigint, begin int, n int"
)


def _joined(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column in one array, and where each begins."""
    sizes = [len(v.as_buffer()) for v in values]
    data = np.frombuffer(b"".join(v.as_py() for v in values), np.uint8)
    return data, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _single_strings(length: int):
    """Arrow function: slices with some of their blocks to the strings of those blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _joined(batch.column("bytes"))
            sums = prefix_hash(data)
            begin, n = (batch.column(c).to_numpy().astype(np.int64) for c in ("begin", "block_n"))
            row = np.repeat(np.arange(batch.num_rows), n)
            start = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            at = offsets[row] + start
            strings = span_hash(sums, at, at + length) ^ batch.column("core").to_numpy().view(np.uint64)[row]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(row)) for c in ("doc_id", "row_key", "copies")),
                    pa.array(mix(strings).view(np.int64)),
                    pa.array((batch.column("first").to_numpy()[row] + start).astype(np.int32)),
                ],
                ["doc_id", "row_key", "copies", "string", "first"],
            )

    return run


def _merge_spans(length: int):
    """Arrow function: texts with their repeated starts to what is left of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, row_key, text, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data, spans = text.encode(), []
                for first, end in sorted((s["first"], s["first"] + s["n"] + length - 1) for s in starts):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([first, end])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                left = kept.decode("utf-8", "replace")
                rows.append({"doc_id": doc_id, "row_key": row_key, "spans": spans, "kept": kept, "left": left})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(KEPT_FIELDS))

    return run


KEPT_FIELDS = [
    ("doc_id", pa.int64()),
    ("row_key", pa.int64()),
    ("spans", pa.list_(pa.list_(pa.int64()))),
    ("kept", pa.binary()),
    ("left", pa.string()),
]
KEPT_SCHEMA = "doc_id bigint, row_key bigint, spans array<array<bigint>>, kept binary, left string"


def repeated_starts(texts: DataFrame, scratch: Scratch, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere.

    ``texts`` has doc_id, row_key and text.  Returns (doc_id, row_key, first, n):
    the strings at bytes ``first`` to ``first + n - 1`` of that text are repeated.
    """
    runs = scratch.store(texts.mapInArrow(_find_runs(length), RUN_SCHEMA), "runs")
    anchors = scratch.store(
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
        .where("n > 1")
        .select("anchor", "mixed"),
        "anchors",
    )
    shared = scratch.store(possible_matches(runs, anchors, "anchor").join(anchors, "anchor"), "shared-runs")
    contents = scratch.store(
        shared.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"),
            F.first("mixed").alias("mixed"),
            F.min(F.struct("doc_id", "row_key", "first", "lead", "n")).alias("one"),
        ),
        "contents",
    )
    several = contents.where("copies > 1").select("anchor", "content")
    whole_runs = shared.join(several, ["anchor", "content"]).select("doc_id", "row_key", "first", "n")

    borders = (
        contents.where("mixed")
        .select("anchor", "copies", "one.*")
        .groupBy("doc_id", "row_key")
        .agg(F.collect_list(F.struct("anchor", "copies", "first", "lead", "n")).alias("runs"))
    )
    slices = scratch.store(
        _with_text(texts, borders).select("doc_id", "row_key", "text", "runs").mapInArrow(
            _cut_slices(length), SLICE_SCHEMA
        ),
        "slices",
    )
    cut = scratch.store(slices.mapInArrow(_cut_blocks(length), BLOCK_SCHEMA), "blocks")
    kinds = scratch.store(
        cut.groupBy("core", "whole").agg(
            F.count("*").alias("runs"), F.min(F.struct("doc_id", "row_key", "first", "begin", "copies", "n")).alias("one")
        ),
        "block-contents",
    )
    repeated_kinds = kinds.where("runs > 1").select("core", "whole")
    whole_blocks = (
        cut.where("copies = 1")
        .join(repeated_kinds, ["core", "whole"])
        .select("doc_id", "row_key", (F.col("first") + F.col("begin")).alias("first"), "n")
    )

    open_cores = kinds.groupBy("core").count().where("count > 1").select(F.expr("core + 0").alias("core"))
    ends = (
        kinds.join(open_cores, "core")
        .select("core", "runs", "one.*")
        .withColumnRenamed("n", "block_n")
        .withColumn("copies", F.greatest("copies", "runs"))
    )
    strings = scratch.store(
        slices.drop("copies", "n", "lead", "anchor")
        .join(ends.withColumnRenamed("doc_id", "_doc"), ["row_key", "first"])
        .where("doc_id <=> _doc")
        .select("doc_id", "row_key", "first", "copies", "core", "begin", "block_n", "bytes")
        .mapInArrow(
            _single_strings(length), "doc_id bigint, row_key bigint, copies bigint, string bigint, first int"
        ),
        "strings",
    )
    twice = strings.groupBy("string").count().where("count > 1").select(F.expr("string + 0").alias("string"))
    single = (
        strings.where("copies = 1").join(twice, "string").select("doc_id", "row_key", "first", F.lit(1).alias("n"))
    )
    return whole_runs.unionAll(whole_blocks).unionAll(single)


def _with_text(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` rows (doc_id, row_key and others) with their texts."""
    chosen = chosen.withColumnRenamed("doc_id", "_doc")
    return possible_matches(texts, chosen, "row_key").join(chosen, "row_key").where("doc_id <=> _doc").drop("_doc")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of strings that also start elsewhere.

    ``docs`` has doc_id and text; other columns are ignored.  Texts are UTF-8
    bytes, and a string never runs from one text into the next.  A byte is removed
    when a string of ``length`` bytes over it starts at another place too, in the
    same text or another, in the corpus as it was given.

    Returns one row per row of ``docs``: doc_id, n_bytes, ``spans`` (removed byte
    ranges, as pairs of begin and end), ``kept_sha256`` of the bytes that are left, and
    ``text``, these bytes as text; what is left of a character cut apart is U+FFFD there.  NULL texts are empty.  A row that repeats another is a copy of it, also
    where doc_id is NULL.
    """
    with Scratch(docs.sparkSession, "repeats", SMALL_BATCH) as scratch:
        texts = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
        ).withColumn("row_key", F.xxhash64("doc_id", "text"))
        starts = scratch.store(repeated_starts(texts, scratch, length), "starts")
        per_text = starts.groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("first", "n")).alias("starts"))
        changed = scratch.store(
            _with_text(texts, per_text)
            .dropDuplicates(["doc_id", "row_key"])
            .select("doc_id", "row_key", "text", "starts")
            .mapInArrow(_merge_spans(length), KEPT_SCHEMA)
            .select(F.col("doc_id").alias("_doc"), F.col("row_key").alias("_key"), "spans", F.sha2("kept", 256).alias("new_sha256"), "left"),
            "changed",
        )
        possible, others = split_matches(texts, changed.select(F.col("_key").alias("row_key")), "row_key")
        size = F.octet_length("text").cast("bigint").alias("n_bytes")
        whole = F.sha2("text", 256)
        joined = possible.join(
            changed, (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")), "left"
        )
        none = F.array().cast("array<array<bigint>>")
        result = joined.select(
            "doc_id",
            size,
            F.coalesce("spans", none).alias("spans"),
            F.coalesce("new_sha256", whole).alias("kept_sha256"),
            F.coalesce("left", "text").alias("text"),
        ).unionAll(others.select("doc_id", size, none.alias("spans"), whole.alias("kept_sha256"), "text"))
        return scratch.keep(result)
