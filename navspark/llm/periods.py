"""Passages that repeat with a period: stretches of words that start over at least four times.

Periods are handled by octave, from 2^k to twice that.  A long enough run of such a period holds
whole tiles of 2^k words, each equal to the words one period later, so only tiles with an equal
partner are looked at.  Neighbouring tiles with the same period form a fragment, and Z-functions
over the words beyond its ends, one pass for all periods of the octave, give its exact borders.
Documents are scanned in segments; Spark joins the fragments of a document and period that meet at
segment borders, and drops those that only repeat a shorter period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.llm.narrow import split_matches
from navspark.llm.scratch import Scratch
from navspark.llm.words import blocks, find_words, mix, prefix_hash, span_hash

REPEATS = 4
LEAST_WORDS = 6
#: Tiles of so many words at most are compared at once; longer documents take several rounds.
SEGMENT_WORDS = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEYS = ["doc_id", "text_hash"]
_FRAGMENTS = "doc_id bigint, text_hash bigint, period bigint, low bigint, high bigint"


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the beginning on."""
    size = len(values)
    z = [size] + [0] * (size - 1)
    low = high = 0
    for i in range(1, size):
        k = min(high - i, z[i - low]) if i < high else 0
        while i + k < size and values[k] == values[i + k]:
            k += 1
        z[i] = k
        if i + k > high:
            low, high = i, i + k
    return z


def _reach(words: np.ndarray, other: np.ndarray) -> list[int]:
    """How far ``words`` agrees with ``other`` from each of its places on."""
    return z_function([*words.tolist(), -1, *other.tolist()])[len(words) + 1 :] + [0]


def _octave(words: np.ndarray, tiles: np.ndarray, text: np.ndarray, ends: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Fragments with periods from ``size`` to twice that: first place, place after the last, period.

    A place belongs to a fragment if its word equals the one a period later.  ``tiles``
    hashes the ``size`` words from each place on.
    """
    periods = np.arange(size, 2 * size)
    rows = max(1, SEGMENT_WORDS // size)
    starts = np.arange(0, len(tiles) - size, size)
    for first in range(0, len(starts), rows):
        at = starts[first : first + rows]
        later = at[:, None] + periods
        inside = later < len(tiles)
        later = np.minimum(later, len(tiles) - 1)
        equal = inside & (tiles[at][:, None] == tiles[later])
        row, column = np.nonzero(equal)
        same = text[at[row]] == text[np.minimum(later[row, column] + size - 1, len(text) - 1)]
        same &= later[row, column] + size <= ends[text[at[row]]]
        row, column = row[same], column[same]
        if not len(row):
            continue
        order = np.lexsort((row, column))
        row, column = row[order], column[order]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (column[1:] != column[:-1]) | (row[1:] != row[:-1] + 1) | (text[at[row[1:]]] != text[at[row[:-1]]])
        head = np.flatnonzero(fresh)
        tail = np.append(head[1:], len(row)) - 1
        yield at[row[head]], at[row[tail]] + size, periods[column[head]]


def _borders(words: np.ndarray, begin: int, end: int, low: np.ndarray, high: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact ends of one text's fragments, found from at most ``size`` words beyond their tiles."""
    low, high = low.copy(), high.copy()
    for place in np.unique(high):
        own = np.flatnonzero(high == place)
        reach = _reach(words[place : min(place + size, end)], words[place + size : min(place + 3 * size, end)])
        for i in own:
            high[i] += reach[min(int(period[i]) - size, len(reach) - 1)]
    for place in np.unique(low):
        own = np.flatnonzero(low == place)
        # Backwards from ``place``, and from one period later: the latter starts up to 2 * size further on.
        last = min(place + 2 * size, end)
        reach = _reach(words[max(place - size, begin) : place][::-1], words[max(place - size, begin) : last][::-1])
        for i in own:
            low[i] -= reach[last - place - int(period[i])] if place + period[i] <= last else 0
    return low, high


def fragments(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, period, first place and place after the last of all fragments of the texts in ``words``.

    ``words`` has a number per word, equal for equal words, and text i has those from
    ``bounds[i]`` to ``bounds[i + 1]``.  Places count from the text's first word.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found: list[tuple[np.ndarray, ...]] = [tuple(np.zeros((4, 0), np.int64))]
    open_ended = list(found)
    longest = int(np.diff(bounds).max(initial=0))
    tiles, size = mix(words.view(np.uint64)), 1
    numbers = words.view(np.int64)
    while REPEATS * size <= longest:
        for low, high, period in _octave(numbers, tiles, text, bounds[1:], size):
            owner = text[low]
            order = np.argsort(owner, kind="stable")
            owner, low, high, period = owner[order], low[order], high[order], period[order]
            cuts = np.flatnonzero(np.diff(owner)) + 1
            for part in np.split(np.arange(len(owner)), cuts):
                own, one_period = owner[part[0]], period[part]
                begin, end = int(bounds[own]), int(bounds[own + 1])
                from_, to = _borders(numbers, begin, end, low[part], high[part], one_period, size)
                # A fragment that a segment's border cuts may be longer, and go on there.
                border = max(1, SEGMENT_WORDS // size) * size
                cut = ((high[part] % border == 0) & (to < end)) | ((low[part] % border == 0) & (from_ > begin))
                whole = ~cut & (to - from_ >= np.maximum((REPEATS - 1) * one_period, LEAST_WORDS - one_period))
                for kept, target in ((whole, found), (cut, open_ended)):
                    target.append((np.full(kept.sum(), own), one_period[kept], from_[kept] - begin, to[kept] - begin))
        if len(tiles) <= size:
            break
        tiles = mix(tiles[:-size] * _STEP + tiles[size:])
        size *= 2
    closed = _shortest(*(np.concatenate(column) for column in zip(*found, strict=True)))
    return tuple(np.concatenate(column) for column in zip(closed, *open_ended, strict=True))


def _shortest(text: np.ndarray, period: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """One fragment, that of the shortest period, for each stretch of words."""
    order = np.lexsort((period, high + period, low, text))
    text, period, low, high = text[order], period[order], low[order], high[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (low[1:] != low[:-1]) | ((high + period)[1:] != (high + period)[:-1])
    return text[first], period[first], low[first], high[first]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block)
            hashes = span_hash(prefix_hash(block.data), words.start, words.end)
            text, period, low, high = fragments(hashes, words.bounds)
            rows = pa.array(text + block.first)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(rows) for k in _KEYS), *(pa.array(c.astype(np.int64)) for c in (period, low, high))],
                [*_KEYS, "period", "low", "high"],
            )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the words that no run covers after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            words = find_words(next(blocks(pa.array([text.as_py()], pa.large_string()))))
            dropped = np.zeros(len(words.start) + 1, np.int64)
            for run in runs.as_py():
                dropped[run["start"] + run["period"]] += 1
                dropped[run["start"] + run["length"]] -= 1
            data = text.as_py().encode()
            kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
            texts.append(b" ".join(data[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True)))
        made = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), made], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``runs`` and ``collapsed``.

    ``runs`` has start, length and period, in words, of each stretch that repeats its first
    ``period`` words ``REPEATS`` times or more, has ``LEAST_WORDS`` words or more and can't be
    extended.  The period is the shortest one.  Ordered by start, then period.  ``collapsed`` is
    the text with single spaces between its words and only the first period of each run.

    Words are those of ``words.find_words``; NULL, empty and wordless texts have no runs and
    collapse to an empty text.  Rows that repeat a doc_id are judged by their own texts.
    Columns other than doc_id and text are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text", "doc_id"))
    with Scratch(docs.sparkSession, "periods") as scratch:
        parts = rows.select(*_KEYS, "text").mapInArrow(_find, _FRAGMENTS)
        order = Window.partitionBy(*_KEYS, "period").orderBy("low", "high")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        runs = (
            parts.withColumn("_apart", F.coalesce(F.col("low") > F.max("high").over(before), F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_apart").over(order))
            .groupBy(*_KEYS, "period", "_run")
            .agg(F.min("low").alias("start"), (F.max("high") - F.min("low") + F.col("period")).alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), F.lit(REPEATS) * F.col("period")))
            .groupBy(*_KEYS, "start", "length")
            .agg(F.min("period").alias("period"))
            .groupBy(*_KEYS)
            .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
            .withColumn("runs", F.expr("transform(runs, r -> struct(r.start, r.length, r.period))"))
        )
        runs = scratch.store(runs, "runs").toDF("_doc_id", "_text_hash", "runs")
        none = F.expr("CAST(array() AS array<struct<start:bigint,length:bigint,period:bigint>>)")
        possible, others = split_matches(rows, runs.select(F.col("_text_hash").alias("text_hash")), "text_hash")
        joined = possible.join(runs, F.expr("text_hash = _text_hash AND doc_id <=> _doc_id"), "left").select(
            "doc_id", "text", F.coalesce("runs", none).alias("runs")
        )
        spaces = r"[ \t\n\x0B\f\r]"
        plain = others.select(
            "doc_id", none.alias("runs"), F.btrim(F.regexp_replace("text", f"{spaces}+", " "), F.lit(" ")).alias("collapsed")
        )
        schema = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
        return scratch.keep(joined.mapInArrow(_collapse, schema).unionByName(plain))
