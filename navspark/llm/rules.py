"""Quality rules whose thresholds follow the corpus.

Two fixed rules drop texts that are too short or mostly repeat themselves.  The
others compare a text with its peers: quantile sketches of each signal are
built per language and source, and a text fails when it lies far above the
usual range of its group.  The sketches merge, so a group with few texts is
judged by those of its language, or of the whole corpus, at no further scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.llm.scratch import Scratch
from navspark.llm.words import Block, Words, blocks, find_words, mix, prefix_hash, span_hash, window_hash

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
GROUP_TEXTS = 200
FENCE = 3.0

#: Signal, its expression over the counts, and the least distance of a limit above the upper quartile.
SIGNALS = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "repeated_share": ("n_repeat_words / n_words", 0.3),
    "duplicate_lines_per_word": ("n_dup_lines / n_words", 0.03),
    "word_length": ("word_chars / n_words", 2.0),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _per_text(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the marked bytes each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(hits)])[offsets])


def duplicate_lines(block: Block, words: Words, sums: np.ndarray) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    feeds = np.flatnonzero(block.data == 10)
    start = np.unique(np.concatenate([block.offsets[:-1], feeds + 1]))
    start = start[start < len(block.data)]
    text = np.searchsorted(block.offsets, start, "right") - 1
    end = np.append(feeds, len(block.data))[np.searchsorted(feeds, start)]
    end = np.minimum(end, block.offsets[text + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    _, first = np.unique(span_hash(sums, start, end) ^ mix(text.astype(np.uint64)), return_index=True)
    return np.bincount(text, minlength=block.size) - np.bincount(text[first], minlength=block.size)


def repeated_words(words: Words, hashes: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words in ``width``-word windows that occur twice or more in it."""
    size = len(words.counts)
    if len(hashes) < width:
        return np.zeros(size, np.int64)
    text = np.repeat(np.arange(size), words.counts)
    inside = text[: len(hashes) - width + 1] == text[width - 1 :]
    at = np.flatnonzero(inside)
    keys = window_hash(hashes, width)[at] ^ mix(text[at].astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[counts[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for k in range(width):
        covered[again + k] = True
    return np.bincount(text[covered], minlength=size)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in COUNTS]
        for block in blocks(batch.column("text")):
            words = find_words(block)
            sums = prefix_hash(block.data)
            hashes = span_hash(sums, words.start, words.end)
            in_words = (block.data & 0xC0) != 0x80
            in_words &= ~np.isin(block.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
            counts = (
                words.counts,
                _per_text(in_words, block.offsets),
                _per_text(_IS_SYMBOL[block.data], block.offsets),
                duplicate_lines(block, words, sums),
                repeated_words(words, hashes),
            )
            for column, values in zip(columns, counts, strict=True):
                column.append(values)
        arrays = [pa.array(np.concatenate(c or [np.zeros(0)]).astype(np.int64)) for c in columns]
        keys = ["doc_id", "lang", "source"]
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *arrays], [*keys, *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text (``COUNTS``)."""
    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", "source", "text")
    schema = "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return columns.mapInArrow(_count, schema)


def _upper_limit(sketch: str, slack: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    return high + F.greatest(F.lit(FENCE) * (high - low), F.lit(slack))


def group_limits(passed: DataFrame) -> DataFrame:
    """Per language and source, the highest accepted value of each signal.

    ``passed`` has lang, source and the signals of texts that pass the fixed rules.
    """
    names = list(SIGNALS)
    groups = passed.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in names)
    )

    def merged(frame: DataFrame, level: str) -> DataFrame:
        return frame.select(
            *(c for c in frame.columns if c not in names), *(F.col(c).alias(f"{level}_{c}") for c in names)
        )

    together = [F.kll_merge_agg_double(name).alias(name) for name in names]
    languages = merged(groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), *together), "lang")
    corpus = merged(groups.agg(*together), "all")
    own = groups.alias("g").join(languages.alias("l"), F.expr("g.lang <=> l.lang"), "left").drop(languages["lang"])
    own = own.join(F.broadcast(corpus), F.lit(True), "left")
    limits = []
    for name, (_, slack) in SIGNALS.items():
        limits.append(
            F.when(F.col("n") >= GROUP_TEXTS, _upper_limit(name, slack))
            .when(F.col("lang_n") >= GROUP_TEXTS, _upper_limit(f"lang_{name}", slack))
            .otherwise(_upper_limit(f"all_{name}", slack))
            .alias(f"max_{name}")
        )
    return own.select("lang", "source", *limits)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the text's counts, base_failed, failed_signals and kept.

    ``docs`` has doc_id, text, lang and source; other columns are ignored.
    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` hundredths of the words in repeated three-word windows;
    NULL, empty and wordless texts fail so.  ``failed_signals`` names the signals
    of the others that exceed the limit of their language and source; NULL is a
    language and a source like any other.
    """
    with Scratch(docs.sparkSession, "quality-rules") as scratch:
        failed = (F.col("n_words") < MIN_WORDS) | (
            F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEAT_PERCENT) * F.col("n_words")
        )
        counted = scratch.store(text_counts(docs).withColumn("base_failed", failed), "counts")
        signals = counted.select(
            "*",
            *(F.expr(f"CASE WHEN n_words > 0 THEN {rule} END").alias(name) for name, (rule, _) in SIGNALS.items()),
        )
        limits = scratch.store(group_limits(signals.where("NOT base_failed")), "limits")
        exceeded = F.array_compact(
            F.array(*(F.when(F.col(f"s.{n}") > F.col(f"l.max_{n}"), F.lit(n)) for n in SIGNALS))
        )
        judged = (
            signals.alias("s")
            .join(limits.alias("l"), F.expr("s.lang <=> l.lang AND s.source <=> l.source"), "left")
            .select(
                "doc_id",
                *COUNTS,
                "base_failed",
                F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(exceeded).alias("failed_signals"),
            )
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_signals") == 0))
        )
        return scratch.keep(judged)
