"""Benchmark items that leaked into training texts.

The test items are indexed once: postings with BM25 weights, each divided by the
score that the item gives itself, so that 1 means the whole item.  Items stand in
blocks, and the index knows the greatest weight of a term in each block.

Every passage of every text is a query.  Passages overlap by half, so that any item
lies within one.  The greatest weights of its terms bound what a passage can score:
first over a few large groups of items, for whole batches at once, then block by
block; only items in blocks that can reach the threshold are scored.  An item that scores enough is
confirmed when both its question and its answer are found in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.words import Block, blocks, distinct, find_words, prefix_hash, span_hash, window_hash

MIN_SCORE = 0.6
MIN_OVERLAP = 0.7
INDEX_ITEMS = 20_000
INDEX_BYTES = 4 << 20
BLOCK_ITEMS = 8
ITEM_GROUPS = 32
MIN_STRIDE = 64
K1, B = 1.2, 0.75

_SENTENCE_END = re.compile(r"(?<=[.?!:;\n])\s+")
_SIFT_BITS = 22

#: Letters, digits and all bytes of other scripts; punctuation parts words here.
_MEMBERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def word_hashes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and where each text's words begin."""
    words = find_words(block, _MEMBERS)
    return span_hash(prefix_hash(block.data, lower=True), words.start, words.end), words.bounds


def _hashes_of(texts: Sequence[str]) -> list[np.ndarray]:
    found = []
    for block in blocks(pa.array(texts, pa.string())):
        hashes, bounds = word_hashes(block)
        found.extend(hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
    return found


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; one sentence alone is halved."""
    parts = [p for p in _SENTENCE_END.split(text.strip()) if p]
    if len(parts) > 1:
        return " ".join(parts[:-1]), parts[-1]
    words = text.split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Distinct three-word sequences, or the one that a shorter text is."""
    return np.unique(window_hash(hashes, min(3, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


@dataclass
class ItemIndex:
    """An inverted index of test items with block maxima."""

    item_ids: list[int | None]
    parts: list[tuple[np.ndarray, np.ndarray]]
    stride: int
    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    greatest: np.ndarray
    block_bounds: np.ndarray
    block_ids: np.ndarray
    block_greatest: np.ndarray
    sift: np.ndarray

    @staticmethod
    def build(rows: Sequence[tuple[int | None, str]]) -> ItemIndex:
        """Index (item_id, text) rows; items without words are left out."""
        words = _hashes_of([text for _, text in rows])
        kept = [i for i, w in enumerate(words) if len(w)]
        rows, words = [rows[i] for i in kept], [words[i] for i in kept]
        sides = [question_and_answer(text) for _, text in rows]
        questions, answers = (_hashes_of([s[k] for s in sides]) for k in (0, 1))
        sizes = np.array([len(w) for w in words], np.int64)
        item = np.repeat(np.arange(len(words)), sizes)
        flat = np.concatenate(words) if words else np.zeros(0, np.uint64)
        terms, term = np.unique(flat, return_inverse=True)
        pair, counts = np.unique(term * max(len(words), 1) + item, return_counts=True)
        term, item = pair // max(len(words), 1), pair % max(len(words), 1)
        held = np.bincount(term, minlength=len(terms))
        rarity = np.log1p((len(words) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * sizes / max(sizes.mean(), 1)) if len(sizes) else sizes
        weights = rarity[term] * counts * (K1 + 1) / (counts + norm[item])
        weights /= np.bincount(item, weights, len(words))[item]
        bounds = np.searchsorted(term, np.arange(len(terms) + 1))
        start = np.flatnonzero(np.diff(np.concatenate([[-1], term * (len(words) + 1) + item // BLOCK_ITEMS])))
        greatest = np.zeros((len(terms), ITEM_GROUPS), np.float32)
        np.maximum.at(greatest, (term, item * ITEM_GROUPS // max(len(words), 1)), weights)
        sift = np.zeros(1 << _SIFT_BITS, bool)
        sift[terms >> np.uint64(64 - _SIFT_BITS)] = True
        return ItemIndex(
            [i for i, _ in rows],
            [(_grams(q), _grams(a)) for q, a in zip(questions, answers, strict=True)],
            max(MIN_STRIDE, int(sizes.max(initial=0))),
            terms,
            bounds,
            item,
            weights,
            greatest,
            np.searchsorted(term[start], np.arange(len(terms) + 1)),
            item[start] // BLOCK_ITEMS,
            np.maximum.reduceat(weights, start) if len(start) else weights,
            sift,
        )

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms of the index: their places and term numbers."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.sift[hashes >> np.uint64(64 - _SIFT_BITS)])
        term = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        found = self.terms[term] == hashes[at]
        return at[found], term[found]

    @staticmethod
    def _postings(bounds: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The posting places of several terms, one after the other."""
        sizes = bounds[terms + 1] - bounds[terms]
        return np.arange(sizes.sum()) + np.repeat(bounds[terms] - np.cumsum(sizes) + sizes, sizes)

    def retrieve(self, terms: np.ndarray, min_score: float) -> list[tuple[int, float]]:
        """All items that score ``min_score`` or more for a set of distinct terms."""
        at = self._postings(self.block_bounds, terms)
        reach = np.bincount(self.block_ids[at], self.block_greatest[at])
        able = reach >= min_score - 1e-9
        if not able.any():
            return []
        at = self._postings(self.bounds, terms)
        items = self.items[at]
        inside = able[items // BLOCK_ITEMS]
        scores = np.bincount(items[inside], self.weights[at][inside])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= min_score - 1e-9)]

    def leaks(self, block: Block, min_score: float, min_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) for the passages of a block."""
        hashes, bounds = word_hashes(block)
        at, term = self.lookup(hashes)
        if not len(at):
            return
        text = np.searchsorted(bounds, at, "right") - 1
        pieces = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // self.stride))])
        piece = pieces[text] + (at - bounds[text]) // self.stride
        before = piece > pieces[text]
        held = np.concatenate([piece * len(self.terms) + term, (piece[before] - 1) * len(self.terms) + term[before]])
        piece, term = np.divmod(distinct(held), len(self.terms))
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        reach = np.add.reduceat(self.greatest[term], starts).max(axis=1)
        ends = np.append(starts[1:], len(piece))
        for hit in np.flatnonzero(reach >= min_score - 1e-4):
            k, terms = int(piece[starts[hit]]), term[starts[hit] : ends[hit]]
            own = int(np.searchsorted(pieces, k, "right")) - 1
            grams = None
            for item, score in self.retrieve(terms, min_score):
                if grams is None:
                    first = bounds[own] + (k - pieces[own]) * self.stride
                    passage = hashes[first : min(first + 2 * self.stride, bounds[own + 1])]
                    grams = {n: window_hash(passage, n) for n in (1, 2, 3)}
                question, answer = (self._overlap(part, grams) for part in self.parts[item])
                if min(question, answer) >= min_overlap:
                    yield own, item, score, question, answer

    @staticmethod
    def _overlap(part: np.ndarray, grams: dict[int, np.ndarray]) -> float:
        """The share of an item part's word sequences that a passage has."""
        if not len(part):
            return 1.0
        return float(np.isin(part, np.concatenate(list(grams.values()))).mean())


LEAK_SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def _search(index, min_score: float, min_overlap: float):
    """Arrow function: texts to the items of one index that they hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for block in blocks(batch.column("text")):
                for own, item, *scores in index.value.leaks(block, min_score, min_overlap):
                    key = (block.first + own, item)
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), tuple(scores))
            rows = list(best)
            scores = list(zip(*best.values())) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([r for r, _ in rows], pa.int64())),
                    pa.array([index.value.item_ids[i] for _, i in rows], pa.int64()),
                    *(pa.array(s, pa.float64()) for s in scores),
                ],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
            )

    return run


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """Which documents hold which test items: one row per pair, with scores.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``score`` is the
    passage's BM25 score as a share of the item's own; both overlaps are shares of
    the three-word sequences of the question and the answer.

    An index holds at most ``INDEX_ITEMS`` items and ``INDEX_BYTES`` of text (or one
    longer item); a larger benchmark is searched in several parts.  NULL, empty and
    wordless texts match nothing.  Rows of ``docs`` that repeat a doc_id or have none
    are searched like others; repeated items are reported once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(1, -(-count * 5 // (INDEX_ITEMS * 4)), -(-size * 5 // (INDEX_BYTES * 4)))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = sorted(((r.item_id, r.text) for r in own.distinct().collect()), key=lambda r: (r[0] is None, r))
        index = spark.sparkContext.broadcast(ItemIndex.build(rows))
        leaks = texts.mapInArrow(_search(index, min_score, min_overlap), LEAK_SCHEMA)
        found = leaks if found is None else found.unionAll(leaks)
    return found
