"""A text quality classifier that can be read: a generalised additive model with pairs.

The model scores a text from a dozen measures of its bytes, words and lines.  Each
measure has a lookup table with one value per bin, and a few pairs of measures
have two-dimensional tables; the score is the logistic function of their sum.
The tables are learnt by cyclic boosting: in turn, each measure gets a shallow
tree over its bins that fits what is left to explain, scaled by a small rate,
and pairs follow on the residuals of the finished single tables.

Learning uses a bounded sample of labelled texts.  Scoring looks up and adds bins
for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.rules import duplicate_lines, repeated_words
from navspark.llm.words import Block, blocks, find_words, mix, prefix_hash, span_hash

MAX_TRAINING_TEXTS = 20_000
KEEP_SCORE = 0.7

MEASURES = [
    "log_words",
    "word_length",
    "bytes_per_character",
    "upper_case",
    "digits",
    "symbols",
    "stops",
    "other_punctuation",
    "new_words",
    "repeated_words",
    "same_as_previous",
    "duplicate_lines",
    "words_per_line",
]


def _class_table() -> np.ndarray:
    """Byte classes, one row each: characters, upper case, digits, symbols, sentence marks, other marks, line feeds."""
    table = np.zeros((7, 256), np.int64)
    table[0] = [(b & 0xC0) != 0x80 for b in range(256)]
    for row, members in enumerate(
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>=+~^_\\{}[]@", b".,", b"!?;:'\"()-/`", b"\n"), 1
    ):
        table[row][list(members)] = 1
    return table


_CLASSES = _class_table()


def measures(block: Block) -> np.ndarray:
    """A row of ``MEASURES`` for each text of a block; shares are 0 where there is nothing to share."""
    words = find_words(block)
    sums = prefix_hash(block.data)
    hashes = span_hash(sums, words.start, words.end)
    size, counts = block.size, words.counts
    text = np.repeat(np.arange(size), counts)
    chars, upper, digits, symbols, stops, marks, feeds = (
        np.diff(np.concatenate([[0], np.cumsum(row[block.data])])[block.offsets]) for row in _CLASSES
    )
    _, first = np.unique(hashes ^ mix(text.astype(np.uint64)), return_index=True)
    distinct = np.bincount(text[first], minlength=size)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    n_words, n_chars = np.maximum(counts, 1), np.maximum(chars, 1)
    columns = [
        np.log1p(counts),
        chars / n_words,
        np.diff(block.offsets) / n_chars,
        upper / n_chars,
        digits / n_chars,
        symbols / n_words,
        stops / n_words,
        marks / n_words,
        distinct / np.sqrt(n_words),
        repeated_words(words, hashes) / n_words,
        np.bincount(text[same], minlength=size) / n_words,
        duplicate_lines(block, words, sums) / (feeds + 1),
        np.log1p(counts / (feeds + 1)),
    ]
    return np.stack(columns, axis=1)


def _measure_batch(batch: pa.RecordBatch) -> np.ndarray:
    parts = [measures(block) for block in blocks(batch.column("text"))]
    return np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables, learnt by ``fit``; ``score`` gives probabilities."""

    max_bins: int = 64
    pair_bins: int = 8
    passes: int = 150
    pair_passes: int = 40
    pairs: int = 6
    rate: float = 0.1
    leaves: int = 4
    smoothing: float = 5.0
    bias: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse_edges: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows of measures and their labels, 0 or 1.

        Without any labelled row nothing speaks against a text, and every score is 1.
        """
        self.edges = [self._quantiles(column, self.max_bins) for column in x.T]
        self.coarse_edges = [self._quantiles(column, self.pair_bins) for column in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        if not len(y):
            self.bias = float("inf")
            return self
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.bias = float(np.log(share / (1 - share)))
        bins = self._bins(x, self.edges)
        total = np.full(len(y), self.bias)
        for _ in range(self.passes):
            for k, table in enumerate(self.tables):
                step = self.rate * self._tree(bins[k], y, total, len(table))
                table += step
                total += step[bins[k]]
        self._fit_pairs(x, y, total)
        return self

    def _fit_pairs(self, x: np.ndarray, y: np.ndarray, total: np.ndarray) -> None:
        """Boost tables for the pairs that explain most of what single measures leave."""
        coarse = self._bins(x, self.coarse_edges)
        cells = {(i, j): coarse[i] * self.pair_bins + coarse[j] for i, j in combinations(range(x.shape[1]), 2)}
        size = self.pair_bins**2
        gains = {}
        for pair, cell in cells.items():
            slope, weight = self._sums(cell, y, total, size)
            gains[pair] = (slope**2 / (weight + self.smoothing)).sum()
        chosen = sorted(gains, key=gains.get, reverse=True)[: self.pairs]
        self.pair_tables = {pair: np.zeros(size) for pair in chosen}
        for _ in range(self.pair_passes):
            for pair, table in self.pair_tables.items():
                slope, weight = self._sums(cells[pair], y, total, size)
                step = self.rate * slope / (weight + self.smoothing)
                table += step
                total += step[cells[pair]]

    @staticmethod
    def _quantiles(column: np.ndarray, bins: int) -> np.ndarray:
        if not len(column):
            return np.zeros(0)
        return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, column, "right") for e, column in zip(edges, x.T, strict=True)]

    @staticmethod
    def _sums(bins: np.ndarray, y: np.ndarray, total: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Per bin, the summed gradient and curvature of the log likelihood."""
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, size), np.bincount(bins, p * (1 - p), size)

    def _tree(self, bins: np.ndarray, y: np.ndarray, total: np.ndarray, size: int) -> np.ndarray:
        """A tree of a few leaves over the bins of one measure: its value per bin."""
        slope, weight = self._sums(bins, y, total, size)
        slopes, weights = (np.concatenate([[0.0], np.cumsum(v)]) for v in (slope, weight))

        def gain(a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
            return (slopes[b] - slopes[a]) ** 2 / (weights[b] - weights[a] + self.smoothing)

        cuts = [0, size]
        while len(cuts) <= self.leaves:
            best = (1e-12, 0)
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    inner = np.arange(a + 1, b)
                    better = gain(a, inner) + gain(inner, b) - gain(a, b)
                    best = max(best, (float(better.max()), int(inner[better.argmax()])))
            if not best[1]:
                break
            cuts = sorted([*cuts, best[1]])
        values = np.zeros(size)
        for a, b in zip(cuts, cuts[1:]):
            values[a:b] = (slopes[b] - slopes[a]) / (weights[b] - weights[a] + self.smoothing)
        return values

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(x), self.bias)
        for table, bins in zip(self.tables, self._bins(x, self.edges), strict=True):
            total += table[bins]
        coarse = self._bins(x, self.coarse_edges)
        for (i, j), table in self.pair_tables.items():
            total += table[coarse[i] * self.pair_bins + coarse[j]]
        return 1 / (1 + np.exp(-total))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS
) -> AdditiveModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``max_texts`` labelled texts are used, chosen by a hash of their
    doc_id; their measures, not their texts, come to the driver.  Rows with a NULL
    doc_id or quality are ignored.
    """
    marked = (
        labels.where("quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_texts)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_measure_batch(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.list_(pa.float64()))],
                ["doc_id", "quality", "x"],
            )

    columns = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sample = columns.join(F.broadcast(marked), "doc_id").select("doc_id", "quality", "text")
    rows = sample.mapInArrow(run, "doc_id bigint, quality int, x array<double>").toPandas()
    rows = rows.sort_values(["doc_id", "quality"], kind="stable")
    x = np.array(rows["x"].tolist()).reshape(-1, len(MEASURES))
    return AdditiveModel().fit(x, rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, from 0 to 1 for its ``text``.

    Every whole text has a score; NULL is scored as an empty text.  A column of
    ``docs`` that is called ``quality_score`` already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("quality_score")
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_measure_batch(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "quality_score"]
            )

    return docs.mapInArrow(run, schema)
