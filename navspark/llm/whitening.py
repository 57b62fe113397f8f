"""Whitening of embeddings: uncorrelated components of variance one.

Copies would pull the axes towards themselves, so the axes are fitted to distinct vectors.
Vectors that differ by less than a grid step count as copies: entries are rounded down to whole
grid steps first.  Spark finds the distinct vectors and adds up their mean and their centred
covariance; the covariance has the size of one vector squared, whatever the number of rows, and
its leading eigenvectors are found on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.eigen import leading_eigenpairs
from navspark.llm.scratch import Scratch
from navspark.llm.totals import array_total, packed

GRID_STEPS = 64
COMPONENTS = 16
#: Directions with less than this share of the largest variance count as having none.
LEAST_VARIANCE = 1e-10

#: Whole numbers are added up in pieces of so many bits, whose sums doubles hold exactly.
_PIECE = 16
_SCHEMA = (
    "id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def _on_grid(steps: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector").cast(pa.large_list(pa.float64()))
            offsets = lists.offsets.to_numpy()
            scaled = np.floor(lists.values.to_numpy(zero_copy_only=False) * steps)
            unfit = np.concatenate([[0], np.cumsum(~(np.abs(scaled) < 2.0**62))])
            sound = (np.diff(unfit[offsets]) == 0) & (np.diff(offsets) > 0) & lists.is_valid().to_numpy(zero_copy_only=False)
            whole = np.where(np.diff(unfit) == 0, scaled, 0).astype("<i8")
            cells = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(offsets * 8), pa.py_buffer(whole)]
            )
            made = pa.RecordBatch.from_arrays([batch.column("id"), cells.cast(pa.binary())], ["id", "cells"])
            yield made.filter(pa.array(sound))

    return convert


def grid_vectors(rows: DataFrame, id_column: str, vector_column: str, steps: int = GRID_STEPS) -> DataFrame:
    """``id`` and ``cells``, each entry's grid cell as 64-bit integers.

    Left out: vectors that are NULL or empty, or have NULL, non-finite or enormous entries.
    """
    columns = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"))
    return columns.mapInArrow(_on_grid(steps), "id bigint, cells binary")


def _cells(column: pa.Array, width: int) -> np.ndarray:
    joined = b"".join(v.as_py() for v in column)
    return np.frombuffer(joined, "<i8").reshape(-1, width)


def _summed(rows: DataFrame, width: int, measure, size: int) -> np.ndarray:
    """The total over all rows of ``measure``, which turns a block of vectors into an array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += measure(_cells(batch.column(0), width)).ravel()
        yield packed(total)

    return array_total(rows.select("cells").mapInArrow(add, "packed binary"), size)


def _pieces(block: np.ndarray) -> np.ndarray:
    """Number of rows, then the sums of each entry's pieces, the lowest bits first."""
    low = [((block >> (_PIECE * k)) & (2**_PIECE - 1)).sum(axis=0) for k in range(3)]
    return np.concatenate([[len(block)], *low, (block >> (_PIECE * 3)).sum(axis=0)])


def deviations(cells: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """Per row, the sum of squares of ``count * cell - sum``: exact, NULL if 64 bits can't hold it.

    Integers wrap, which leaves a total that fits intact whatever its parts were.
    """
    mean = np.array([s / count for s in sums])
    estimate = (((cells - mean) * count) ** 2).sum(axis=1)
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], np.int64)
    apart = cells * np.int64(count) - wrapped
    return pa.array((apart * apart).sum(axis=1), mask=estimate >= 2.0**63 * (1 - 1e-9))


def whiten(
    rows: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS, steps: int = GRID_STEPS
) -> DataFrame:
    """One row per vector and component, for the ``components`` directions of largest variance.

    * ``id``: the vector's ``id_column``; repeated and NULL ids are returned as they are.
    * ``component``: from 1, by falling variance; ``whitened``: the vector's coordinate there.
    * ``n``: distinct vectors; ``explained``: the component's share of their total variance.
    * ``deviation``: squared distance from the mean in grid steps, times ``n`` squared; NULL if
      it exceeds 64 bits.
    * ``identity_error``: how far the covariance of all whitened distinct vectors is from the identity.

    Vectors as in ``grid_vectors``; where lengths differ, only those of the commonest length count
    (of equally common ones the longest).  Directions without variance give no component, so an
    empty table, or copies of a single vector, give no rows.
    """
    vectors = grid_vectors(rows, id_column, vector_column, steps)
    with Scratch(rows.sparkSession, "whitening") as scratch:
        distinct = scratch.store(vectors.select("cells").distinct(), "distinct")
        lengths = distinct.groupBy(F.length("cells").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes"))
        usual = lengths.first()
        if usual is None:
            return rows.sparkSession.createDataFrame([], _SCHEMA)
        width = usual.bytes // 8
        distinct = distinct.where(F.length("cells") == usual.bytes)

        found = _summed(distinct, width, _pieces, 1 + 4 * width)
        count = int(found[0])
        pieces = found[1:].reshape(4, width)
        sums = [sum(int(piece) << (_PIECE * k) for k, piece in enumerate(column)) for column in pieces.T]
        mean = np.array([s / count for s in sums])

        def products(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return centred.T @ centred

        covariance = _summed(distinct, width, products, width * width).reshape(width, width) / count
        variances, axes = leading_eigenpairs(covariance, components)
        real = variances > LEAST_VARIANCE * variances[0]
        variances, axes = variances[real], axes[:, real]
        explained = variances / np.trace(covariance) if real.any() else variances
        project = axes / np.sqrt(variances)
        kept = len(variances)

        def spread(block: np.ndarray) -> np.ndarray:
            white = (block - mean) @ project
            return np.vstack([white.T @ white, white.sum(axis=0)])

        totals = _summed(distinct, width, spread, (kept + 1) * kept).reshape(kept + 1, kept) / count
        error = float(np.abs(totals[:-1] - np.outer(totals[-1], totals[-1]) - np.eye(kept)).max(initial=0))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.binary_length(batch.column("cells")), width * 8))
            cells = _cells(batch.column("cells"), width)
            size = len(cells)
            each = np.repeat(np.arange(size), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * kept, count)),
                    deviations(cells, count, sums).take(pa.array(each)),
                    pa.array(((cells - mean) @ project).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * kept, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(describe, _SCHEMA)
