"""Sums of arrays that many tasks make, one for each task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Tasks that add up the arrays of all others, so that the driver gets no more arrays than this.
ADDERS = 8


def packed(values: np.ndarray) -> pa.RecordBatch:
    """One row that holds ``values`` as doubles, in column ``packed``."""
    return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(values, np.float64).tobytes()], pa.binary())], ["packed"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for value in batch.column(0):
            own = np.frombuffer(value.as_py(), np.float64)
            total = own.copy() if total is None else total + own
    if total is not None:
        yield packed(total)


def array_total(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` doubles in column ``packed``; zeros if there are none."""
    rows = parts.select("packed").repartition(ADDERS).mapInArrow(_add, "packed binary").collect()
    return sum((np.frombuffer(row.packed, np.float64) for row in rows), np.zeros(size))
