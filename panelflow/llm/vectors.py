"""Arrow columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame, vector_col: str) -> int:
    """Length of most vectors, the longer of two equally common ones; 0 if all are null or empty."""
    lengths = vectors.select(F.size(vectors[vector_col]).alias("length")).where("length > 0")
    most = lengths.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    return most["length"] if most else 0


def whole_steps(column: pa.Array, length: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a vector of ``length`` finite numbers, and those vectors in whole steps of 1 / ``steps``, rounded down."""
    ends = column.offsets.to_numpy()
    rows = np.flatnonzero(pc.is_valid(column).to_numpy(zero_copy_only=False) & (np.diff(ends) == length) & (length > 0))
    entries = column.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix = entries[ends[rows][:, None] + np.arange(length)]
    finite = np.isfinite(matrix).all(1)
    return rows[finite], np.floor(matrix[finite] * steps)
