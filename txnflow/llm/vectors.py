"""Vector columns: which vectors can be measured, and their values as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_measurable(vector: str) -> Column:
    """The vector has components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def to_matrix(column: pa.Array, dims: int, dtype: type = np.float64) -> np.ndarray:
    """A row of values for each vector of a column whose vectors all have ``dims`` components."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), dims)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of ``matrix`` as a column of lists."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(matrix).ravel()))
