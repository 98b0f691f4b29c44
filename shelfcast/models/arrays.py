"""Convert numeric Spark array columns to NumPy."""

import numpy as np
import pyarrow as pa


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a batch of equal-length arrays to matrix rows, mapping nulls to NaN.

    Spark converts one array column to Arrow several times faster than equivalent scalar columns.
    """
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
