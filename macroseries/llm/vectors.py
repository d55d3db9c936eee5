"""Vectors of an Arrow column as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Scaled components beyond this are set to it: 64 products of two still fit a long.
LARGEST = 1 << 27


def whole_numbers(column: pa.Array, factor: int) -> tuple[np.ndarray, np.ndarray]:
    """``floor(factor * x)`` of every component, one row for each usable vector,
    and the rows' places in ``column``.

    Null vectors and those with a null, infinite or undefined component are left
    out.  Vectors shorter than the longest of the column are filled up with zeros.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = np.zeros((len(column), int(lengths.max(initial=0))))
    values[np.arange(values.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    usable = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(values).all(axis=1))
    return np.clip(np.floor(values[usable] * factor), -LARGEST, LARGEST).astype(np.int64), usable
