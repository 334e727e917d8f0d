"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_rows(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column hold ``size`` finite numbers, and a matrix of those rows."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False)
    entries = pc.fill_null(vectors.filter(pa.array(usable)).flatten().cast(pa.float64()), np.nan)
    matrix = entries.to_numpy(zero_copy_only=False).reshape(-1, size) if size else np.zeros((usable.sum(), 0))
    finite = np.isfinite(matrix).all(axis=1)
    usable[usable] = finite
    return usable, matrix[finite]


def whole_multiples(matrix: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """``floor(scale * x)`` of every entry, held within ``limit`` on both sides."""
    return np.clip(np.floor(scale * matrix), -limit, limit).astype(np.int64)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    rows, size = matrix.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * np.int32(size), np.ascontiguousarray(matrix).ravel())


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A list column in which all rows have the same length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
