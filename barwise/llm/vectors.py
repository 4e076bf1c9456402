"""Embeddings as whole numbers, so that distances and products are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components must stay below this size for sums of their products to fit 64 bits.
LIMIT = 1 << 25


def usable(vector: str, scale: int) -> Column:
    """Whether a vector has only finite components, whose ``scale``-fold is below ``LIMIT`` in size."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) >= LIMIT - 1))


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)`` of an Arrow column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    rows = np.ascontiguousarray(rows)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.itemsize * int(np.prod(rows.shape[1:])))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def unpacked(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    """The matrix behind values of :func:`packed`, with rows of the given shape."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return whole.view(dtype).reshape(len(column), *shape)
