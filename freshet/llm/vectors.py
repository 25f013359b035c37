"""Vectors of whole numbers, made from embeddings, and exact arithmetic on them inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are held within this distance of 0, so that sums of their squares fit into 64 bits.
LARGEST = 1 << 26


def whole_vectors(embeddings: DataFrame, multiple: int = 1) -> tuple[DataFrame, int]:
    """The rows whose embedding is neither null nor holds null or non-finite components, and the common width.

    The width is that of the longest vector, rounded up to a `multiple`; shorter ones end in zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = embeddings.where(F.col("embedding").isNotNull() & finite)
    width = kept.agg(F.max(F.size("embedding"))).first()[0] or 1
    return kept, -(-width // multiple) * multiple


def integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of each component x: one row of `width` for each vector."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    flat = np.clip(flat, -LARGEST, LARGEST).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def lists(rows: np.ndarray) -> pa.Array:
    """An Arrow list column with the rows of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of `a` with those of `b`, in floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 50:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of the rows of `a` from those of `b`."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * dots(a, b)


def arrow_type(name: str) -> pa.DataType:
    """The Arrow type of a Spark type name."""
    if name.startswith("array<"):
        return pa.list_(arrow_type(name[6:-1]))
    return {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}[name]


def rows_of(columns: str, rows: list[tuple]) -> pa.Table:
    """An Arrow table with the columns of a Spark schema."""
    named = [x.split() for x in columns.split(", ")]
    values = zip(*rows, strict=True) if rows else [()] * len(named)
    return pa.table({name: pa.array(x, arrow_type(kind)) for (name, kind), x in zip(named, values, strict=True)})
