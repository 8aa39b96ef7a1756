"""Validation of embedding columns and conversion to NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Spark sorts NaN above infinity, so the array_max check rejects both.
IS_VALID_EMBEDDING = """coalesce(
    size(array_compact(embedding)) = size(embedding)
    AND array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf'), false)"""


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more vectors of equal dimension to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def group_by_dimension(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by ``embedding`` dimension, yielding each group and its embedding matrix."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    for length in np.unique(lengths):
        group = rows.filter(lengths == length)
        yield group, as_matrix(group["embedding"])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow or underflow. Rows must be nonzero."""
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
