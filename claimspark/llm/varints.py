"""Vectorized varint (unsigned LEB128) encoding, which stores small counts in one byte each.

Each byte holds seven bits of a number, least significant first. The top bit is a continuation flag.
"""

import numpy as np
import pyarrow as pa

from claimspark.llm.tasks import sizes_to_offsets, unflatten_binary, flatten_binary


def pack(matrix: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode a matrix of counts as one binary value per row range in ``row_offsets``."""
    remaining = matrix.ravel()
    sizes = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return unflatten_binary(data, byte_offsets[row_offsets * matrix.shape[1]])


def unpack(values: pa.Array | pa.ChunkedArray, columns: int) -> np.ndarray:
    """Decode all binary values into a single matrix with ``columns`` columns."""
    data, _ = flatten_binary(values)
    positions = np.flatnonzero(data < 128)
    decoded = data[positions].astype(np.int64)
    pending_idx = np.arange(len(positions))
    while (has_more := data[positions - 1] > 127).any():
        pending_idx = pending_idx[has_more]
        positions = positions[has_more] - 1
        decoded[pending_idx] = decoded[pending_idx] << 7 | data[positions] & 127
    return decoded.reshape(-1, columns)
