"""Helpers for running NumPy and Arrow code inside Spark tasks on batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import claimspark
from claimspark.session import get_unset_defaults
from claimspark.sources.files import SharedPath
from claimspark.sources.scratch import create_scratch_dir

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)

# Intermediate arrays use about 20 times as much memory as the input text.
_SLICE_BYTES = 2 << 20
# Batches default to 64 MB, and the Python worker and its executor hold several copies of each.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _SLICE_BYTES)
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(claimspark.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{create_scratch_dir(spark, 'code')}/claimspark-tasks.zip"
        SharedPath(spark, path).create(zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def select_text_bytes(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and any ``extra_exprs``."""
    return docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "CAST(coalesce(text, '') AS binary) AS text",
        *extra_exprs,
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of whole rows that each hold a few megabytes of ``size_col``.

    Also sets the session's Arrow batch byte limit if it is not already configured.
    """

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, iter_slices(batch, size_col))

    ship_library(df.sparkSession)
    for key, value in get_unset_defaults(df.sparkSession, _ARROW_BATCH_CONF).items():
        df.sparkSession.conf.set(key, value)
    return df.mapInArrow(map_batches, schema)


def map_tiles(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables that are sorted by ``tile`` and contain only complete tiles.

    Unlike a grouped map, one call can process many small tiles. The caller must bound the tile size.
    """

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            tiles = table["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            if last_tile_start:
                yield from func(table.slice(0, last_tile_start)).to_batches()
            pending = table.slice(last_tile_start).to_batches()
        if pending:
            yield from func(pa.Table.from_batches(pending)).to_batches()

    ship_library(df.sparkSession)
    return (
        df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_batches, schema)
    )


def iter_slices(rows: Rows, size_col: str) -> Iterator[Rows]:
    """Yield consecutive slices with a few megabytes of a binary or list column, or a single row."""
    column = rows[size_col]
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_func(column).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, stop in find_equal_runs(cumulative_sizes // _SLICE_BYTES):
        yield rows.slice(start, stop - start)


def find_equal_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and stop index of each run of equal values."""
    if not len(values):
        return []
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return list(zip([0, *boundaries], [*boundaries, len(values)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
