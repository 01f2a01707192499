"""NumPy and Arrow helpers for code that runs on executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

TEXT_BYTES_AT_ONCE = 4 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text`` each; an oversized row is kept whole."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*run_starts(byte_offsets // TEXT_BYTES_AT_ONCE), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column differs from the previous row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array whose elements are the raw bytes of ``values`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def binary_values(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode a :func:`binary_column` into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to the rows of a float64 matrix, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def max_list_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest list in any of the columns."""
    return max(pc.max(pc.list_value_length(column)).as_py() or 0 for column in columns)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], object]
) -> Callable[[], object]:
    """Return a getter for use in tasks that calls ``build()`` once per Python worker and caches the result.

    ``build`` is broadcast with its closure, which must therefore be bounded in size. The instance is
    reused across tasks, so it can hold a cache of its own. A replacement worker builds a new instance.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> object:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]

    return get_or_build
