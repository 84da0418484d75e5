"""Task-local helpers for ragged data, stored as flat NumPy/Arrow arrays with lengths or offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each exceeding ``limit`` in total size by at most one element."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(strings: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes to bound memory use when processing a batch."""
    yield from slice_by_size(pc.binary_length(strings).to_numpy(), limit)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    strings = to_contiguous_array(strings.cast(pa.large_binary()))
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode into distinct values, in first-occurrence order, and inverse indices."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def sorted_distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``distinct``, but for integers and sorted ascending. Much faster with few duplicates."""
    unique_values, inverse_indices = np.unique(values.to_numpy(), return_inverse=True)
    return pa.array(unique_values), inverse_indices


def representative_indices(inverse_indices: np.ndarray) -> np.ndarray:
    """Return the position of one occurrence of each distinct value."""
    positions = np.empty(inverse_indices.max(initial=-1) + 1, np.int64)
    positions[inverse_indices] = np.arange(len(inverse_indices))
    return positions


def first_occurrence_indices(inverse_indices: np.ndarray) -> np.ndarray:
    """Return each distinct value's first position, given the inverse indices from ``distinct``."""
    return run_offsets(np.maximum.accumulate(inverse_indices))[:-1]


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bit_length(values: np.ndarray) -> np.ndarray:
    """Compute ``int.bit_length`` element-wise for non-negative 64-bit values."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return np.bitwise_count(values).astype(np.int64)
