"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

# Odd 64-bit hash multiplier (2**64 / golden ratio) that mixes the low bits into the high bits.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_row(**columns: np.ndarray | pa.Array) -> dict[str, pa.ListArray]:
    """Wrap each array in a single-row list column."""
    return {
        name: to_list_array([0, len(values)], values)
        for name, values in columns.items()
    }


def row_to_arrays(
    batch: pa.RecordBatch | pa.Table, row_index: int, *column_names: str
) -> list[np.ndarray]:
    """Extract the given numeric list columns from one row as NumPy arrays."""
    return [batch[name][row_index].values.to_numpy() for name in column_names]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` uint64 values, by start index."""
    num_windows = max(len(hashes) - width + 1, 0)
    mixed = np.full(num_windows, width, np.uint64) * MULTIPLIER
    for offset in range(width):
        mixed += hashes[offset : offset + num_windows]
        mixed *= MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed
