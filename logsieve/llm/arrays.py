"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(_offsets(lengths), values)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to an Arrow list."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each list into an Arrow binary value."""
    buffers = [
        None,
        pa.py_buffer(_offsets(lengths * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binaries(
    binaries: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack Arrow strings or binaries into flat values and lengths, treating null as empty."""
    binaries = binaries.cast(pa.binary()).fill_null(b"")
    _, offsets, data = binaries.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(binaries) + 1, 4 * binaries.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets).astype(np.int64) // values.itemsize


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of 31-bit integers, in ascending order."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)
