"""NumPy and Arrow helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def odd_multipliers(count: int) -> np.ndarray:
    """Generate ``count`` deterministic, pseudorandom odd multipliers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning their codes and the index of one occurrence per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def to_binary(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialise ``values`` to an Arrow binary array, split at ``offsets`` or else by matrix row."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(array: pa.Array, dtype) -> np.ndarray:
    """Read the concatenated bytes of an Arrow string or binary array as ``dtype``."""
    if len(array) == 0:
        return np.empty(0, dtype)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [array.offset, array.offset + len(array)]
    ]
    return np.frombuffer(data.slice(start, end - start), dtype)


def lookup_values(
    keys: np.ndarray, known_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up the value of each key, defaulting to zero for keys not in ``known_keys``."""
    indices = pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(
        len(known_keys)
    )
    return np.append(values, np.zeros(1, values.dtype)).take(indices.to_numpy())
