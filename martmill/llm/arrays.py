"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CACHE_CHUNK_SIZE = 15_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Values must be non-negative."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)
    # Packing each index into the low bits and sorting is several times faster than an argsort.
    keys = values.astype(np.int64) << index_bits
    keys |= np.arange(len(values))
    keys.sort()
    order = keys & ((1 << index_bits) - 1)
    keys >>= index_bits
    is_first = run_start_mask(keys)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[np.flatnonzero(is_first)], inverse


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each no larger than `limit` plus the size of one row."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes, dtype=np.int64) // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def apply_in_chunks(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply `func` to chunks of rows that fit in the CPU cache and concatenate the results."""
    starts = range(0, max(len(columns[0]), 1), _CACHE_CHUNK_SIZE)
    return np.concatenate(
        [func(*(c[i : i + _CACHE_CHUNK_SIZE] for c in columns)) for i in starts]
    )


def unaligned_int_view(data: np.ndarray, itemsize: int) -> np.ndarray:
    """Return the `itemsize`-byte little-endian integer at each offset, zero-padding the end."""
    padded = np.append(data, np.zeros(itemsize, np.uint8))
    return np.ndarray(len(data), f"<u{itemsize}", padded, strides=1)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated code points and the number of code points per string."""
    utf32_bytes = to_byte_buffer(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), pc.utf8_length(strings).to_numpy()


def utf8_widths(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return 1 + (code_points > 0x7F) + (code_points > 0x7FF) + (code_points > 0xFFFF)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by an integer key so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
