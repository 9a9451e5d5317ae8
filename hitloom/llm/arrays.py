"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices. A slice's total size exceeds `limit` by at most its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def runs(count: int, size: int) -> Iterator[slice]:
    """Split `count` items into consecutive slices of `size`. The last may cover fewer items."""
    return (slice(start, start + size) for start in range(0, count, size))


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about `limit` bytes. Full Spark batches are too large for per-byte arrays."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes. Unlike `str` methods, `bytes` methods handle only ASCII case and whitespace."""
    return texts.cast(pa.large_binary()).to_pylist()


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a concatenated array, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_slices(sizes: Sequence[int] | np.ndarray) -> Iterator[slice]:
    """Return the slice that each item occupies in a concatenated array."""
    offsets = sizes_to_offsets(sizes).tolist()
    return map(slice, offsets, offsets[1:])


def build_list_array(
    parent_indices: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists by `parent_indices`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)), values
    )


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
