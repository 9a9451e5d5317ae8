"""A cache of token ids for short words, reused across batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# An Arrow string view is 16 bytes: the length, followed by up to this many bytes of inline data.
_MAX_INLINE_BYTES = 12
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class WordTokenCache:
    """A direct-mapped cache with 2 ** `bits` slots of 32 bytes. A hash selects the slot; lookups compare the full word.

    An unused slot maps the empty word to no token ids. Cache contents are not pickled.
    """

    def __init__(self, bits: int = 19):
        self._bits = bits
        self._words, self._ids = np.zeros((2, 1 << bits, 2), np.uint64)

    def __reduce__(self) -> tuple:
        return WordTokenCache, (self._bits,)

    def encode(
        self, words: pa.Array, encode_misses: Callable[[pa.Array], pa.BinaryArray]
    ) -> pa.BinaryArray:
        """Return the token ids of each word, passing only the cache misses to `encode_misses`."""
        keys = _as_string_views(words.cast(pa.binary()).cast(pa.binary_view()))
        slots = (
            (keys[:, 0] * _HASH_MULTIPLIERS[0] + keys[:, 1] * _HASH_MULTIPLIERS[1])
            >> (64 - self._bits)
        ).view(np.int64)
        is_miss = _views_differ(self._words.take(slots, 0), keys)
        misses = np.flatnonzero(is_miss)
        ids = self._ids.take(slots, 0)
        encoded = encode_misses(words.take(misses)).cast(pa.binary_view())
        _assign_views(ids, misses, _as_string_views(encoded))

        # Entries hit in this batch keep their slots, so rare words do not evict frequent ones.
        is_evictable = np.ones(len(self._words), bool)
        is_evictable[slots.compress(~is_miss)] = False
        slots = slots.take(misses)
        keys = keys.take(misses, 0)
        cacheable = np.flatnonzero(
            is_evictable.take(slots)
            & _is_inline(keys)
            & _is_inline(_as_string_views(encoded))
        )
        self._remember(
            slots.take(cacheable),
            keys.take(cacheable, 0),
            _as_string_views(encoded).take(cacheable, 0),
        )
        buffers = [None, pa.py_buffer(ids), *filter(None, encoded.buffers()[2:])]
        return pa.Array.from_buffers(pa.binary_view(), len(ids), buffers).cast(
            pa.binary()
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> None:
        _assign_views(self._words, slots, keys)
        is_stored = ~_views_differ(self._words.take(slots, 0), keys)
        _assign_views(
            self._ids, slots.compress(is_stored), ids.compress(is_stored, axis=0)
        )


def _as_string_views(strings: pa.BinaryViewArray) -> np.ndarray:
    return np.frombuffer(
        strings.buffers()[1] or b"", np.uint64, 2 * len(strings), 16 * strings.offset
    ).reshape(-1, 2)


def _is_inline(views: np.ndarray) -> np.ndarray:
    return views.view(np.int32)[:, 0] <= _MAX_INLINE_BYTES


def _views_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).ravel().view(np.uint16) != 0


def _assign_views(table: np.ndarray, indices: np.ndarray, views: np.ndarray) -> None:
    """Assign `table[indices] = views`, copying each view as a single 16-byte element."""
    table.view("V16").put(indices, views.view("V16"))
