"""Byte-pair encoding (BPE) merges, vectorized across many words."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from hitloom.llm.arrays import sizes_to_offsets, runs

# Sentinel that pads both sides of every word and never merges.
_GAP = -1
_WORDS_AT_ONCE, _SHIFT_STEP = 4_096, 7


class BpeMergeTable:
    """Lookup table of BPE merge ranks. Ranks are negative, ascending to -1, and 0 means no merge.

    The table has a row per left id and a column per right id. Because it is sparse, it is compressed by row
    displacement: the rows share one array, each shifted until its entries land in free slots.
    """

    def __init__(self, ids: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._results = np.array(
            [ids[left + right] for left, right in merges], np.int64
        )
        # If a pair is listed twice, the later rank takes precedence.
        rows = defaultdict(dict)
        for rank, (left, right) in enumerate(merges, -len(merges)):
            rows[ids[left]][ids[right]] = rank

        self._shifts, slots, shift = np.zeros(max(ids.values()) + 2, np.int64), {}, 0
        for left, row in sorted(rows.items(), key=lambda item: len(item[1])):
            while not slots.keys().isdisjoint(shift + right for right in row):
                shift += _SHIFT_STEP
            self._shifts[left] = shift
            slots.update((shift + right, (left, rank)) for right, rank in row.items())
        table = np.zeros((shift + len(self._shifts), 2), np.int32)
        table[list(slots)] = np.reshape(list(slots.values()), (-1, 2))
        self._lefts, self._ranks = table.T.copy()

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words, leftmost lowest-ranked pair first. Return their ids and new sizes.

        Words of similar size are batched as the columns of a matrix small enough to fit in the CPU cache.
        """
        starts = sizes_to_offsets(sizes + 1)
        padded = np.insert(symbols, np.cumsum(sizes), _GAP)
        size_order = np.argsort(sizes)
        merged_sizes = np.zeros_like(sizes)
        for word_indices in (
            size_order[part] for part in runs(len(sizes), _WORDS_AT_ONCE)
        ):
            positions = starts[word_indices] + np.minimum(
                np.arange(-1, sizes[word_indices[-1]] + 1)[:, None], sizes[word_indices]
            )
            padded[positions] = merged = self._merge_columns(padded.take(positions))
            merged_sizes[word_indices] = np.count_nonzero(merged != _GAP, axis=0)
        return padded.compress(padded != _GAP), merged_sizes

    def _merge_columns(self, words: np.ndarray) -> np.ndarray:
        """Merge each column as a doubly linked list. A merge unlinks its right symbol and leaves a gap, so nothing moves."""
        ids = words.astype(np.int64).ravel()
        positions = np.arange(words.size)
        width = words.shape[1]
        prev_links = positions - width
        next_links = positions + width
        keys = np.zeros_like(ids)
        keys[width:-width] = self._keys(
            ids[width:-width], ids[2 * width :], positions[width:-width]
        )
        while len(
            best_keys := (min_keys := keys.reshape(words.shape).min(axis=0)).compress(
                min_keys < 0
            )
        ):
            left = best_keys & 0xFFFF_FFFF
            merged_ids = self._results.take(best_keys >> 32)
            previous = prev_links.take(left)
            right = next_links.take(left)
            following = next_links.take(right)
            ids[left], ids[right], keys[right] = merged_ids, _GAP, 0
            next_links[left], prev_links[following] = following, left
            keys[previous] = self._keys(ids.take(previous), merged_ids, previous)
            keys[left] = self._keys(merged_ids, ids.take(following), left)
        return ids.reshape(words.shape)

    def _keys(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Pack each pair's rank and position into one integer, so the minimum is the leftmost lowest-ranked pair."""
        slots = self._shifts.take(left) + right
        ranks = self._ranks.take(slots) * (self._lefts.take(slots) == left)
        return ranks.astype(np.int64) << 32 | positions
