"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted by
the same small offset to both land in the set. Only the short anchors that start at these positions are
hashed, yet two identical windows always share one. Anchors that occur more than once are then extended
to their surrounding windows, and only those windows are compared.

Documents are partitioned into blocks and hashes into buckets, both of bounded size. Each block sends
each bucket one row listing its distinct hashes, and receives the duplicated ones in reply. A passage
that occurs in a third of all documents therefore costs one entry per block, and document pairs are
never generated. The texts are shuffled once, and all three passes reuse that shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hitloom.llm.arrays import (
    to_utf8_bytes,
    flatten_lists,
    build_list_array,
    sizes_to_offsets,
    ranges,
    mix64,
)
from hitloom.llm.tasks import DOC_ID_EXPR, TEXT_EXPR

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Odd multipliers for two independent polynomial hashes.
_KEY_BASE = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_BASE = np.uint64(0xD1B54A32D192ED03)

_ANCHORS_SCHEMA = "block INT, bucket INT, anchors ARRAY<INT>"
_WINDOWS_SCHEMA = (
    "block INT, bucket INT, windows ARRAY<BIGINT>, first_ids ARRAY<BIGINT>"
)
_RESULT_SCHEMA = "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the remaining `text` with its original whitespace, `n_words`,
    `n_removed` and the `removed` spans as word offsets, end exclusive. Windows are matched on the original input.

    Rows with the same id, including duplicate rows, are not deduplicated against each other. Rows with a
    null id are left unchanged and cause no removals elsewhere. A null text is returned as an empty string.

    Each task holds one block of about `block_bytes` of text and needs roughly 25 times that in memory; larger
    blocks mean fewer rows to shuffle. Windows are considered equal if their 64-bit hashes match within a bucket
    chosen by a second hash. The false positive rate, about 1e-13 per window, therefore stays constant as
    the corpus grows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.selectExpr(DOC_ID_EXPR, f"{TEXT_EXPR} AS text")
    [[total_bytes]] = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").collect()
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    search = _DuplicateWindowSearch(
        window,
        max(period for period in DIFFERENCE_COVERS if 2 * period <= window + 1),
        num_blocks,
    )
    blocks = texts.selectExpr(
        "*", f"CAST(pmod(xxhash64(doc_id, text), {num_blocks}) AS INT) AS block"
    ).groupBy("block")

    anchors = blocks.applyInArrow(
        lambda rows: search.list_anchors(rows), _ANCHORS_SCHEMA
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _ANCHORS_SCHEMA
    )
    windows = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        lambda rows, replies: search.list_windows(rows, replies),
        f"{_WINDOWS_SCHEMA}, in_several ARRAY<BOOLEAN>",
    )
    repeated_windows = windows.groupBy("bucket").applyInArrow(
        _find_repeated_windows, _WINDOWS_SCHEMA
    )
    replies_by_block = shared_anchors.unionByName(
        repeated_windows, allowMissingColumns=True
    ).groupBy("block")
    return blocks.cogroup(replies_by_block).applyInArrow(
        lambda rows, replies: search.cut(rows, replies), _RESULT_SCHEMA
    )


class _DocumentBlock:
    """A block of documents with their words indexed consecutively. Each array has one entry per document or per word."""

    def __init__(self, rows: pa.Table):
        self.texts = to_utf8_bytes(rows["text"])
        self.doc_ids = np.asarray(rows["doc_id"].fill_null(0))
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in self.texts])
        data = np.frombuffer(b" ".join([b"", *self.texts, b" " * 8]), np.uint8)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).astype(np.int32) + 1)
            .reshape(-1, 2)
            .T
        )
        self.word_starts = starts
        self.hashes = _hash_words(data, starts, ends - starts)

        self.n_words = np.diff(np.searchsorted(starts, self.text_starts))
        self.owners = np.repeat(
            np.arange(len(self.texts), dtype=np.int32), self.n_words
        )
        self.places = ranges(0, self.n_words).astype(np.int32)
        n_searchable_words = np.where(
            rows["doc_id"].is_valid(), self.n_words, 0
        ).astype(np.int32)
        self.words_left = np.repeat(n_searchable_words, self.n_words) - self.places

    def hash_runs(self, starts: np.ndarray, length: int, base: np.uint64) -> np.ndarray:
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            ngram_hashes *= base
            ngram_hashes += self.hashes[offset:][starts]
        return ngram_hashes

    def without(self, first_words: np.ndarray, last_words: np.ndarray) -> list[bytes]:
        """Return the texts without the inclusive spans `first_words` to `last_words` and their trailing whitespace."""
        doc_indices = self.owners[first_words]
        next_word_starts = np.append(self.word_starts, self.text_starts[-1])[
            last_words + 1
        ]
        byte_ranges = (
            np.column_stack([self.word_starts[first_words], next_word_starts])
            - self.text_starts[doc_indices, None]
        )
        remaining_texts = []
        for text, bounds in zip(
            self.texts,
            build_list_array(
                doc_indices.repeat(2), byte_ranges.ravel(), len(self.texts)
            ).to_pylist(),
        ):
            remaining_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
                )
            )
        return remaining_texts


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all words in vectorized 8-byte chunks. `data` must have seven bytes of padding after the last word."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & masks[np.minimum(bytes_left, 8)])
            + bytes_left.astype(np.uint64) * _KEY_BASE
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes


@dataclass(frozen=True)
class _DuplicateWindowSearch:
    """The per-block logic for each of the three passes."""

    window: int
    period: int
    buckets: int

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor once, or twice if it is repeated within the block."""
        anchor_keys = np.sort(self._anchors(_DocumentBlock(rows))[1])
        anchor_keys = np.concatenate(
            [anchor_keys[:2], anchor_keys[2:][anchor_keys[2:] != anchor_keys[:-2]]]
        )
        return _build_bucket_messages(
            rows, anchor_keys >> 32, anchors=anchor_keys.astype(np.int32)
        )

    def list_windows(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """Emit each distinct window around a shared anchor, with the smallest document id that contains it in this block."""
        block = _DocumentBlock(rows)
        starts, keys = self._extend(block, replies)
        buckets = (
            block.hash_runs(starts, self.window, _BUCKET_BASE) >> 32
        ) % self.buckets
        candidates = pa.table(
            {
                "bucket": buckets.astype(np.int32),
                "key": keys,
                "id": block.doc_ids[block.owners[starts]],
            }
        )
        distinct_windows = candidates.group_by(
            ["bucket", "key"], use_threads=False
        ).aggregate([("id", "min"), ("id", "max")])
        buckets, keys, min_ids, max_ids = map(
            np.asarray, distinct_windows.sort_by("bucket").columns
        )
        return _build_bucket_messages(
            rows, buckets, windows=keys, first_ids=min_ids, in_several=min_ids < max_ids
        )

    def cut(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        starts, keys = self._extend(block, replies)
        reply_indices = pc.index_in(
            keys, pa.array(flatten_lists(replies["windows"]), pa.int64())
        )
        starts = starts[reply_indices.is_valid()]
        min_ids = flatten_lists(replies["first_ids"])[
            reply_indices.drop_null().to_numpy()
        ]
        starts = starts[block.doc_ids[block.owners[starts]] > min_ids]

        # Merge overlapping or adjacent windows within a document into one span.
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (np.diff(starts) > self.window) | (
            np.diff(block.owners[starts]) > 0
        )
        first_words = starts[is_span_start]
        last_words = starts[np.roll(is_span_start, -1)] + self.window - 1
        doc_indices = block.owners[first_words]
        spans = pa.StructArray.from_arrays(
            [block.places[first_words], block.places[last_words] + 1], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text": pa.array(block.without(first_words, last_words), pa.string()),
                "n_words": block.n_words,
                "n_removed": np.bincount(
                    doc_indices, last_words + 1 - first_words, len(rows)
                ).astype(np.int64),
                "removed": build_list_array(doc_indices, spans, len(rows)),
            }
        )

    def _anchors(self, block: _DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors' start positions and keys. A key is the bucket followed by 32 more bits of the hash."""
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = np.flatnonzero(
            in_cover[block.places % self.period] & (block.words_left >= anchor_length)
        )
        return starts, (
            block.hash_runs(starts, anchor_length, _KEY_BASE) % (self.buckets << 32)
        ).astype(np.int64)

    def _extend(
        self, block: _DocumentBlock, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows that contain a shared anchor."""
        buckets = np.asarray(
            replies["bucket"].take(pc.list_parent_indices(replies["anchors"])), np.int64
        )
        shared_keys = buckets << 32 | flatten_lists(replies["anchors"]).astype(
            np.uint32
        )
        starts, anchor_keys = self._anchors(block)
        starts = starts[pc.is_in(anchor_keys, pa.array(shared_keys))]
        is_candidate = np.zeros(len(block.places), bool)
        for offset in range(self.period):
            is_candidate[np.maximum(starts - offset, 0)] = True
        starts = np.flatnonzero(is_candidate & (block.words_left >= self.window))
        return starts, block.hash_runs(starts, self.window, _KEY_BASE).view(np.int64)


def _build_bucket_messages(
    rows: pa.Table, buckets: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    """Build one message per bucket for the block containing `rows`. The entries must be sorted by bucket."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    list_columns = {
        name: pa.ListArray.from_arrays([*starts, len(buckets)], values)
        for name, values in entries.items()
    }
    block_ids = pa.repeat(rows["block"][0], len(starts))
    return pa.table(
        {"block": block_ids, "bucket": buckets[starts].astype(np.int32), **list_columns}
    )


def _find_shared_anchors(messages: pa.Table) -> pa.Table:
    anchors = flatten_lists(messages["anchors"])
    return _build_replies(
        messages, pd.Series(anchors).duplicated(keep=False).to_numpy(), anchors=anchors
    )


def _find_repeated_windows(messages: pa.Table) -> pa.Table:
    """Return each window's smallest document id to the blocks where it also occurs under a larger id."""
    windows = flatten_lists(messages["windows"])
    block_min_ids = flatten_lists(messages["first_ids"])
    min_ids = (
        pd.Series(block_min_ids)
        .groupby(windows, sort=False)
        .transform("min")
        .to_numpy()
    )
    return _build_replies(
        messages,
        (block_min_ids > min_ids) | flatten_lists(messages["in_several"]),
        windows=windows,
        first_ids=min_ids,
    )


def _build_replies(
    messages: pa.Table, mask: np.ndarray, **entries: np.ndarray
) -> pa.Table:
    """Build replies that route the entries selected by `mask` back to their source blocks."""
    message_indices = np.asarray(pc.list_parent_indices(messages[next(iter(entries))]))[
        mask
    ]
    list_columns = {
        name: build_list_array(message_indices, values[mask], len(messages))
        for name, values in entries.items()
    }
    return pa.table(
        {"block": messages["block"], "bucket": messages["bucket"], **list_columns}
    ).take(pd.unique(message_indices))
