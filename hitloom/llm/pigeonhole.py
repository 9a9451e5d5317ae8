"""Link 64-bit fingerprints within a small Hamming distance, by the generalised pigeonhole principle (Qin et al. 2018).

Split the bits into partitions and give each a threshold of -1 or more. If the thresholds, each plus
one, sum to more than the distance, then two near-duplicate fingerprints are within the threshold in some
partition. Every fingerprint is indexed by its bits in each partition, and probes with the thresholds
that minimize its estimated cost. A fingerprint that falls in a skewed bucket of one partition therefore
searches the other partitions more widely.

A bucket that is still skewed is split by the same principle on its remaining bits, until every probe has
a bounded number of candidates. No link is lost, and no group needs an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.arrays import ranges, mix64, slice_by_size
from hitloom.llm.tasks import broadcast_model, sum_vectors
from hitloom.scratch import materialize

FINGERPRINT_BITS = 64

_HISTOGRAM_BITS = 11
# Shuffling one more probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_ROWS_PER_TASK = 100_000
_CANDIDATE_BATCH_SIZE = 1 << 20
_ENTRY_SCHEMA = "mask BIGINT, key BIGINT, fingerprint BIGINT, probing BOOLEAN"


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must be materialized and unique on `fingerprint`. Verified pairs are reduced locally to a
    spanning forest, so a dense cluster produces about as many edges as it has members.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    count = fingerprints.count()
    num_tasks = 1 + count // _ROWS_PER_TASK
    fingerprints = fingerprints.select("fingerprint").coalesce(num_tasks)
    plan = broadcast_model(
        fingerprints.sparkSession, plan_search(fingerprints, count, max_distance)
    )
    entries = fingerprints.mapInArrow(
        lambda batches: plan.value.entries(batches), _ENTRY_SCHEMA
    )
    entries = _split_skewed_buckets(
        materialize(entries, "probes"), max_distance, max_bucket
    )
    groups = entries.groupBy(
        F.expr(f"pmod(xxhash64(mask, key), {1 + entries.count() // _ROWS_PER_TASK})")
    )
    return groups.applyInArrow(
        lambda group: _verify_candidates(group, max_distance), "a BIGINT, b BIGINT"
    )


def plan_search(fingerprints: DataFrame, count: int, max_distance: int) -> SearchPlan:
    """Choose the bit partitions and compute their histograms, using all fingerprints for both."""

    def count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = _to_bit_matrix(_as_uint64(batch["fingerprint"])).astype(np.float64)
        return (bits.T @ bits).ravel()

    joint_probs = sum_vectors(
        fingerprints, count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    partitions = group_correlated_bits(
        np.abs(covariance / np.outer(stddev, stddev)), max_distance + 1
    )
    sections = [
        section
        for partition in partitions
        for section in _split_into_sections(partition)
    ]

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        bits = _to_bit_matrix(_as_uint64(batch["fingerprint"]))
        return np.concatenate(
            [
                np.bincount(_section_values(bits, s), minlength=1 << _HISTOGRAM_BITS)
                for s in sections
            ]
        )

    histograms = sum_vectors(
        fingerprints, count_values, len(sections) << _HISTOGRAM_BITS
    ) / max(count, 1)
    fractions = {
        section: _fractions_by_distance(histogram, len(section), max_distance)
        for section, histogram in zip(sections, histograms.reshape(len(sections), -1))
    }
    return SearchPlan(partitions, fractions, count, max_distance)


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[tuple[int, ...]]:
    """Build `num_partitions` equal-sized partitions, greedily adding the bit most correlated with those chosen.

    This concentrates the skew in a few partitions, which the threshold allocation can then avoid.
    """
    correlation = correlation - np.diag(correlation.diagonal())
    free_bits = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(np.arange(FINGERPRINT_BITS), num_partitions)):
        chosen = []
        while len(chosen) < size:
            chosen.append(
                free_bits.pop(
                    correlation[np.ix_(free_bits, chosen or free_bits)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(chosen))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, indexed by [partition, fingerprint].

    `costs[p, u, f]` is the cost of threshold u - 1 in partition p for fingerprint f. The chosen values of u must
    sum to the largest possible u, which is the distance plus one.
    """
    _, num_choices, count = costs.shape
    min_costs = np.full((num_choices, count), np.inf)
    backpointers = []
    min_costs[0] = 0
    for partition_costs in costs:
        option_costs = np.full((num_choices, num_choices, count), np.inf)
        for units in range(num_choices):
            option_costs[units, units:] = (
                min_costs[: num_choices - units] + partition_costs[units]
            )
        backpointers.append(option_costs.argmin(axis=0))
        min_costs = option_costs.min(axis=0)

    remaining = np.full(count, num_choices - 1)
    thresholds = []
    for best_units in reversed(backpointers):
        units = best_units[remaining, np.arange(count)]
        thresholds.insert(0, units - 1)
        remaining -= units
    return np.array(thresholds)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and the statistics used to estimate candidate counts.

    Attributes:
        shares: For each section of a partition, the fraction of all fingerprints at each [distance, value].
    """

    partitions: Sequence[tuple[int, ...]]
    shares: dict[tuple[int, ...], np.ndarray]
    count: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = _to_bit_matrix(fingerprints)
        return allocate_thresholds(
            np.array([self._costs(bits, partition) for partition in self.partitions])
        )

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index entry in every partition, and a probe for every key within its thresholds."""
        for batch in batches:
            fingerprints = _as_uint64(batch["fingerprint"])
            for partition, thresholds in zip(
                self.partitions, self.thresholds(fingerprints)
            ):
                mask = _bits_to_mask(partition)
                yield _build_entry_batch(
                    mask, fingerprints & mask, fingerprints, probing=False
                )
                for distance in range(thresholds.max() + 1):
                    queries = fingerprints[thresholds >= distance]
                    flip_masks = _bit_flip_masks(partition, distance)
                    keys = ((queries & mask)[:, None] ^ flip_masks).ravel()
                    yield _build_entry_batch(
                        mask, keys, queries.repeat(len(flip_masks)), probing=True
                    )

    def _costs(self, bits: np.ndarray, partition: tuple[int, ...]) -> np.ndarray:
        """Estimate the probe and candidate cost of each threshold from -1, assuming independent sections."""
        distances = range(self.max_distance + 1)
        distance_probs = np.eye(len(distances), 1)
        for section in _split_into_sections(partition):
            section_probs = self.shares[section][:, _section_values(bits, section)]
            distance_probs = np.array(
                [
                    sum(distance_probs[d - k] * section_probs[k] for k in range(d + 1))
                    for d in distances
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(partition), distance)] for distance in distances]
        )
        return np.vstack(
            [
                np.zeros(len(bits)),
                np.cumsum(
                    self.count * distance_probs + _PROBE_COST * probe_counts, axis=0
                ),
            ]
        )


def _split_skewed_buckets(
    entries: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Re-index the entries of skewed buckets under longer keys.

    The bits outside a key are split into `max_distance + 1` slices, so near duplicates match exactly on at
    least one slice. Keys grow with each iteration, and a bucket with too few bits left to split is necessarily small.
    """
    spark = entries.sparkSession
    bucket_cols = ["mask", "key"]
    slice_count = max_distance + 1
    finished_entries = []
    while True:
        bucket_sizes = (
            entries.where(f"NOT probing AND bit_count(~mask) >= {slice_count}")
            .groupBy(*bucket_cols)
            .count()
        )
        skewed_buckets = materialize(
            bucket_sizes.where(f"count > {max_bucket:d}").drop("count"), "crowded"
        )
        masks = [mask for [mask] in skewed_buckets.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, finished_entries, entries)
        finished_entries.append(entries.join(skewed_buckets, bucket_cols, "left_anti"))
        mask_slices = [
            (mask, part)
            for mask in masks
            for part in _partition_free_bits(mask, slice_count)
        ]
        slices_df = F.broadcast(
            spark.createDataFrame(
                pa.table(list(zip(*mask_slices)), names=["mask", "part"])
            )
        )
        rekeyed = (
            entries.join(skewed_buckets, bucket_cols, "left_semi")
            .join(slices_df, "mask")
            .selectExpr(
                "mask | part AS mask",
                "key | (fingerprint & part) AS key",
                "fingerprint",
                "probing",
            )
        )
        entries = materialize(rekeyed, "probes")


def _partition_free_bits(mask: int, slice_count: int) -> list[int]:
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
    return [
        int(_bits_to_mask(free_bits[offset::slice_count]).view(np.int64))
        for offset in range(slice_count)
    ]


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the fingerprints in its bucket. Bucket hash collisions only add candidates."""
    buckets = mix64(_as_uint64(entries["mask"])) ^ _as_uint64(entries["key"])
    fingerprints = _as_uint64(entries["fingerprint"])
    probing = np.asarray(entries["probing"])
    order = np.argsort(buckets[~probing])
    indexed_buckets = buckets[~probing][order]
    indexed = fingerprints[~probing][order]
    queries = fingerprints[probing]
    starts = np.searchsorted(indexed_buckets, buckets[probing])
    sizes = np.searchsorted(indexed_buckets, buckets[probing], "right") - starts

    nodes = np.unique(fingerprints)
    roots = np.arange(len(nodes))
    for part in slice_by_size(sizes, _CANDIDATE_BATCH_SIZE):
        a = indexed[ranges(starts[part], sizes[part])]
        b = queries[part].repeat(sizes[part])
        is_match = (a < b) & (np.bitwise_count(a ^ b) <= max_distance)
        roots = _union_components(
            roots,
            np.searchsorted(nodes, a[is_match]),
            np.searchsorted(nodes, b[is_match]),
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {
            "a": nodes[roots[non_roots]].view(np.int64),
            "b": nodes[non_roots].view(np.int64),
        }
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components at both ends of each edge and return every node's root."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_entry_batch(
    mask: np.uint64, keys: np.ndarray, fingerprints: np.ndarray, probing: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "mask": np.full(len(keys), mask).view(np.int64),
            "key": keys.view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
            "probing": np.full(len(keys), probing),
        }
    )


def _fractions_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width, dtype=np.uint64)[:, None]
    return np.array(
        [
            histogram[values ^ _bit_flip_masks(range(width), d)].sum(axis=1)
            for d in range(max_distance + 1)
        ]
    )


def _split_into_sections(partition: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        partition[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(partition), _HISTOGRAM_BITS)
    ]


def _bit_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    return np.array(
        [_bits_to_mask(flipped_bits) for flipped_bits in combinations(bits, num_flips)],
        np.uint64,
    )


def _bits_to_mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _section_values(bits: np.ndarray, section: tuple[int, ...]) -> np.ndarray:
    return bits[:, section] @ (1 << np.arange(len(section)))


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column).view(np.uint64)
