from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hitloom.llm import queries
from hitloom.llm.pigeonhole import (
    allocate_thresholds,
    find_near_duplicate_edges,
    plan_search,
)
from hitloom.llm.simhash import drop_near_duplicates
from hitloom.sources.datasets import load
from tests.comparing import rows_of
from tests.llm.corpus import sort_rows, lower_ascii, read_rows, split_words


def compute_expected_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def find_near_pairs_brute_force(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_skewed_fingerprints() -> list[int]:
    """Generate a dense cluster, a long chain and a group sharing its low 24 bits, plus near-duplicates of some of each."""
    rng = Random(0)

    def flip_random_bits(fingerprint: int, count: int, bit_width: int = 64) -> int:
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), count)
        )

    centre, fingerprints = rng.getrandbits(64), [rng.getrandbits(64)]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], 2))
    fingerprints += [
        flip_random_bits(centre, rng.randint(0, 5), 20) for _ in range(200)
    ]
    fingerprints += [rng.getrandbits(40) << 24 for _ in range(600)]
    fingerprints += [
        flip_random_bits(fingerprint, rng.randint(1, 4))
        for fingerprint in fingerprints[::3]
    ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


def test_query_matches_brute_force(spark, any_corpus):
    rows = [
        (doc_id, compute_expected_fingerprint(text))
        for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = find_connected_components(
        fingerprints, find_near_pairs_brute_force(fingerprints, 2)
    )
    canonical_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(sort_rows(rows))
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_ids[components[fingerprint]])
        for doc_id, fingerprint in rows
    ]
    assert rows_of(queries.simhash_dedup(spark, any_corpus)) == sort_rows(expected)


@pytest.mark.parametrize(("distance", "max_bucket"), [(1, 512), (2, 20), (3, 100)])
def test_components_match_brute_force_on_skewed_fingerprints(
    spark, distance, max_bucket
):
    fingerprints = generate_skewed_fingerprints()
    edges = rows_of(
        find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            distance,
            max_bucket,
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_pairs_brute_force(fingerprints, distance)
    )


def test_probes_skip_partition_with_correlated_bits(spark):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 2_000)
    fingerprints[::2] <<= 22
    plan = plan_search(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        len(fingerprints),
        2,
    )
    assert sorted(plan.partitions[0]) == list(range(22))
    hot_key_thresholds, rare_key_thresholds = plan.thresholds(
        np.array([0xABCDEF0123 << 24, 0x1234_5678_9ABC_DEF1], np.uint64)
    ).T.tolist()
    assert (hot_key_thresholds[0], sorted(hot_key_thresholds), rare_key_thresholds) == (
        -1,
        [-1, 0, 1],
        [0, 0, 0],
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    expected = [
        min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, column].sum(),
        )
        for column in range(50)
    ]
    assert (allocate_thresholds(costs).T + 1).tolist() == list(map(list, expected))


def test_dedup_keeps_one_full_row_per_group_and_shuffles_texts_once(
    spark, awkward_corpus, no_broadcasts, capsys
):
    docs_df = load(spark, awkward_corpus, "documents")
    first_row_by_fingerprint = {
        compute_expected_fingerprint(row[1]): row for row in reversed(rows_of(docs_df))
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df) == sort_rows(
        list(first_row_by_fingerprint.values())
    )
    deduplicated_df.select("text").explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    )  # One shuffle for the texts and one for the rows to keep.
