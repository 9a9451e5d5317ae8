import numpy as np
import pyarrow as pa
import pytest

from hitloom.llm import best_match
from hitloom.llm.bm25 import (
    CorpusStatistics,
    InvertedIndex,
    build_term_bags,
    build_postings,
)
from hitloom.llm.neighbours import (
    _group_by_tile,
    best_neighbours,
    deserialize_bags,
    serialize_bags,
    compute_tree_paths,
)
from hitloom.llm.tasks import broadcast_model
from hitloom.operators.joins import lookup_join
from tests.comparing import rows_of


def test_neighbours_match_single_index_search(spark, monkeypatch):
    monkeypatch.setattr("hitloom.llm.neighbours._BLOCK_QUERIES", 700)
    rng = np.random.default_rng(0)
    documents = [
        np.append(rng.zipf(1.2, rng.integers(60)) % 900, 900).astype(np.uint16)
        for _ in range(2_000)
    ]
    frequencies = np.bincount(build_postings(documents, 901)[0])
    statistics = CorpusStatistics.of(
        frequencies, len(documents), sum(map(len, documents))
    )
    index = InvertedIndex(documents, statistics)
    expected = []
    for doc_idx in range(len(documents)):
        scores = index.scores(index.query_for(doc_idx, 24))
        scores[doc_idx] = 0
        expected.append((doc_idx, scores.argmax()))

    texts_df = spark.createDataFrame(
        pa.table({"content": range(2_000), "ids": [ids.tobytes() for ids in documents]})
    )
    assert (
        rows_of(
            best_neighbours(
                texts_df.union(texts_df),
                np.dtype(np.uint16),
                broadcast_model(spark, statistics),
                24,
            )
        )
        == expected
    )


def test_search_uses_serialized_bags_without_token_ids(spark):
    documents = [
        np.array(ids, np.uint16) for ids in ([1, 0, 1], [2, 3], [0, 1], [3, 3, 2], [4])
    ]
    statistics = broadcast_model(
        spark, CorpusStatistics.of(np.array([2, 2, 2, 2, 1]), 5, 11)
    )
    bags = serialize_bags(
        pa.array([ids.tobytes() for ids in documents]), np.dtype(np.uint16)
    )
    texts_df = spark.createDataFrame(pa.table({"content": range(5), "bag": bags}))
    neighbours_df = best_neighbours(texts_df, np.dtype(np.uint16), statistics, 24)
    assert rows_of(neighbours_df) == [(0, 2), (1, 3), (2, 0), (3, 1), (4, 4)]


@pytest.mark.parametrize("dtype", [np.uint16, np.uint32])
def test_bag_serialization_round_trips_any_term_and_frequency(dtype):
    documents = [
        np.array(ids, dtype)
        for ids in ([7], [7, 7], [9, 7, 9], [9] * 70_000, [np.iinfo(dtype).max, 0])
    ]
    bags = deserialize_bags(
        serialize_bags(pa.array([ids.tobytes() for ids in documents]), np.dtype(dtype))
    )
    for bag, ids in zip(bags, documents, strict=True):
        assert np.array_equal(bag, np.unique(ids, return_counts=True))


def test_tree_paths_are_rooted_at_smallest_node_in_cycle(spark):
    edges = {1: 2, 2: 3, 3: 1, 0: 2, 5: 5, 10: 11} | {
        node: node - 1 for node in range(11, 20)
    }
    paths_df = compute_tree_paths(
        spark.createDataFrame(
            pa.table({"content": list(edges), "neighbour": list(edges.values())})
        )
    )
    chain_paths = {node: list(range(10, node + 1)) for node in range(10, 20)}
    assert (
        dict(paths_df.collect())
        == {1: [1], 3: [1, 3], 2: [1, 3, 2], 0: [1, 3, 2, 0], 5: [5]} | chain_paths
    )


def test_leaf_nodes_are_joined_only_once(spark, monkeypatch):
    chain_edges = {node: max(node - 1, 0) for node in range(9)}
    join_row_counts = []
    edges = chain_edges | {node: node % 9 for node in range(9, 500)}

    def spy_lookup_join(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return lookup_join(df, *args, **kwargs)

    monkeypatch.setattr("hitloom.llm.neighbours.lookup_join", spy_lookup_join)
    paths_df = compute_tree_paths(
        spark.createDataFrame(
            pa.table({"content": list(edges), "neighbour": list(edges.values())})
        )
    )
    assert dict(paths_df.collect()) == {
        node: [*range(edges[node] + 1), node] for node in edges
    } | {0: [0]}
    assert sum(join_row_counts) <= len(edges) + 4 * len(chain_edges)


def test_each_tile_gets_its_own_partition(spark):
    tiles = _group_by_tile(
        spark.range(100).selectExpr("id AS content", "X'00' AS terms"),
        3,
        4,
        "own * 4 + other",
    )
    assert len(set(rows_of(tiles.count(), "spark_partition_id()"))) == 12


@pytest.mark.parametrize("query_terms", [1, 24, 300])
def test_skips_disjoint_vocabularies_without_changing_matches(monkeypatch, query_terms):
    rng = np.random.default_rng(0)
    documents = [
        rng.zipf(1.2, rng.integers(1, 200)) % 500 + doc_idx % 4 * 500
        for doc_idx in range(4_000)
    ]
    documents = [
        np.array(ids, np.uint16) for ids in documents + 2 * documents[:100] + [[2_000]]
    ]
    frequencies = np.bincount(build_postings(documents, 2_001)[0])
    statistics = CorpusStatistics.of(
        frequencies, len(documents), sum(map(len, documents))
    )
    index = InvertedIndex(documents, statistics)
    expected = []
    for doc_idx in range(len(documents)):
        scores = index.scores(index.query_for(doc_idx, query_terms))
        scores[doc_idx] = 0
        expected.append((scores.argmax() if scores.any() else -1, scores.max()))

    original_sum_lines = best_match._sum_lines
    score_counts = []

    def spy_sum_lines(table: np.ndarray, terms: np.ndarray) -> np.ndarray:
        score_counts.append(len(terms) * table.shape[1])
        return original_sum_lines(table, terms)

    monkeypatch.setattr(best_match, "_sum_lines", spy_sum_lines)
    terms = np.array([statistics.query_for(ids, query_terms) for ids in documents])
    bags = [np.array(np.unique(ids, return_counts=True)) for ids in documents]
    assert (
        list(
            zip(
                *best_match.find_best_matches(
                    terms, np.arange(len(bags)), bags, statistics
                )
            )
        )
        == expected
    )
    assert sum(score_counts) < len(documents) ** 2 / 2


@pytest.mark.parametrize("query_terms", [1, 24, 31, 32])
@pytest.mark.parametrize("term_count", [2, 30])
def test_returns_first_top_scoring_match_among_near_ties(query_terms, term_count):
    rng = np.random.default_rng(0)
    documents = [
        rng.integers(term_count, size=rng.integers(1, 120), dtype=np.uint16)
        for _ in range(1_000)
    ]
    frequencies = np.bincount(build_postings(documents, term_count)[0], minlength=100)
    statistics = CorpusStatistics.of(
        frequencies, len(documents), sum(map(len, documents))
    )
    index = InvertedIndex(documents, statistics)
    expected = []
    for doc_idx in range(len(documents)):
        scores = index.scores(index.query_for(doc_idx, query_terms))
        scores[doc_idx] = 0
        expected.append((scores.argmax(), scores.max()))

    bags = [np.array(np.unique(ids, return_counts=True)) for ids in documents]
    terms = statistics.queries_for(bags, query_terms)
    assert (
        list(
            zip(
                *best_match.find_best_matches(
                    terms, np.arange(len(bags)), bags, statistics
                )
            )
        )
        == expected
    )


def run_search_and_brute_force(
    documents: list[np.ndarray], term_count: int, query_terms: int
) -> tuple[list, list]:
    """Return each document's best match and score from both the tile search and brute-force pairwise scoring."""
    frequencies = np.bincount(
        build_postings(documents, term_count)[0], minlength=term_count
    )
    statistics = CorpusStatistics.of(
        frequencies, len(documents), sum(map(len, documents))
    )
    bags = build_term_bags(documents)
    index = InvertedIndex(documents, statistics)
    terms = statistics.queries_for(bags, query_terms)
    expected = []
    for doc_idx, query in enumerate(terms):
        scores = index.scores(query[query < term_count])
        scores[doc_idx] = 0
        expected.append((scores.argmax() if scores.any() else -1, scores.max()))
    return (
        list(
            zip(
                *best_match.find_best_matches(
                    terms, np.arange(len(bags)), bags, statistics
                )
            )
        ),
        expected,
    )


def test_pooling_prunes_shared_vocabulary_documents_without_changing_matches(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    original_sum_lines = best_match._sum_lines
    score_counts = []
    documents = [
        rng.integers(800, size=rng.integers(1, 120), dtype=np.uint16)
        for _ in range(8_000)
    ]

    def spy_sum_lines(table: np.ndarray, terms: np.ndarray) -> np.ndarray:
        score_counts.append(len(terms) * table.shape[1])
        return original_sum_lines(table, terms)

    monkeypatch.setattr(best_match, "_sum_lines", spy_sum_lines)
    actual, expected = run_search_and_brute_force(documents, 800, 24)
    assert actual == expected
    assert sum(score_counts) < 0.75 * len(documents) ** 2


@pytest.mark.parametrize("query_terms", [1, 24, 32])
@pytest.mark.parametrize("lines_per_query", [0, 10_000])
@pytest.mark.parametrize("pool_size", [1, 2, 8, 32])
def test_matches_are_independent_of_pool_size_and_rounding(
    monkeypatch, pool_size, lines_per_query, query_terms
):
    monkeypatch.setattr(best_match, "_POOL_SIZES", (pool_size,) * 6)
    monkeypatch.setattr(best_match, "_LINES_PER_QUERY", lines_per_query)
    rng = np.random.default_rng(0)
    documents = [rng.zipf(1.2, rng.integers(1, 200)) % 500 for _ in range(1_000)]
    near_duplicates = [[*range(500, 540), 540 + doc_idx % 50] for doc_idx in range(400)]
    documents = [
        np.array(ids, np.uint16)
        for ids in near_duplicates[:200]
        + documents
        + near_duplicates[200:]
        + documents[:50]
        + [[599]]
    ]
    actual, expected = run_search_and_brute_force(documents, 600, query_terms)
    assert actual == expected


def test_documents_sharing_a_passage_are_pruned_before_double_precision_scoring(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    original_score_all = best_match._BestMatchSearch._score_all
    query_counts = []
    shared_passage_docs = [
        np.append(np.arange(24), np.full(rng.integers(60), 24)) for _ in range(1_000)
    ]
    other_docs = [np.append(rng.integers(25, 60, size=200), 24) for _ in range(2_000)]

    def spy_score_all(
        search, chunk, part: slice, queries: np.ndarray, lines: np.ndarray
    ) -> None:
        query_counts.append(len(queries))
        original_score_all(search, chunk, part, queries, lines)

    monkeypatch.setattr(best_match._BestMatchSearch, "_score_all", spy_score_all)
    actual, expected = run_search_and_brute_force(
        [ids.astype(np.uint16) for ids in shared_passage_docs + other_docs], 60, 24
    )
    assert actual == expected
    assert sum(query_counts) < len(shared_passage_docs) / 10
