import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hitloom.llm import queries
from hitloom.llm.vector_search import (
    VerticalVectors,
    prune_candidate_pairs,
    top_k_by_inner_product,
)
from tests.comparing import assert_matches_sql, rows_of


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["vec_id", "embedding"])
    )


def test_query_matches_sql(spark, any_corpus):
    assert_matches_sql(
        queries.exact_top_k(spark, any_corpus), queries.NEAREST_VECTORS_SQL, any_corpus
    )


@pytest.mark.parametrize("scale", [1, 0.25, 2**27 + 1])
def test_top_k_with_ties_matches_brute_force_across_blocks(spark, scale):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 19)) * scale
    scores = (matrix @ matrix.T).tolist()
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 900, 6):
        top_k = sorted(
            (-score, candidate_id)
            for candidate_id, score in enumerate(scores[query_id])
            if candidate_id != query_id
        )[:7]
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        ]
    result_df = top_k_by_inner_product(
        create_vectors_df(spark, rows[::6]), create_vectors_df(spark, rows), 7, 100, 400
    )
    assert rows_of(result_df) == expected


def test_handles_duplicates_nulls_and_ragged_vectors(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (None, [9, 9]),
        (4, [2**40, 0]),
        (5, [1, None]),
    ]
    vectors_df = create_vectors_df(spark, rows)
    result_df = top_k_by_inner_product(vectors_df.where("vec_id = 1"), vectors_df)
    assert rows_of(result_df) == [
        (1, 1, 4, 2**40),
        (1, 2, 2, 3),
        (1, 3, 2, 3),
        (1, 4, 3, 0),
    ]
    assert rows_of(top_k_by_inner_product(vectors_df, vectors_df.limit(0))) == []


def test_ranks_all_finite_vectors_and_returns_null_score_only_on_overflow(
    spark, tmp_path
):
    finite_vectors = {
        0: [1.0, 0.0],
        50: [2.0**24, 1.0],
        100: [-0.3, 2.0**100],
        1: [2.0**24, 2.0],
        2: [2.0**24, 3.0],
    }
    finite_vectors |= {3: [-(2.0**100), 0.5]}
    vectors = finite_vectors | {
        150: [math.inf, 0.0],
        4: [1.0, -math.inf],
        5: [math.nan, 1.0],
        6: [None, 1.0],
        7: None,
    }
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": list(vectors), "embedding": embeddings}),
        tmp_path / "embeddings.parquet",
    )
    quantized = {
        vec_id: np.array([math.floor(256 * x) for x in finite_vectors[vec_id]], object)
        for vec_id in finite_vectors
    }
    expected = []
    for query_id in (0, 50, 100):
        ranked = sorted(
            (-(quantized[query_id] @ quantized[candidate_id]), candidate_id)
            for candidate_id in quantized
            if candidate_id != query_id
        )
        for rank, (score, candidate_id) in enumerate(ranked, 1):
            expected.append(
                (query_id, rank, candidate_id, -score if abs(score) < 2**63 else None)
            )
    assert rows_of(queries.exact_top_k(spark, str(tmp_path))) == expected


def test_preserves_rank_when_double_scores_overflow(spark):
    vectors_df = create_vectors_df(
        spark, [(1, [1e200]), (2, [2.0]), (3, [1e200]), (4, [1e201]), (5, [-1e200])]
    )
    result_df = top_k_by_inner_product(vectors_df.where("vec_id = 1"), vectors_df)
    assert rows_of(result_df) == [
        (1, 1, 4, None),
        (1, 2, 3, None),
        (1, 3, 2, 2e200),
        (1, 4, 5, None),
    ]


def test_pruning_keeps_exactly_the_pairs_meeting_score_threshold():
    matrix = np.random.default_rng(1).integers(-50, 50, (500, 32))
    scores = matrix[:10] @ matrix.T
    thresholds = np.sort(scores, axis=1)[:, -5].astype(float)
    vectors = VerticalVectors.of(np.arange(500), matrix)
    assert np.array_equal(
        prune_candidate_pairs(vectors[:10], vectors, thresholds),
        np.nonzero(scores >= thresholds[:, None]),
    )
