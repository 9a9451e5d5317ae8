"""Exact top-k search by inner product, with columnar branch-and-bound (after de Vries et al. 2002).

Candidates are stored column-wise, and scores are accumulated one block of dimensions at a time. The
contribution of the remaining dimensions is bounded by the product of the two vectors' residual norms. Pairs
that can no longer reach their query's k-th best score are pruned, and the remaining pairs are compacted.

Queries and candidates are both hash-partitioned into blocks, and each pair of blocks (a tile) is one bounded
unit of work. Neither side is broadcast, so both may be large.
"""

import heapq
import math
import sys
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hitloom.llm.arrays import flatten_lists
from hitloom.operators.ranking import top_n_per_group

_DIMENSIONS_PER_STEP = 8
_QUERY_BATCH_SIZE = 64
_FIRST_CHUNK, _LARGEST_CHUNK = 32, 2_048
# Below this fraction of unpruned pairs, gathering them is cheaper than a dense matrix multiplication.
_COMPACTION_THRESHOLD = 1 / 16
# Bounds are widened by this fraction of the maximum possible score, so rounding never prunes a top-k pair.
_ROUNDING_TOLERANCE = 1e-9
# The score of two vectors cannot overflow if their squared norms are below these limits.
_SAFE_WHOLE, _SAFE_DOUBLE = 9.2e18, 1e307
# An overflowing score is ranked by the sort key `excess`: its exact value in offset binary, `_EXCESS_BYTES` wide.
# All other scores use the sentinel `_NO_EXCESS`, which sorts between negative and positive overflows.
_EXCESS_BYTES, _NO_EXCESS = 264, b"\x80"


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    queries_per_block: int = 8_192,
    candidates_per_block: int = 16_384,
    whole: bool = False,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Scores are exact integers if both hold integers, or if
    `whole` declares their doubles to be integer-valued; otherwise they are doubles. Ties are broken by the smaller
    id, and candidates with the query's own id are excluded. Shorter vectors are zero-padded. Duplicate candidates
    are ranked separately; queries are deduplicated by id, keeping the smallest vector.

    Rows are dropped if the id, the vector or a component is null or not finite. A pair whose score overflows
    64 bits is ranked by its exact value, and its `score` is null.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "DOUBLE"
    )
    whole = whole or element_type == "BIGINT"
    query_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = math.ceil(
        max(candidates.count() / candidates_per_block, parallelism / query_blocks)
    )

    queries = (
        _filter_valid_vectors(queries, element_type)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates, element_type)
    query_tiles = _group_by_tile(
        queries, query_blocks, candidate_blocks, f"own * {candidate_blocks} + other"
    )
    candidate_tiles = _group_by_tile(
        candidates, candidate_blocks, query_blocks, f"other * {candidate_blocks} + own"
    )
    pairs_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k, whole),
        f"query_id BIGINT, vec_id BIGINT, score {'BIGINT' if whole else 'DOUBLE'}, excess BINARY",
    )
    top_k_df = top_n_per_group(pairs_df, "query_id", ["-excess", "-score", "vec_id"], k)
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    # Spark orders NaN above infinity and nulls fail any comparison, so this also filters out both.
    valid_df = vectors.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    return valid_df.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )


def _group_by_tile(
    vectors: DataFrame, own_blocks: int, other_blocks: int, tile_expr: str
) -> GroupedData:
    """Hash each vector to a block (`own`), replicate it for each block of the `other` side, and group by tile."""
    own_expr = f"pmod(xxhash64(vec_id, embedding), {own_blocks})"
    other_expr = f"explode(sequence(0L, {other_blocks - 1}))"
    replicated_df = vectors.selectExpr("*", f"{own_expr} AS own").selectExpr(
        "*", f"{other_expr} AS other"
    )
    return replicated_df.selectExpr(
        "vec_id", "embedding", f"{tile_expr} AS tile"
    ).groupBy("tile")


@dataclass(frozen=True)
class VerticalVectors:
    """Vectors partitioned vertically into blocks of dimensions.

    Attributes:
        blocks: The components, indexed by [step, vector, dimension within the step].
        remaining: The residual norm of each vector after each step, indexed by [step, vector].
    """

    ids: np.ndarray
    rows: np.ndarray
    blocks: np.ndarray
    remaining: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, rows: np.ndarray) -> "VerticalVectors":
        blocks = (
            rows.reshape(len(rows), -1, _DIMENSIONS_PER_STEP)
            .transpose(1, 0, 2)
            .astype(np.float64, order="C")
        )
        sq_norms = np.square(blocks).sum(axis=2)
        residual_sq_norms = np.vstack(
            [np.cumsum(sq_norms[:0:-1], axis=0)[::-1], np.zeros(len(rows))]
        )
        return cls(
            ids,
            rows,
            blocks,
            np.sqrt(residual_sq_norms)
            + np.sqrt(_ROUNDING_TOLERANCE * sq_norms.sum(axis=0)),
        )

    def __getitem__(self, part: slice) -> "VerticalVectors":
        return VerticalVectors(
            self.ids[part],
            self.rows[part],
            self.blocks[:, part],
            self.remaining[:, part],
        )


def prune_candidate_pairs(
    queries: VerticalVectors, candidates: VerticalVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs whose score can reach the query's threshold."""
    steps = iter(
        zip(queries.blocks, candidates.blocks, queries.remaining, candidates.remaining)
    )
    margins = np.repeat(-thresholds[:, None], len(candidates.ids), axis=1)
    for query_block, candidate_block, query_residual, candidate_residual in steps:
        margins += query_block @ candidate_block.T
        keep_mask = margins >= np.outer(-query_residual, candidate_residual)
        if np.count_nonzero(keep_mask) < _COMPACTION_THRESHOLD * keep_mask.size:
            break

    query_idx, candidate_idx = np.nonzero(keep_mask)
    margins = margins[query_idx, candidate_idx]
    for query_block, candidate_block, query_residual, candidate_residual in steps:
        margins += np.einsum(
            "ij,ij->i", query_block[query_idx], candidate_block[candidate_idx]
        )
        keep_mask = (
            margins >= -query_residual[query_idx] * candidate_residual[candidate_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        margins = margins[keep_mask]
    return query_idx, candidate_idx


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, whole: bool
) -> pa.Table:
    (safe_queries, unsafe_queries), (safe_candidates, unsafe_candidates) = (
        _split_by_overflow_risk(table, whole) for table in (queries, candidates)
    )
    searches = [
        (_search_with_pruning, safe_queries, safe_candidates),
        (_search_arbitrary_precision, safe_queries, unsafe_candidates),
        (_search_arbitrary_precision, unsafe_queries, candidates),
    ]
    results = [
        search(left, right, k, whole)
        for search, left, right in searches
        if len(left) and len(right)
    ]
    return pa.concat_tables([_pairs_schema(whole).empty_table(), *results])


def _pairs_schema(whole: bool) -> pa.Schema:
    score_type = pa.int64() if whole else pa.float64()
    return pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": score_type,
            "excess": pa.binary(),
        }
    )


def _split_by_overflow_risk(
    vectors: pa.Table, whole: bool
) -> tuple[pa.Table, pa.Table]:
    """Split vectors by norm into those whose pairwise scores are guaranteed to fit in 64 bits, and the rest."""
    if not len(vectors):
        return vectors, vectors
    [rows] = _to_matrices(vectors)
    with np.errstate(over="ignore"):
        is_safe = np.square(rows, dtype=np.float64).sum(axis=1) < (
            _SAFE_WHOLE if whole else _SAFE_DOUBLE
        )
    return vectors.filter(is_safe), vectors.filter(~is_safe)


def _search_arbitrary_precision(
    queries: pa.Table, candidates: pa.Table, k: int, whole: bool
) -> pa.Table:
    """Find the top `k` by scoring every pair with arbitrary-precision arithmetic, which cannot overflow."""
    query_rows, candidate_rows = map(
        np.frompyfunc(int if whole else Fraction, 1, 1),
        _to_matrices(queries, candidates),
    )
    score_type, min_score, max_score = (
        (int, -(2**63), 2**63 - 1)
        if whole
        else (float, -sys.float_info.max, sys.float_info.max)
    )
    candidate_ids = candidates["vec_id"].to_pylist()
    pairs = []
    for query_id, row in zip(queries["vec_id"].to_pylist(), query_rows):
        scored_candidates = (
            pair
            for pair in zip(candidate_rows @ row, candidate_ids)
            if pair[1] != query_id
        )
        for exact_score, vec_id in heapq.nsmallest(
            k, scored_candidates, lambda pair: (-pair[0], pair[1])
        ):
            if min_score <= exact_score <= max_score:
                score = score_type(exact_score)
                overflow_key = _NO_EXCESS
            else:
                score = None
                overflow_key = (int(exact_score) + 256**_EXCESS_BYTES // 2).to_bytes(
                    _EXCESS_BYTES
                )
            pairs.append(
                {
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": score,
                    "excess": overflow_key,
                }
            )
    return pa.Table.from_pylist(pairs, _pairs_schema(whole))


def _search_with_pruning(
    queries: pa.Table, candidates: pa.Table, k: int, whole: bool
) -> pa.Table:
    query_rows, candidate_rows = (
        rows.astype(np.int64) if whole else rows
        for rows in _to_matrices(queries, candidates)
    )

    # Process the highest-magnitude dimensions first so that the bounds tighten early.
    dim_order = np.argsort(
        -np.abs(query_rows).mean(axis=0) * np.abs(candidate_rows).mean(axis=0)
    )
    query_vectors = VerticalVectors.of(
        np.asarray(queries["vec_id"]), query_rows[:, dim_order]
    )
    candidate_vectors = VerticalVectors.of(
        np.asarray(candidates["vec_id"]), candidate_rows[:, dim_order]
    )
    batches = (
        query_vectors[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    results = pa.concat_tables(
        _search_in_chunks(batch, candidate_vectors, k) for batch in batches
    )
    return results.append_column("excess", pa.repeat(_NO_EXCESS, len(results)))


def _search_in_chunks(
    queries: VerticalVectors, candidates: VerticalVectors, k: int
) -> pa.Table:
    """Scan candidates in growing chunks, using each query's k-th best score so far as its pruning threshold."""
    thresholds = np.full(len(queries.ids), -np.inf)
    top_query_idx = np.empty(0, np.int64)
    ids = np.empty(0, np.int64)
    scores = np.empty(0, queries.rows.dtype)
    start = 0
    while start < len(candidates.ids):
        chunk = candidates[
            start : start + min(max(start, _FIRST_CHUNK), _LARGEST_CHUNK)
        ]
        start += len(chunk.ids)
        query_idx, candidate_idx = prune_candidate_pairs(queries, chunk, thresholds)
        not_self_match = queries.ids[query_idx] != chunk.ids[candidate_idx]
        query_idx = query_idx[not_self_match]
        candidate_idx = candidate_idx[not_self_match]

        top_query_idx = np.append(top_query_idx, query_idx)
        ids = np.append(ids, chunk.ids[candidate_idx])
        scores = np.append(
            scores,
            np.einsum("ij,ij->i", queries.rows[query_idx], chunk.rows[candidate_idx]),
        )
        order = np.lexsort([ids, -scores, top_query_idx])
        ranks = np.arange(len(order)) - np.searchsorted(
            top_query_idx[order], top_query_idx[order]
        )
        kth_best = order[ranks == k - 1]
        top_k = order[ranks < k]
        thresholds[top_query_idx[kth_best]] = scores[kth_best]
        top_query_idx = top_query_idx[top_k]
        ids = ids[top_k]
        scores = scores[top_k]
    return pa.table(
        {"query_id": queries.ids[top_query_idx], "vec_id": ids, "score": scores}
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables
    )
    return [_to_padded_matrix(table["embedding"], width) for table in tables]


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to a multiple of `_DIMENSIONS_PER_STEP`."""
    components = flatten_lists(vectors)
    num_steps = max(math.ceil(width / _DIMENSIONS_PER_STEP), 1)
    rows = np.zeros((len(vectors), num_steps * _DIMENSIONS_PER_STEP), components.dtype)
    rows[
        np.arange(rows.shape[1]) < np.asarray(pc.list_value_length(vectors))[:, None]
    ] = components
    return rows
