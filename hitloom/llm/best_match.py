"""Exact top-1 BM25 search for each query within one tile of the nearest-neighbour search.

Candidates are clustered into chunks by vocabulary. A query skips a chunk if the sum of its terms' maximum weights
there cannot reach its current best score. The remaining chunks are split into pools of candidates, which are pruned
the same way using 8-bit upper bounds. The higher a query's score relative to the expected bounds, the larger its
pools. Candidates in the surviving pools are scored with 16-bit quantized weights, and only the best in each chunk
are rescored in float64. Clustering and pool size affect only performance, never the results.

Throughout this module, `lines` holds the row index of each term in a chunk's weight tables.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hitloom.llm.arrays import sizes_to_offsets, runs
from hitloom.llm.bm25 import CorpusStatistics

# Minimum and maximum chunk width, and the cell budget that sets the width of a table with one row per query term.
_NARROWEST = 256
_WIDEST = 1_024
_TABLE_CELLS = 1 << 24
_POOL_SIZES = (1, 2, 4, 8, 16, 32)
_LEVELS_PER_TERM = 8
# Tables are split into strips of pools and blocks of candidates so that they fit in the CPU cache.
_STRIP, _BLOCK = 256, _POOL_SIZES[-1]
_VISITING_AT_ONCE = 16_384
_OPENED_AT_ONCE = 512
_GATHERED_BYTES = 1 << 18
# Once these fractions survive pruning, it is cheaper to score the whole strip (quantized and in float64, respectively).
_CROWDED_SHARE, _TIED_SHARE = 1 / 16, 1 / 4
# A term's pooled weight is estimated as its mean over the sampled pools plus this many standard deviations.
_DEVIATIONS, _SAMPLED_POOLS = 0.8, 32
# An adaptive factor scales each query's threshold when choosing its pool size. It increases with each chunk visited
# and decreases with the number of pools that survive pruning.
_DARING_RANGE = (0.7, 1.25)
_DARING_GAIN = 0.04
_DARING_LOSS = 0.05
# A chunk is promising if its upper bound reaches this fraction of the query's highest upper bound.
_PROMISING_FRACTION = 0.6
_GROUPS = 16
_GROUPING_TERMS = 256
_GROUPING_STEPS = 5
_LIKE_GROUPS = 0.8
# Queries whose upper bounds fall in the same bucket share an 8-bit table. There are three buckets per power of two.
_LOG_BUCKET_BY_THRESHOLD = (3 * np.log2(np.arange(1 << 16) + 1) + 1).astype(np.uint8)
# Break-even point: building this many rows of an 8-bit table costs as much as the table saves on one query.
_LINES_PER_QUERY = 2


def find_best_matches(
    terms: np.ndarray,
    own: np.ndarray,
    bags: Sequence[np.ndarray],
    statistics: CorpusStatistics,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index (-1 if none) and score of the best-matching bag for each row of `terms`.

    `own` holds the index of each query's own bag, which is excluded. Ties go to the lowest index.
    A bag is a two-row array of a candidate's distinct terms and their frequencies.
    """
    search = _BestMatchSearch(terms, own, bags, statistics)
    width = (
        np.clip(_TABLE_CELLS // search.is_asked.sum(), _NARROWEST, _WIDEST)
        // _NARROWEST
        * _NARROWEST
    )
    chunks = [
        cluster[part]
        for cluster in _cluster_by_vocabulary(bags, statistics)
        for part in runs(len(cluster), width)
    ]
    # Visit candidates with many terms first: they match most often, and an early high score improves pruning.
    chunks.sort(key=lambda members: -bags[members[len(members) // 2]].shape[1])

    upper_bounds = search.bounds(chunks)
    # Start each query in its first promising chunk to get a good pruning threshold for the other chunks.
    start_chunks = (
        upper_bounds
        >= (upper_bounds.max(axis=0) * _PROMISING_FRACTION).astype(upper_bounds.dtype)
    ).argmax(axis=0)
    for is_first_pass in (True, False):
        for chunk_index, members in enumerate(chunks):
            queries = np.flatnonzero(
                ((start_chunks == chunk_index) == is_first_pass)
                & (upper_bounds[chunk_index] > search.beaten)
            )
            if len(queries):
                search.visit(members, queries)
    return search.matches, search.scores


class _Postings(NamedTuple):
    """Postings for a set of candidates: term, candidate column, exact weight and quantized weight (rounded up)."""

    terms: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    units: np.ndarray


class _Strip(NamedTuple):
    """A table with one row per term and one column per pool of `size` candidates, starting at the chunk's pool `first`.

    Each cell holds the pool's maximum quantized weight, divided by `step` and rounded up.
    """

    table: np.ndarray
    size: int
    first: int
    step: int = 1

    def coarsened(self, step: int, dtype: np.dtype) -> "_Strip":
        quantized = self.table // step
        quantized += quantized * step < self.table
        return self._replace(table=quantized.astype(dtype), step=step)


class _CandidateChunk:
    """Weight tables for a chunk of candidates: `exact` by (row, column) and quantized `blocks` by (block, row, column).

    Only terms that occur in both the chunk and a query get their own row. All other terms map to a shared zero row.
    """

    def __init__(
        self, members: np.ndarray, postings: _Postings, is_query_term: np.ndarray
    ):
        terms, columns, weights, quantized = postings
        self.members = np.append(members, np.full(-len(members) % _NARROWEST, -1))
        has_row = is_query_term & (np.bincount(terms, minlength=len(is_query_term)) > 0)
        self.lines = (sizes_to_offsets(has_row)[1:] * has_row).astype(
            np.min_scalar_type(len(has_row))
        )
        lines = self.lines.take(terms).astype(np.intp)
        num_rows = has_row.sum() + 1
        width = len(self.members)

        self.exact = np.zeros((num_rows, width))
        self._units = np.zeros((width, num_rows), quantized.dtype)
        (
            self.exact.ravel()[lines * width + columns],
            self._units.ravel()[columns * num_rows + lines],
        ) = (weights, quantized)
        self.exact[0] = self._units[:, 0] = 0
        self.blocks = (
            self._units.reshape(-1, _BLOCK, num_rows).transpose(0, 2, 1).copy()
        )
        self._strips = {}

    def strips(self, size: int) -> list[_Strip]:
        if size not in self._strips:
            max_weights = self._pools(size).max(axis=1)
            parts = runs(len(max_weights), _STRIP)
            self._strips[size] = [
                _Strip(max_weights[part].T.copy(), size, part.start) for part in parts
            ]
        return self._strips[size]

    def forecasts(self) -> np.ndarray:
        """Return each term's maximum weight, followed by its estimated pooled weight for each pool size above 1.

        Summed over a query's terms, the estimates give a score that few pools exceed.
        """
        table = self._units.max(axis=0)[:, None].repeat(8, axis=1)
        for level, size in enumerate(_POOL_SIZES[1:], 1):
            pools = self._pools(size)
            sample = (
                pools[:: math.ceil(len(pools) / _SAMPLED_POOLS)]
                .max(axis=1)
                .astype(np.float32)
            )
            table[:, level] = np.minimum(
                sample.mean(axis=0) + _DEVIATIONS * sample.std(axis=0), table[:, 0]
            )
        return table

    def peaks(self) -> np.ndarray:
        """Return each term's maximum weight in each strip of individual candidates."""
        return self._pools(_STRIP).max(axis=1).T.copy()

    def _pools(self, size: int) -> np.ndarray:
        return self._units.reshape(-1, size, len(self.exact))


class _BestMatchSearch:
    """Tracks each query's best match so far and its quantized pruning threshold, `beaten`."""

    def __init__(
        self,
        terms: np.ndarray,
        own: np.ndarray,
        bags: Sequence[np.ndarray],
        statistics: CorpusStatistics,
    ):
        self._terms = terms
        self._own = own
        self._bags = bags
        self._statistics = statistics
        self._unit = statistics.weight_limit() / (0xFFFF // terms.shape[1] - 1)
        self.is_asked = np.zeros(len(statistics.idf) + 1, bool)
        self.is_asked[terms] = True
        self.matches = np.full(len(terms), -1)
        self.scores = np.zeros(len(terms))
        self.beaten = np.zeros(len(terms), np.uint16)
        self._daring = np.ones(len(terms))
        self._shortlisted = []

    def bounds(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Return a strict upper bound on the score for each (chunk, query) pair."""
        max_weights = np.zeros((len(chunks), len(self.is_asked)), np.uint16)
        for chunk_max_weights, members in zip(max_weights, chunks):
            postings = self._postings(members)
            np.maximum.at(chunk_max_weights, postings.terms, postings.units)
        max_weights = max_weights.T.copy()
        upper_bounds = np.empty((len(chunks), len(self._terms)), np.uint16)
        for part in runs(len(self._terms), _VISITING_AT_ONCE):
            upper_bounds[:, part] = _sum_lines(max_weights, self._terms[part]).T
        return upper_bounds

    def visit(self, members: np.ndarray, queries: np.ndarray) -> None:
        """Search the candidates in `members` and update each query's best match if a better one is found."""
        chunk = _CandidateChunk(members, self._postings(members), self.is_asked)
        lines = np.concatenate(
            [
                chunk.lines.take(self._terms.take(batch, 0))
                for batch in _batch_queries(queries)
            ]
        )
        upper_bounds = _sum_lines(chunk.peaks(), lines).T.copy()
        max_bounds = upper_bounds.max(axis=0)
        for level, rows in _group_indices_by_key(
            self._levels(queries, _sum_lines(chunk.forecasts(), lines))
        ):
            for bucket_indices, strips in self._graded(
                chunk.strips(_POOL_SIZES[level]), max_bounds.take(rows)
            ):
                for batch in _batch_queries(rows.take(bucket_indices)):
                    batch_queries = queries.take(batch)
                    batch_bounds = upper_bounds.take(batch, 1)
                    for strip, part in zip(
                        strips, runs(len(upper_bounds), _POOL_SIZES[level])
                    ):
                        active_rows = batch.compress(
                            batch_bounds[part].max(axis=0)
                            > self.beaten.take(batch_queries)
                        )
                        self._compete(
                            chunk,
                            strip,
                            queries.take(active_rows),
                            lines.take(active_rows, 0),
                        )
                    self._settle(chunk)

    def _levels(self, queries: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        """Choose each query's pool size, as an index into `_POOL_SIZES`.

        The size doubles for each estimate that the query's threshold exceeds, and sooner if its terms rarely co-occur.
        """
        self._daring[queries] = scale = (
            self._daring.take(queries) + _DARING_GAIN
        ).clip(*_DARING_RANGE)
        scaled_thresholds = np.minimum(
            self.beaten.take(queries) * scale, 0xFFFF
        ).astype(estimates.dtype)
        # View each query's eight booleans as one uint64 to count them with a single popcount.
        num_exceeded = np.bitwise_count(
            (estimates < scaled_thresholds[:, None]).view(np.uint64)
        ).ravel()
        return np.minimum(num_exceeded, len(_POOL_SIZES) - 1)

    def _postings(self, members: np.ndarray) -> _Postings:
        bags = [self._bags[member] for member in members]
        terms, weights = self._statistics.bag_weights(bags)
        columns = np.arange(len(bags)).repeat([bag.shape[1] for bag in bags])
        return _Postings(terms, columns, weights, self._units(weights) + 1)

    def _graded(
        self, strips: list[_Strip], upper_bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[_Strip]]]:
        """Bucket queries by upper bound and yield the indices and strips for each bucket.

        Strips are requantized to a narrow dtype only if the bucket is large enough to amortize the cost.
        """
        buckets = _LOG_BUCKET_BY_THRESHOLD.take(upper_bounds)
        narrow_dtype = np.min_scalar_type(_LEVELS_PER_TERM * self._terms.shape[1])
        is_large_bucket = np.bincount(buckets) * _LINES_PER_QUERY > len(strips[0].table)
        for bucket, indices in _group_indices_by_key(
            buckets * is_large_bucket.take(buckets)
        ):
            # Rounding up adds at most 1 per term, so this step keeps the sums for these queries from overflowing.
            step = math.ceil(
                int(upper_bounds[indices].max())
                / (np.iinfo(narrow_dtype).max - self._terms.shape[1])
            )
            yield indices, (
                [strip.coarsened(step, narrow_dtype) for strip in strips]
                if bucket
                else strips
            )

    def _compete(
        self,
        chunk: _CandidateChunk,
        strip: _Strip,
        queries: np.ndarray,
        lines: np.ndarray,
    ) -> None:
        """Score the pools in a strip that survive pruning. With a pool size of 1, score the top candidate first."""
        queries, lines, sums = self._contending(chunk, strip, queries, lines)
        if not len(queries):
            return
        if strip.size == 1:
            rows = np.arange(len(sums))
            top_columns = sums.argmax(axis=1)
            self._open(chunk, 1, queries, lines, rows, strip.first + top_columns)
            sums[rows, top_columns] = 0

        survivors = _sparse_flatnonzero(sums > self._beaten_in(strip, queries)[:, None])
        width = sums.shape[1]
        rows = survivors // width
        counts = np.bincount(rows, minlength=len(queries))
        if strip.size > 1:
            self._daring[queries] -= _DARING_LOSS * np.log1p(counts)
        needs_full_scan = counts >= _CROWDED_SHARE * width * strip.size
        if needs_full_scan.any():
            for unpooled_strip in chunk.strips(1)[strip.first * strip.size // _STRIP :][
                : strip.size
            ]:
                self._open_all(
                    chunk,
                    unpooled_strip,
                    queries[needs_full_scan],
                    lines[needs_full_scan],
                )
            survivors = survivors.compress(~needs_full_scan.take(rows))
            rows = survivors // width
        self._open(
            chunk,
            strip.size,
            queries,
            lines,
            rows,
            strip.first + survivors - rows * width,
        )

    def _contending(
        self,
        chunk: _CandidateChunk,
        strip: _Strip,
        queries: np.ndarray,
        lines: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queries with at least one sum above their threshold in the strip, with their `lines` and sums."""
        sums, width = _sum_lines(strip.table, lines), strip.table.shape[1]
        max_sums = np.maximum.reduceat(sums.ravel(), np.arange(0, sums.size, width))
        rows = np.flatnonzero(max_sums > self._beaten_in(strip, queries))
        queries, lines, sums = (array.take(rows, 0) for array in (queries, lines, sums))
        if strip.size == 1:
            self._clear_own(
                sums, queries, chunk.members[strip.first : strip.first + width]
            )
        return queries, lines, sums

    def _open(
        self,
        chunk: _CandidateChunk,
        size: int,
        queries: np.ndarray,
        lines: np.ndarray,
        rows: np.ndarray,
        pools: np.ndarray,
    ) -> None:
        """Compute quantized scores for the candidates in each pool against the query in the corresponding row."""
        pools_per_block = _BLOCK // size
        offsets = pools + pools // pools_per_block * (
            (len(chunk.exact) - 1) * pools_per_block
        )
        sums = np.empty((len(rows), size), chunk.blocks.dtype)
        for part, cells in _iter_cell_indices(lines, pools_per_block, rows, offsets):
            np.add.reduce(
                chunk.blocks.reshape(-1, size).take(cells, 0, mode="clip"),
                0,
                sums.dtype,
                sums[part],
            )

        survivors = np.flatnonzero(
            sums.ravel() > self.beaten.take(queries).take(rows).repeat(size)
        )
        pair_indices = survivors // size
        columns = survivors + (pools.take(pair_indices) - pair_indices) * size
        self._shortlist(
            chunk, queries.take(rows.take(pair_indices)), columns, sums.take(survivors)
        )

    def _open_all(
        self,
        chunk: _CandidateChunk,
        strip: _Strip,
        queries: np.ndarray,
        lines: np.ndarray,
    ) -> None:
        """Compute quantized scores for a whole unpooled strip, falling back to float64 for queries with many near-ties."""
        queries, lines, sums = self._contending(chunk, strip, queries, lines)
        rows = np.arange(len(sums))
        top_columns = sums.argmax(axis=1)
        self._shortlist(
            chunk, queries, strip.first + top_columns, sums[rows, top_columns]
        )
        sums[rows, top_columns] = 0

        survivors = _sparse_flatnonzero(sums > self.beaten.take(queries)[:, None])
        has_many_ties = (
            np.bincount(survivors // _STRIP, minlength=len(rows))
            >= _TIED_SHARE * _STRIP
        )
        if has_many_ties.any():
            self._score_all(
                chunk,
                slice(strip.first, strip.first + _STRIP),
                queries[has_many_ties],
                lines[has_many_ties],
            )
            survivors = survivors.compress(~has_many_ties.take(survivors // _STRIP))
        self._shortlist(
            chunk,
            queries.take(survivors // _STRIP),
            strip.first + survivors % _STRIP,
            sums.take(survivors),
        )

    def _shortlist(
        self,
        chunk: _CandidateChunk,
        queries: np.ndarray,
        columns: np.ndarray,
        sums: np.ndarray,
    ) -> None:
        """Queue (query, candidate) pairs for exact rescoring in `_settle`.

        A quantized sum overestimates by at most 1 per term, so the pruning threshold can be raised immediately.
        """
        is_not_self = chunk.members.take(columns) != self._own.take(queries)
        queries, columns, sums = (
            array.compress(is_not_self) for array in (queries, columns, sums)
        )
        error_margin = self._terms.shape[1] + 1
        np.maximum.at(
            self.beaten, queries, np.maximum(sums, error_margin) - error_margin
        )
        self._shortlisted.append((queries, columns, sums))

    def _settle(self, chunk: _CandidateChunk) -> None:
        """Rescore in float64 the shortlisted pairs that are still above the pruning threshold."""
        if not self._shortlisted:
            return
        (queries, columns, sums), self._shortlisted = (
            map(np.concatenate, zip(*self._shortlisted)),
            [],
        )
        is_survivor = sums > self.beaten.take(queries)
        queries = queries.compress(is_survivor)
        columns = columns.compress(is_survivor)
        scores = np.empty(is_survivor.sum())
        for part in runs(len(queries), _OPENED_AT_ONCE):
            lines = chunk.lines.take(self._terms.take(queries[part], 0).T).astype(
                np.intp
            )
            # Unlike `sum`, `cumsum` adds in term order regardless of array shape, so rounding cannot break ties.
            scores[part] = chunk.exact.take(
                lines * len(chunk.members) + columns[part]
            ).cumsum(axis=0)[-1]
        self._record(queries, chunk.members.take(columns), scores)

    def _score_all(
        self,
        chunk: _CandidateChunk,
        part: slice,
        queries: np.ndarray,
        lines: np.ndarray,
    ) -> None:
        """Score a slice of the chunk in float64, sorted by candidate index so that ties go to the lowest index."""
        columns = part.start + chunk.members[part].argsort()
        table = chunk.exact.take(columns, 1)
        members = chunk.members[columns]
        for batch in runs(len(queries), _OPENED_AT_ONCE):
            scores = _sum_lines(table, lines[batch])
            self._clear_own(scores, queries[batch], members)
            self._record(
                queries[batch], members[scores.argmax(axis=1)], scores.max(axis=1)
            )

    def _clear_own(
        self, sums: np.ndarray, queries: np.ndarray, members: np.ndarray
    ) -> None:
        own = self._own.take(queries)
        self_match_rows = np.flatnonzero(
            np.isin(own, members[members >= 0], kind="table")
        )
        sums[
            self_match_rows, (own[self_match_rows, None] == members).argmax(axis=1)
        ] = 0

    def _beaten_in(self, strip: _Strip, queries: np.ndarray) -> np.ndarray:
        """Return each query's threshold on the strip's scale: the largest sum that cannot beat or tie its best score."""
        dtype = strip.table.dtype
        return np.minimum(
            self.beaten.take(queries) // strip.step, np.uint32(np.iinfo(dtype).max)
        ).astype(dtype)

    def _record(
        self, queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        previous_scores = self.scores[queries]
        np.maximum.at(self.scores, queries, scores)
        self.matches[queries[scores > previous_scores]] = np.iinfo(
            self.matches.dtype
        ).max
        is_best = scores == self.scores[queries]
        np.minimum.at(self.matches, queries[is_best], candidates[is_best])
        self.beaten[queries] = np.maximum(
            self.beaten[queries], self._units(self.scores[queries] * (1 - 1e-9))
        )

    def _units(self, scores: np.ndarray) -> np.ndarray:
        return (scores / self._unit).astype(np.uint16)


def _sum_lines(table: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Sum the table rows indexed by each row of `terms`. The sums must not overflow the table's dtype."""
    # No sum carries into its neighbour, so unsigned integers can be packed and added eight bytes at a time.
    packed = (
        table.view(np.uint64)
        if table.dtype.kind == "u" and table[0].nbytes % 8 == 0
        else table
    )
    sums = np.empty((len(terms), packed.shape[1]), packed.dtype)
    for part in runs(
        len(sums), math.ceil(_GATHERED_BYTES / table[0].nbytes / terms.shape[1])
    ):
        np.add.reduce(packed.take(terms[part].T, 0, mode="clip"), 0, None, sums[part])
    return sums.view(table.dtype)


def _iter_cell_indices(
    lines: np.ndarray, width: int, rows: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice for each batch of `rows` and its flat cell indices (`line * width + offset`), by term and row."""
    for part in runs(len(rows), _OPENED_AT_ONCE):
        cells = np.ascontiguousarray(lines.take(rows[part], 0).T, np.int32)
        cells *= width
        cells += offsets[part].astype(np.int32)
        yield part, cells


def _batch_queries(queries: np.ndarray) -> Iterator[np.ndarray]:
    return (queries[part] for part in runs(len(queries), _VISITING_AT_ONCE))


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs. Intended for a few small, non-negative integer keys."""
    return (
        (key, np.flatnonzero(keys == key))
        for key in np.flatnonzero(np.bincount(keys)).tolist()
    )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` faster for sparse masks by first scanning eight elements at a time."""
    packed = mask.ravel().view(np.uint64)
    nonzero_words = np.flatnonzero(packed != 0)
    indices = np.flatnonzero(packed.take(nonzero_words).view(bool))
    return nonzero_words.take(indices >> 3) << 3 | indices & 7


def _cluster_by_vocabulary(
    bags: Sequence[np.ndarray], statistics: CorpusStatistics
) -> list[np.ndarray]:
    """Cluster bags with k-means on the presence of the most common terms, then merge similar clusters.

    Returns the bag indices of each cluster, largest bag first.
    """
    term_ranks = np.minimum(statistics.idf.argsort().argsort(), _GROUPING_TERMS)
    features = np.zeros((len(bags), _GROUPING_TERMS + 1), np.float32)
    for row, bag in zip(features, bags):
        row[term_ranks[bag[0]]] = 1
    centroids = features[:_GROUPS]
    for _ in range(_GROUPING_STEPS):
        labels = (features @ _l2_normalize(centroids).T).argmax(axis=1)
        centroids = (np.arange(len(centroids))[:, None] == labels).astype(
            np.float32
        ) @ features
    is_similar = _l2_normalize(centroids) @ _l2_normalize(centroids).T > _LIKE_GROUPS
    order = np.argsort([-bag.shape[1] for bag in bags], kind="stable")
    merged_labels = np.linalg.matrix_power(is_similar, _GROUPS).argmax(axis=1)[
        labels[order]
    ]
    return [order[members] for _, members in _group_indices_by_key(merged_labels)]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
