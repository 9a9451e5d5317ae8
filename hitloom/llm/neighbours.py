"""Find each text's best BM25 neighbour in the whole corpus, and a sort order that keeps the two close.

Queries and candidates are both partitioned into blocks, and each pair of blocks (a tile) is one bounded unit of work.
A candidate is pruned only if a score bound shows that it cannot be the best match, so the search is exact. Its cost
is quadratic in the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from hitloom.functions.sql import aliased_exprs
from hitloom.llm.arrays import to_utf8_bytes, slice_texts
from hitloom.llm.best_match import find_best_matches
from hitloom.llm.bm25 import CorpusStatistics, build_term_bags
from hitloom.operators.joins import lookup_join
from hitloom.operators.ranking import top_n_per_group
from hitloom.scratch import materialize

_BLOCK_QUERIES = 1 << 18
_BLOCK_CANDIDATES = 1 << 16
_BLOCK_TOKENS = 64 << 20


def best_neighbours(
    tokenized: DataFrame, dtype: np.dtype, statistics: Broadcast, query_terms: int
) -> DataFrame:
    """Return the highest-scoring `neighbour` for each distinct `content` in the materialized rows with `ids`.

    The neighbour is a different content, with ties going to the smallest. A text that shares no term with any other
    is its own neighbour. If a `bag` column holds the output of `serialize_bags`, the ids are not read.
    """
    corpus_stats = statistics.value
    parallelism = tokenized.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(math.ceil(corpus_stats.documents / _BLOCK_QUERIES), 1)
    min_candidate_blocks = max(
        corpus_stats.documents
        * max(1 / _BLOCK_CANDIDATES, corpus_stats.mean_length / _BLOCK_TOKENS),
        1,
    )
    blocks_per_wave = math.ceil(parallelism / query_blocks)
    candidate_blocks = (
        math.ceil(min_candidate_blocks / blocks_per_wave) * blocks_per_wave
    )

    texts = tokenized.select("content", "bag" if "bag" in tokenized.columns else "ids")

    def extract_terms(describe: Callable[[pa.Array], pa.Array]) -> DataFrame:
        return texts.mapInArrow(
            partial(_describe_texts, describe, dtype), "content BIGINT, terms BINARY"
        )

    queries = extract_terms(
        lambda bags: _serialize_queries(bags, statistics.value, query_terms)
    )
    candidates = extract_terms(lambda bags: bags)
    query_tiles = _group_by_tile(
        queries, query_blocks, candidate_blocks, f"own * {candidate_blocks} + other"
    )
    candidate_tiles = _group_by_tile(
        candidates, candidate_blocks, query_blocks, f"other * {candidate_blocks} + own"
    )
    tile_matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, statistics.value),
        "content BIGINT, neighbour BIGINT, score DOUBLE",
    )
    return top_n_per_group(tile_matches, "content", ["-score", "neighbour"], 1).select(
        "content", "neighbour"
    )


def serialize_bags(ids: pa.Array, dtype: np.dtype) -> pa.BinaryArray:
    """Serialize each text's bag of terms as raw bytes followed by its NumPy dtype character."""
    bags = build_term_bags([np.frombuffer(data, dtype) for data in to_utf8_bytes(ids)])
    return pa.array(
        [bag.tobytes() + bag.dtype.char.encode() for bag in bags], pa.binary()
    )


def deserialize_bags(stored: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [
        np.frombuffer(data[:-1], chr(data[-1])).reshape(2, -1)
        for data in to_utf8_bytes(stored)
    ]


def compute_tree_paths(links: DataFrame) -> DataFrame:
    """Return each `content` with its `path`, the chain of neighbours from the root of its tree.

    Following neighbour links ends in a cycle, whose smallest member is the root. Sorting by path lists each tree
    depth first. Most texts are leaves, which need no traversal because their path extends their neighbour's.
    """
    links = materialize(links, "links")
    non_leaf_links = links.join(
        links.selectExpr("neighbour AS content").distinct(), "content"
    )
    paths = materialize(
        _paths_by_pointer_jumping(non_leaf_links).withColumnRenamed(
            "content", "neighbour"
        ),
        "branches",
    )
    # Only a root appears in its own neighbour's path.
    path_expr = (
        "IF(path[0] = content, array(content), concat(path, array(content))) AS path"
    )
    return lookup_join(links, paths, ["neighbour"], spread_by="content").selectExpr(
        "content", path_expr
    )


def _paths_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Compute paths by doubling the walk length each iteration. A walk that has closed its cycle stops growing."""
    walks = materialize(
        links.selectExpr("content", "array(content) AS walk", "neighbour AS next"),
        "walks",
    )
    while not walks.where("NOT array_contains(walk, next)").isEmpty():
        next_walks = walks.selectExpr(
            "content AS next", "walk AS more", "next AS beyond"
        )
        joined = lookup_join(walks, next_walks, ["next"], spread_by="content")
        walk_expr = "array_distinct(concat(walk, more))"
        extended_exprs = aliased_exprs(
            walk=walk_expr, next=f"concat(walk, more, array(beyond))[size({walk_expr})]"
        )
        walks = materialize(joined.selectExpr("content", *extended_exprs), "walks")
    root_expr = "array_min(slice(walk, int(array_position(walk, next)), size(walk)))"
    return walks.selectExpr(
        "content",
        f"reverse(slice(walk, 1, int(array_position(walk, {root_expr})))) AS path",
    )


def _describe_texts(
    describe: Callable[[pa.Array], pa.Array],
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's `terms`, deduplicated per task so that a large duplicate group does not skew its block."""
    seen = set()
    for rows in (batch[part] for batch in batches for part in slice_texts(batch[1])):
        unseen = {
            content: row
            for row, content in enumerate(np.asarray(rows["content"]).tolist())
            if content not in seen
        }
        if unseen:
            seen.update(unseen)
            texts = rows.take(list(unseen.values()))
            bags = (
                texts["bag"].cast(pa.binary())
                if "bag" in texts.column_names
                else serialize_bags(texts["ids"], dtype)
            )
            yield pa.record_batch(
                {"content": texts["content"], "terms": describe(bags)}
            )


def _serialize_queries(
    bags: pa.Array, statistics: CorpusStatistics, query_terms: int
) -> pa.BinaryArray:
    queries = statistics.queries_for(deserialize_bags(bags), query_terms).astype(
        statistics.term_type()
    )
    return pa.array([query.tobytes() for query in queries], pa.binary())


def _deserialize_queries(stored: pa.Array, statistics: CorpusStatistics) -> np.ndarray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(stored)], stored.cast(pa.binary())), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), statistics.term_type()).reshape(
        len(stored), -1
    )


def _deduplicate_texts(rows: pa.Table) -> tuple[np.ndarray, pa.Array]:
    contents, first_indices = np.unique(np.asarray(rows["content"]), return_index=True)
    return contents, rows["terms"].take(first_indices).combine_chunks()


def _group_by_tile(
    texts: DataFrame, own_blocks: int, other_blocks: int, tile_expr: str
) -> GroupedData:
    """Assign each text to its `own` block, and replicate it to every tile that pairs that block with an `other` one."""
    block_exprs = aliased_exprs(
        own=f"pmod(content, {own_blocks})",
        other=f"explode(sequence(0L, {other_blocks - 1}))",
    )
    tiled = texts.selectExpr("*", *block_exprs).selectExpr(
        "content", "terms", f"int({tile_expr}) AS tile"
    )
    # Hash partitioning would give some tasks several tiles and others none.
    return tiled.repartitionById(own_blocks * other_blocks, "tile").groupBy("tile")


def _search_tile(
    queries: pa.Table, candidates: pa.Table, statistics: CorpusStatistics
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.schema(
            {"content": pa.int64(), "neighbour": pa.int64(), "score": pa.float64()}
        ).empty_table()
    (query_hashes, terms), (candidate_hashes, bags) = _deduplicate_texts(
        queries
    ), _deduplicate_texts(candidates)
    self_indices = np.where(
        np.isin(query_hashes, candidate_hashes),
        np.searchsorted(candidate_hashes, query_hashes),
        -1,
    )
    matches, scores = find_best_matches(
        _deserialize_queries(terms, statistics),
        self_indices,
        deserialize_bags(bags),
        statistics,
    )
    return pa.table(
        {
            "content": query_hashes,
            "neighbour": np.where(matches < 0, query_hashes, candidate_hashes[matches]),
            "score": scores,
        }
    )
