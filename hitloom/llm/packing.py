"""Pack documents into training sequences by lexical retrieval, so that each sequence holds related texts.

Documents are tokenized and their terms counted once. Each text is linked to its best BM25 neighbour in the whole
corpus. The links form trees, which are concatenated and split into shards of bounded size. Each shard builds a
BM25 index using corpus-wide statistics. A sequence starts with a seed document and is filled with the seed's best
unused neighbours in the shard. The document that overflows it is split and seeds the next sequence, so only the
last sequence of a shard needs padding.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.folds import total
from hitloom.functions.sql import aliased_exprs, aliased_columns
from hitloom.llm.arrays import sizes_to_offsets, slice_texts
from hitloom.llm.bm25 import CorpusStatistics, InvertedIndex
from hitloom.llm.neighbours import (
    best_neighbours,
    deserialize_bags,
    serialize_bags,
    compute_tree_paths,
)
from hitloom.llm.tasks import DOC_ID_EXPR, TEXT_EXPR, broadcast_model, sum_vectors
from hitloom.llm.tokenizing import Encoder
from hitloom.operators.joins import lookup_join
from hitloom.operators.ordering import OrderedFrame
from hitloom.scratch import materialize

# Per-row overhead, in tokens, counted towards the shard size. This bounds the number of rows in a shard.
_ROW_TOKENS = 64
# Bytes of text encoded per batch. Larger batches have a higher proportion of repeated words.
_ENCODED_BYTES = 4 << 20
# Duplicates of one text that fill more than this fraction of a shard would end up in the same sequences.
_DUPLICATE_SKEW_FRACTION = 1 / 8
# Up to this many rows, broadcast the shard assignments to avoid shuffling the token ids.
_BROADCAST_ROWS = 2_000_000
# Spark sizes input splits by full rows, which are mostly token ids. A task that skips the ids reads this many splits.
_SPLITS_PER_METADATA_TASK = 8
_TOKENIZED_SCHEMA = "doc_id BIGINT, content BIGINT, repeat INT, ids BINARY, bag BINARY"
_PIECES_SCHEMA = """sequence_id BIGINT, offset BIGINT, doc_id BIGINT, row_id BIGINT, start BIGINT, length BIGINT,
    doc_tokens BIGINT, ids BINARY"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4_096,
    shard_sequences: int = 512,
    query_terms: int = 24,
) -> DataFrame:
    """Split each row's token ids, terminated by `end_id`, into pieces that fill sequences without gaps.

    Returns one row per piece: its `sequence_id` and `offset` in that sequence, its `doc_id` and `start` in that
    document, its `length`, the document's `doc_tokens`, and its `ids` as little-endian uint32. Every token is in
    exactly one piece. A null or empty text produces only the end id. Duplicate rows and rows with a null id are all
    packed, and `row_id` distinguishes them. Duplicates of a text share a sequence only if nothing else is left,
    and ties between neighbours go to the smaller id.

    A shard has about `shard_sequences` sequences, and a task needs roughly 30 bytes of memory per token in it.
    A text's query consists of its `query_terms` most informative terms. A text shares a shard with its best neighbour
    in the whole corpus, unless a shard boundary falls between them or it belongs to a large duplicate group.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_path, end_id)
    dtype, id_count = encoder.dtype, encoder.id_count
    texts = docs.selectExpr(DOC_ID_EXPR, f"{TEXT_EXPR} AS text").selectExpr(
        "*", "xxhash64(text) AS content"
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize, broadcast_model(spark, encoder)), _TOKENIZED_SCHEMA
    )
    # Materializing keeps the generated row ids stable across later retries.
    metadata_exprs = aliased_exprs(
        row="monotonically_increasing_id()",
        size=f"length(ids) div {dtype.itemsize} + {_ROW_TOKENS}",
    )
    tokenized = materialize(tokenized.selectExpr("*", *metadata_exprs), "tokens")

    counts = sum_vectors(
        tokenized.select("bag"), partial(_count, id_count), id_count + 2
    ).astype(np.int64)
    row_count, token_count = counts[-2:].tolist()
    statistics = broadcast_model(
        spark, CorpusStatistics.of(counts[:-2], row_count, token_count)
    )
    total_size = token_count + _ROW_TOKENS * row_count
    if (shard_count := math.ceil(total_size / (shard_sequences * sequence_length))) > 1:
        term_bags = _drop_token_ids(tokenized)
        paths = compute_tree_paths(
            best_neighbours(term_bags, dtype, statistics, query_terms)
        )
        shards = _assign_shards(
            term_bags.drop("bag"), paths, math.ceil(total_size / shard_count)
        )
        sharded = tokenized.join(
            F.broadcast(shards) if row_count <= _BROADCAST_ROWS else shards, "row"
        )
    else:
        sharded = tokenized.selectExpr("*", "0L AS shard")

    def pack_shard(rows: pa.Table) -> pa.Table:
        return _pack_shard(rows, dtype, statistics.value, sequence_length, query_terms)

    return (
        sharded.select("shard", "doc_id", "content", "ids")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated, unpadded `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def fill_sequences(
    index: InvertedIndex,
    lengths: list[int],
    content_hashes: np.ndarray,
    sequence_length: int,
    query_terms: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (document index, start, length) for every piece, in packing order."""
    used_penalty = np.zeros(len(lengths))
    scores, remaining = used_penalty, sequence_length
    for _ in lengths:
        doc_index = int((scores + used_penalty).argmax())
        start = 0
        used_penalty[doc_index] = -np.inf
        is_seed = remaining == sequence_length or lengths[doc_index] > remaining
        while start < lengths[doc_index]:
            length = min(remaining, lengths[doc_index] - start)
            yield doc_index, start, length
            start = start + length
            remaining = remaining - length or sequence_length
        if is_seed:
            scores = index.scores(index.query_for(doc_index, query_terms))
        scores[content_hashes == content_hashes[doc_index]] = -1


def _tokenize(
    encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's token `ids`, its `bag` of terms, and `repeat`, the number of earlier duplicates in the task."""
    seen_counts = Counter()
    for batch in batches:
        for rows in (
            batch[part] for part in slice_texts(batch["text"], _ENCODED_BYTES)
        ):
            encoded = encoder.value.encode(rows["text"])
            repeats = []
            for key in zip(rows["doc_id"].to_pylist(), rows["content"].to_pylist()):
                repeats.append(seen_counts[key])
                seen_counts[key] += 1
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "content": rows["content"],
                    "repeat": np.array(repeats, np.int32),
                    "ids": encoded,
                    "bag": serialize_bags(encoded, encoder.value.dtype),
                }
            )


def _drop_token_ids(tokenized: DataFrame) -> DataFrame:
    """Drop `ids` and coalesce to amortize task startup, without going below one partition per core."""
    num_partitions = math.ceil(
        tokenized.rdd.getNumPartitions() / _SPLITS_PER_METADATA_TASK
    )
    return tokenized.drop("ids").coalesce(
        max(num_partitions, tokenized.sparkSession.sparkContext.defaultParallelism)
    )


def _count(id_count: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each term, followed by the row count and the token count."""
    doc_frequencies = np.zeros(id_count)
    token_count = 0
    for part in slice_texts(batch["bag"]):
        terms, frequencies = np.concatenate(
            deserialize_bags(batch["bag"][part]), axis=1
        )
        doc_frequencies += np.bincount(terms, minlength=id_count)
        token_count += int(frequencies.sum())
    return np.append(doc_frequencies, [len(batch), token_count])


def _assign_shards(rows: DataFrame, paths: DataFrame, shard_size: int) -> DataFrame:
    """Sort the rows by tree path and split them into shards by cumulative size.

    In a large duplicate group, only the first row keeps its path. The rest are scattered between the trees by hash.
    """
    duplicate_groups = rows.groupBy("content").agg(
        *aliased_columns(filled="sum(size)", kept="min(struct(doc_id, row)).row")
    )
    texts = materialize(paths.join(duplicate_groups, "content"), "paths")
    keeps_path = f"row = kept OR filled <= {int(_DUPLICATE_SKEW_FRACTION * shard_size)}"
    path_expr = (
        f"IF({keeps_path}, path, array(xxhash64(doc_id, content, repeat))) AS path"
    )
    row_paths = lookup_join(rows, texts, ["content"], spread_by="row").selectExpr(
        path_expr, "doc_id", "row", "size"
    )
    ordered = OrderedFrame.of(
        materialize(row_paths, "places"), ["path", "doc_id", "row"]
    ).running({"reached": total("size")})
    return materialize(
        ordered.rows().selectExpr("row", f"(reached - size) div {shard_size} AS shard"),
        "shards",
    )


def _pack_shard(
    rows: pa.Table,
    dtype: np.dtype,
    statistics: CorpusStatistics,
    sequence_length: int,
    query_terms: int,
) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("content", "ascending")])
    documents = [np.frombuffer(ids, dtype) for ids in rows["ids"].to_pylist()]
    doc_lengths = list(map(len, documents))
    index = InvertedIndex(documents, statistics)
    pieces = list(
        fill_sequences(
            index,
            doc_lengths,
            np.asarray(rows["content"]),
            sequence_length,
            query_terms,
        )
    )

    ids = [
        documents[doc_index][start : start + length].astype("<u4").tobytes()
        for doc_index, start, length in pieces
    ]
    doc_indices, starts, lengths = np.array(pieces, np.int64).T
    sequence_indices, offsets = np.divmod(
        sizes_to_offsets(lengths)[:-1], sequence_length
    )
    base_id = rows["shard"][0].as_py() << 32
    return pa.table(
        {
            "sequence_id": base_id + sequence_indices,
            "offset": offsets,
            "doc_id": rows["doc_id"].take(doc_indices),
            "row_id": base_id + doc_indices,
            "start": starts,
            "length": lengths,
            "doc_tokens": np.array(doc_lengths, np.int64)[doc_indices],
            "ids": pa.array(ids, pa.binary()),
        }
    )
