"""Near-duplicate detection with SimHash: similar texts get 64-bit fingerprints with a small Hamming distance.

Identical fingerprints are deduplicated before the search, and the search does not shuffle any text.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hitloom.functions.sql import aliased_columns
from hitloom.llm.arrays import to_utf8_bytes
from hitloom.llm.pigeonhole import FINGERPRINT_BITS, find_near_duplicate_edges
from hitloom.llm.tasks import DOC_ID_EXPR, Columns, add_text_columns, unique_column_name
from hitloom.operators.graphs import connected_components
from hitloom.operators.joins import lookup_join
from hitloom.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000
# Identifies a row, and sorts a group's representative first.
_ROW_KEY = "named_struct('no_id', isnull(doc_id), 'doc_id', CAST(doc_id AS BIGINT), 'content', xxhash64(text))"


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the bitwise majority of the XXH64 hashes of the text's shingles, after ASCII lowercasing.

    A text shorter than one shingle is treated as a single shingle. A text with no words returns zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (as a signed integer) and `component_id` for each row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and `component_id` is
    the smallest id in the connected component. Texts with no words all have fingerprint zero, so they are linked.
    Duplicate rows are preserved. Rows with a null id are linked like any other, and `component_id` is null
    only if every id in the group is null.
    """
    fingerprints, representatives = _find_representatives(
        docs, shingle_words, max_distance
    )
    groups = representatives.selectExpr("fingerprint", "leader.doc_id AS component_id")
    joined = lookup_join(fingerprints, groups, ["fingerprint"], spread_by="row")
    return joined.select("row.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of `find_near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    _, representatives = _find_representatives(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "_row")
    row_number_col = unique_column_name(docs, "_place")
    # As a JSON string, the key has the same type on both sides, so the window and the join share one shuffle.
    numbered = docs.withColumn(key_col, F.expr(f"to_json({_ROW_KEY})")).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {key_col} ORDER BY {key_col}) AS {row_number_col}",
    )
    representative_keys = representatives.where("first = leader").selectExpr(
        f"to_json(leader) AS {key_col}"
    )
    return (
        numbered.where(f"{row_number_col} = 1")
        .join(representative_keys, key_col)
        .drop(key_col, row_number_col)
    )


def _find_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each `row` key's fingerprint, and each fingerprint's smallest key (`first`) and group representative (`leader`)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        hashes = [compute_simhash(text, shingle_words) for text in to_utf8_bytes(texts)]
        return {"fingerprint": np.array(hashes, np.uint64).view(np.int64)}

    hashed_docs = add_text_columns(
        docs.selectExpr(DOC_ID_EXPR, "text"), compute_fingerprints, "fingerprint BIGINT"
    )
    fingerprints = materialize(
        hashed_docs.selectExpr(f"{_ROW_KEY} AS row", "fingerprint"), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aliased_columns(first="min(row)")),
        "fingerprints",
    )

    components = connected_components(
        materialize(
            find_near_duplicate_edges(distinct_fingerprints, max_distance), "links"
        )
    )
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    members = materialize(members, "linked")
    min_keys = (
        members.groupBy("component")
        .agg(*aliased_columns(leader="min(first)"))
        .select("component", "leader.*")
    )
    assignments = lookup_join(
        members,
        materialize(min_keys, "leaders"),
        ["component"],
        spread_by="fingerprint",
    )
    assignments = assignments.selectExpr(
        "fingerprint", "struct(no_id, doc_id, content) AS leader"
    )
    representatives = distinct_fingerprints.join(
        assignments, "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", "first"))
    return fingerprints, materialize(representatives, "leaders")
