"""Document scoring by marginal probability under a unigram model of subword pieces.

No piece spans whitespace, so a document's lattice is the concatenation of its word lattices, and its
probability is the product of the word probabilities. Each distinct word in the corpus is therefore scored
once. A bounded number of the most frequent words are broadcast and looked up map-side. Only rare words are
joined, which keeps the join small and free of hot keys. The texts are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.sql import aliased_exprs, aliased_columns, number
from hitloom.llm.arrays import to_utf8_bytes, build_list_array, slice_texts
from hitloom.llm.lattice import END, Lattice, Vocabulary
from hitloom.llm.tasks import DOC_ID_EXPR, TEXT_EXPR, broadcast_model, sum_vectors
from hitloom.scratch import materialize

# Strength of the prior given by the vocabulary's scores, as a total pseudocount of pieces.
PRIOR_PIECES = 10_000

_COUNTED_BYTES = 12 << 20
_LOOKED_UP_BYTES = 6 << 20
_LATTICE_BYTES = 128 << 10
_MAX_COMMON_WORD_BYTES = 256
# Word frequency in a few hundred log-scale buckets. Counting per bucket finds the most frequent words without a sort.
_FREQUENCY_BUCKET = "floor(8 * log2(seen))"
# Each token's contribution to its document's totals.
_WORD_METRIC_EXPRS = {
    "n_known": "IF(trained > 0, 1D, 0D)",
    "log_count": "log10(trained + 1)",
    "score": "score",
}


def score_documents(
    docs: DataFrame,
    model_path: str,
    held_out: str = "false",
    common_words: int = 250_000,
) -> DataFrame:
    """Train on the rows for which the SQL condition `held_out` is not true, then score all rows.

    Tokens are the words, with ASCII letters lowercased, plus one end token per document; a null or empty text
    has only the end token. Returns each row's `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
    training), the number of `train_tokens`, and two log10 probabilities. `base_score` comes from a word-level
    model with add-one smoothing. `score` is marginalized over all segmentations into the pieces of the
    SentencePiece model at `model_path`. That model's scores weight the segmentations of all training words,
    and each piece's expected count updates its probability; with no training rows the scores are used unchanged.

    Duplicate rows and rows with a null id are each trained on and scored. At most `common_words` words are
    broadcast; this limit does not affect the results.
    """
    spark = docs.sparkSession
    texts_df = docs.selectExpr(
        DOC_ID_EXPR, f"coalesce({held_out}, false) AS held_out", f"{TEXT_EXPR} AS text"
    )
    counts_df = texts_df.drop("doc_id").mapInArrow(
        _count_words, "word STRING, seen BIGINT, trained BIGINT"
    )
    words_df = materialize(
        counts_df.groupBy("word").agg(
            *aliased_columns(seen="sum(seen)", trained="sum(trained)")
        ),
        "words",
    )
    bucket_aggs = aliased_columns(
        words="count(*)", tokens="sum(trained)", distinct="count_if(trained > 0)"
    )
    buckets = sorted(
        words_df.groupBy(*aliased_columns(level=_FREQUENCY_BUCKET))
        .agg(*bucket_aggs)
        .collect(),
        reverse=True,
    )
    train_tokens = sum(bucket.tokens for bucket in buckets)
    vocab_size = sum(bucket.distinct for bucket in buckets)
    cumulative_counts = zip(buckets, accumulate(bucket.words for bucket in buckets))
    max_rare_bucket = next(
        (bucket.level for bucket, count in cumulative_counts if count > common_words),
        -1,
    )

    scored_df = _score_words(
        words_df, broadcast_model(spark, Vocabulary.load(model_path))
    )
    scored_df = materialize(
        scored_df.selectExpr("word", "seen", *aliased_exprs(**_WORD_METRIC_EXPRS)),
        "words",
    )
    common = scored_df.where(
        f"{_FREQUENCY_BUCKET} > {max_rare_bucket} AND octet_length(word) <= {_MAX_COMMON_WORD_BYTES}"
    )
    common = broadcast_model(spark, common.drop("seen").toArrow().combine_chunks())

    metric_fields = ", ".join(f"{name} DOUBLE" for name in _WORD_METRIC_EXPRS)
    schema = f"doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, {metric_fields}, rare_words ARRAY<STRING>"
    partial_sums_df = texts_df.mapInArrow(partial(_sum_common_words, common), schema)
    # Materialize so that the generated row ids stay stable across later task retries.
    partial_sums_df = materialize(
        partial_sums_df.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_df = partial_sums_df.selectExpr("row", "explode(rare_words) AS word").join(
        scored_df, "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        *aliased_columns(
            **{f"rare_{name}": f"sum({name})" for name in _WORD_METRIC_EXPRS}
        )
    )

    n_known, log_count, score = (
        f"({name} + coalesce(rare_{name}, 0))" for name in _WORD_METRIC_EXPRS
    )
    base_score = (
        f"{log_count} - n_tokens * {number(math.log10(train_tokens + vocab_size + 1))}"
    )
    output_exprs = aliased_exprs(
        n_known=f"bigint{n_known}",
        train_tokens=f"{train_tokens}L",
        base_score=base_score,
        score=score,
    )
    return partial_sums_df.join(rare_df, "row", "left").selectExpr(
        "doc_id", "held_out", "n_tokens", *output_exprs
    )


def _score_words(words_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add each word's log10 probability as `score`, after one expectation-maximization step."""
    prior = vocabulary.value.prior

    def compute_expected_counts(batch: pa.RecordBatch) -> np.ndarray:
        lattices = _build_lattices(vocabulary.value, batch["word"])
        word_counts = np.asarray(batch["trained"])
        return sum(
            lattice.expected_counts(vocabulary.value.prior, word_counts[chunk])
            for chunk, lattice in lattices
        )

    counts = sum_vectors(
        words_df.where("trained > 0").select("word", "trained"),
        compute_expected_counts,
        len(prior),
    )
    counts += PRIOR_PIECES * np.exp(prior)
    scores = broadcast_model(
        words_df.sparkSession,
        np.log(
            counts / counts.sum(), out=np.full(len(counts), -np.inf), where=counts > 0
        ),
    )

    @F.arrow_udf("double")
    def log10_probability(words: pa.Array) -> pa.Array:
        log_probs = [
            lattice.log_probabilities(scores.value)
            for _, lattice in _build_lattices(vocabulary.value, words)
        ]
        return pa.array(np.concatenate(log_probs) / math.log(10))

    return words_df.withColumn("score", log10_probability("word"))


def _build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_texts(words, _LATTICE_BYTES):
        yield chunk, Lattice(vocabulary, to_utf8_bytes(words[chunk]))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield chunks of rows, each with its flattened tokens and the row index of every token."""
    for batch in batches:
        for rows in (batch[chunk] for chunk in slice_texts(batch["text"], chunk_bytes)):
            # The end token is the empty string, which splitting produces for an empty text or after a trailing space.
            texts = pc.ascii_trim_whitespace(pc.ascii_lower(rows["text"]))
            terminated = pc.ascii_ltrim_whitespace(
                pc.binary_join_element_wise(texts, END.decode(), " ")
            )
            tokens = pc.ascii_split_whitespace(terminated)
            yield rows, tokens.flatten(), np.asarray(tokens.value_parent_indices())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, tokens, row_indices in _tokenize_batches(batches, _COUNTED_BYTES):
        encoded = tokens.dictionary_encode()
        word_ids = np.asarray(encoded.indices)
        is_train = ~np.asarray(rows["held_out"])[row_indices]
        train_counts = np.bincount(
            word_ids[is_train], minlength=len(encoded.dictionary)
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "seen": np.bincount(word_ids),
                "trained": train_counts,
            }
        )


def _sum_common_words(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, tokens, row_indices in _tokenize_batches(batches, _LOOKED_UP_BYTES):
        lookup_indices = pc.index_in(tokens, common.value["word"])
        is_rare, lookup_indices = np.asarray(lookup_indices.is_null()), np.asarray(
            lookup_indices.drop_null()
        )
        common_row_indices = row_indices[~is_rare]
        metrics = {
            name: np.asarray(common.value[name])[lookup_indices]
            for name in _WORD_METRIC_EXPRS
        }
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "held_out": rows["held_out"],
                "n_tokens": np.bincount(row_indices),
                **{
                    name: np.bincount(common_row_indices, values, len(rows)).astype(
                        np.float64
                    )
                    for name, values in metrics.items()
                },
                "rare_words": build_list_array(
                    row_indices[is_rare], tokens.filter(is_rare), len(rows)
                ),
            }
        )
