"""Document quality filtering with two fixed rules and an isolation forest over text statistics.

The texts are scanned once. Fitting, calibration and scoring all use a narrow table of statistics.
"""

from collections import Counter
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.sql import aliased_columns, number
from hitloom.llm.arrays import to_utf8_bytes, flatten_lists
from hitloom.llm.isolation_forest import IsolationForest
from hitloom.llm.tasks import (
    DOC_ID_EXPR,
    Columns,
    add_text_columns,
    broadcast_model,
    sample_prefilter,
)
from hitloom.scratch import materialize

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_stutters",
)
REPEAT_WINDOW = 5
DEFAULT_THRESHOLD = 0.65

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PUNCTUATION = bytes(byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum())
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = bytes([*range(0x09, 0x0E), 0x20, *range(0x80, 0xC0)])

# The features are ratios, so length alone does not make a document an outlier. A few duplicate lines, such as a
# header, are rare but harmless, so that ratio is clamped to at least the 30 percent that Rae et al. (2021) allow.
_RATE_EXPRS = (
    "word_chars / greatest(n_words, 1)",
    "n_symbols / greatest(n_words, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_punctuation / greatest(word_chars, 1)",
    "greatest(n_dup_lines / greatest(n_lines, 1), 0.3D)",
    "n_stutters / greatest(n_words, 1)",
)
_FEATURES = f"array({', '.join(_RATE_EXPRS)})"
_THRESHOLD_STEPS = 1_000


def assess_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    num_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, the `STATISTIC_COLUMNS`, `base_failed`, `kept`, `anomaly` and `threshold` for each row.

    A document fails the base rules if it has fewer than `min_words` words (including null and empty texts) or
    if more than `max_repeat_percent` of its words are repeated. The rest are kept if their anomaly score is below
    the threshold. The forest is fitted on a hash-based sample of at most `num_trees * rows_per_tree` of them.

    `labels` (`doc_id`, `quality`: 1 is good, 0 is bad) calibrate the threshold to minimize misclassified
    documents. Null labels are ignored, and the lowest is used if a document has several. Unless both classes are
    present, the threshold is DEFAULT_THRESHOLD. Duplicate rows and rows with a null id are scored like any other.
    """
    base_failed_expr = f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words AS base_failed"
    docs_with_stats = add_text_columns(
        docs.selectExpr(DOC_ID_EXPR, "text"),
        _compute_statistics,
        ", ".join(f"{s} BIGINT" for s in STATISTIC_COLUMNS),
    )
    statistics = materialize(
        docs_with_stats.selectExpr("doc_id", *STATISTIC_COLUMNS, base_failed_expr),
        "statistics",
    )

    candidates = statistics.where("NOT base_failed").selectExpr(
        f"{_FEATURES} AS features", f"xxhash64({seed:d}, *) AS lot"
    )
    sampled = (
        candidates.where(
            sample_prefilter(num_trees * rows_per_tree, candidates.count())
        )
        .orderBy("lot")
        .limit(num_trees * rows_per_tree)
    )
    feature_matrix = flatten_lists(sampled.toArrow()["features"]).reshape(
        -1, len(_RATE_EXPRS)
    )
    forest = broadcast_model(
        docs.sparkSession,
        IsolationForest.grow(feature_matrix, num_trees, rows_per_tree, seed),
    )

    @F.arrow_udf("double")
    def score_anomalies(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.value.anomaly(flatten_lists(features).reshape(-1, len(_RATE_EXPRS)))
        )

    scored = materialize(
        statistics.withColumn("anomaly", score_anomalies(F.expr(_FEATURES))),
        "anomalies",
    )
    threshold = number(
        DEFAULT_THRESHOLD
        if labels is None
        else calibrate_threshold(scored.where("NOT base_failed"), labels)
    )
    kept_expr = f"NOT base_failed AND anomaly < {threshold} AS kept"
    return scored.selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        kept_expr,
        "anomaly",
        f"{threshold} AS threshold",
    )


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the `anomaly` threshold, to three decimals, that minimizes errors. Ties resolve to the middle candidate."""
    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(*aliased_columns(good="min(quality) > 0"))
    )
    histogram = (
        scored.join(doc_labels, "doc_id")
        .groupBy(F.expr(f"floor(anomaly * {_THRESHOLD_STEPS})"), "good")
        .count()
    )
    cumulative_counts = np.zeros((_THRESHOLD_STEPS + 2, 2))
    for bin_index, is_good, count in histogram.collect():
        cumulative_counts[bin_index + 1 :, int(is_good)] += count
    if not cumulative_counts[-1].all():
        return DEFAULT_THRESHOLD
    bad_kept, good_kept = cumulative_counts.T
    errors = bad_kept + good_kept[-1] - good_kept
    best_steps = np.flatnonzero(errors == errors.min())
    return best_steps[len(best_steps) // 2] / _THRESHOLD_STEPS


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the `STATISTIC_COLUMNS` values for a UTF-8 text.

    `word_chars` counts code points. Only non-blank lines are counted, and a line is a duplicate if it equals an
    earlier one. Repeated words are those in any 5-gram that occurs more than once, including its first occurrence.
    Capitals and punctuation are ASCII only, and `n_stutters` counts words identical to the preceding word.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols, n_capitals, n_punctuation, n_non_word_bytes = (
        len(text) - len(text.translate(None, chars))
        for chars in (_SYMBOLS, _CAPITALS, _PUNCTUATION, _NON_WORD_CHAR_BYTES)
    )
    word_chars = len(text) - n_non_word_bytes
    n_dup_lines = len(lines) - len(set(lines))
    n_stutters = sum(map(eq, words, words[1:]))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        n_capitals,
        n_punctuation,
        n_stutters,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(REPEAT_WINDOW))),
        )
    )
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), np.int64) > 1)
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _compute_statistics(texts: pa.Array) -> Columns:
    return dict(
        zip(STATISTIC_COLUMNS, zip(*map(text_statistics, to_utf8_bytes(texts))))
    )
