from collections import Counter

import numpy as np
import pyarrow as pa

from hitloom.llm import queries
from hitloom.llm.isolation_forest import IsolationForest
from hitloom.llm.quality import (
    DEFAULT_THRESHOLD,
    assess_quality,
    calibrate_threshold,
    text_statistics,
)
from hitloom.sources.datasets import load
from tests.comparing import rows_of
from tests.llm.corpus import sort_rows, read_rows, split_words


def compute_expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    duplicate_line_count = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        repeated_word_count,
        failed,
    )


def test_query_matches_brute_force(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    actual = rows_of(queries.quality_rules(spark, any_corpus))
    assert [row[:7] for row in actual] == sort_rows(
        [(doc_id, *compute_expected_statistics(text)) for doc_id, text in rows]
    )
    assert all(
        0 < anomaly <= 1 and not (failed and kept)
        for *_, failed, kept, anomaly in actual
    )


def test_text_statistics_match_known_values():
    assert text_statistics("A b c d é\n\n#x\nA b c d é\n \nA b c d é ".encode()) == (
        16,
        17,
        1,
        1,
        15,
        4,
        3,
        1,
        0,
    )
    assert text_statistics(b"no no\nno, no")[-1] == 1
    assert text_statistics(b"") == (0,) * 9


def test_predictions_match_held_out_labels(spark, medium_site):
    docs_df, labels_df = (
        load(spark, medium_site, name) for name in ("documents", "labels")
    )
    predictions_df = assess_quality(docs_df, labels_df.where("doc_id % 2 = 0")).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        rows_of(predictions_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] >= 0.97 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.9 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_outlier_has_highest_anomaly_score():
    inliers = np.random.default_rng(0).normal(size=(500, 3))
    forest = IsolationForest.grow(
        np.vstack([inliers, [[9, 9, 9]]]), trees=50, rows_per_tree=128, seed=0
    )
    assert forest.anomaly(np.array([[9.0, 9, 9]]))[0] > forest.anomaly(inliers).max()
    assert np.median(forest.anomaly(inliers)) < 0.5


def test_identical_rows_are_not_anomalous():
    rows = np.ones((20, 2))
    assert np.allclose(
        IsolationForest.grow(rows, trees=5, rows_per_tree=16, seed=0).anomaly(rows), 0.5
    )


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    scored_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2, 3, 4], "anomaly": [0.3, 0.4995, 0.7005, 0.9]})
    )
    labels_df = spark.createDataFrame(
        pa.table({"doc_id": [1, 2, 3, 3, 4], "quality": [1, 1, 0, 1, None]})
    )
    assert calibrate_threshold(scored_df, labels_df) == 0.6
    assert (
        calibrate_threshold(scored_df, labels_df.where("doc_id < 3"))
        == DEFAULT_THRESHOLD
    )
