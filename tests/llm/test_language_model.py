import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from hitloom.llm import queries
from hitloom.llm.language_model import score_documents
from hitloom.llm.lattice import END, Lattice, Vocabulary
from hitloom.llm.tokenizing import get_vocabulary_path
from tests.comparing import rows_of
from tests.llm.corpus import (
    sort_rows,
    is_held_out,
    lower_ascii,
    generate_text,
    read_rows,
    split_words,
)

TOKEN_SCORES = {
    b" ": -1,
    b"a": -1.5,
    b"b": -2,
    b" a": -2.5,
    b"ab": -3,
    b"bab": -3.5,
    b" abab": -4,
    b"\n": -4.5,
    b"z": -9,
}


@pytest.fixture(scope="module")
def model_path() -> str:
    return get_vocabulary_path(queries.SCORING_VOCABULARY)


def enumerate_segmentations(text: bytes) -> list[list[bytes]]:
    prefixes = [token for token in TOKEN_SCORES if text.startswith(token)]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :])
        ]
        if text
        else [[]]
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary(TOKEN_SCORES)
    words = [b"abab", END, b"b", b"babababa", b"aab"]
    counts = np.array([1, 2, 3, 4, 5])
    score_offset = vocabulary.prior.max() - max(TOKEN_SCORES.values())
    expected_log_probs = []
    expected_counts = Counter()
    for word, count in zip(words, counts):
        paths = enumerate_segmentations(b" " + word if word else b"\n")
        weights = [
            math.exp(sum(TOKEN_SCORES[token] + score_offset for token in path))
            for path in paths
        ]
        expected_log_probs.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights):
            for token in path:
                expected_counts[token] += count * weight / sum(weights)

    lattice = Lattice(vocabulary, words)
    token_ids_by_score = np.argsort(-vocabulary.prior)[: len(TOKEN_SCORES)]
    assert lattice.log_probabilities(vocabulary.prior) == pytest.approx(
        expected_log_probs
    )
    assert lattice.expected_counts(vocabulary.prior, counts)[
        token_ids_by_score
    ] == pytest.approx([expected_counts[token] for token in TOKEN_SCORES])


def test_long_word_is_scored_in_chunks_without_truncation(monkeypatch):
    monkeypatch.setattr("hitloom.llm.lattice.MAX_WORD_BYTES", 10)
    vocabulary = Vocabulary(TOKEN_SCORES)
    space_score, letter_score = (
        TOKEN_SCORES[token] + vocabulary.prior.max() - max(TOKEN_SCORES.values())
        for token in (b" ", b"z")
    )
    lattice = Lattice(vocabulary, [b"z" * 95, b"z"])
    expected = [space_score + 95 * letter_score, space_score + letter_score]
    assert lattice.log_probabilities(vocabulary.prior) == pytest.approx(expected)
    assert lattice.expected_counts(
        vocabulary.prior, np.array([2, 1])
    ).sum() == pytest.approx(2 * 96 + 2)


@pytest.mark.parametrize("stretch", [1, 3, 5, 10])
def test_counts_tokens_spanning_chunk_boundaries(monkeypatch, stretch):
    vocabulary = Vocabulary(TOKEN_SCORES)
    words = [b"abab" * 12, END, b"b", b"bab" * 3, b"ba" * 20 + b"b"]
    scores = vocabulary.prior
    counts = np.arange(1, 6)
    unchunked_lattice = Lattice(vocabulary, words)
    expected_log_probs = unchunked_lattice.log_probabilities(scores)
    expected_counts = unchunked_lattice.expected_counts(scores, counts)
    monkeypatch.setattr("hitloom.llm.lattice.MAX_WORD_BYTES", stretch)
    lattice = Lattice(vocabulary, words)
    assert lattice.log_probabilities(scores) == pytest.approx(
        expected_log_probs, rel=1e-12
    )
    assert lattice.expected_counts(scores, counts) == pytest.approx(
        expected_counts, rel=1e-10
    )


def test_lattice_scores_matches_reference_unigram_counts(spark, any_corpus):
    rows = read_rows(any_corpus, "documents", "doc_id", "text")
    rows = [
        (doc_id, is_held_out(doc_id, 7), [*split_words(lower_ascii(text)), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total_tokens, expected = counts.total(), []
    for doc_id, held_out, tokens in rows:
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total_tokens,
                baseline_score,
            )
        )

    result, expected = rows_of(queries.lattice_scores(spark, any_corpus)), sort_rows(
        expected
    )
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row[5] for row in result] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in result)


def test_falls_back_to_vocabulary_prior_without_training_rows(docs_of, model_path):
    vocabulary = Vocabulary.load(model_path)
    word_log_probs = Lattice(
        vocabulary, ["caffÈ".encode(), "𓀀".encode(), END]
    ).log_probabilities(vocabulary.prior)
    [row] = rows_of(
        score_documents(docs_of([(1, " CaffÈ\n𓀀 ")]), model_path, held_out="true")
    )
    assert row == (
        1,
        True,
        3,
        0,
        0,
        0,
        pytest.approx(word_log_probs.sum() / math.log(10)),
    )


def test_scores_are_independent_of_holdout_rows_and_broadcast_size(
    docs_of, model_path, no_broadcasts
):
    rng = Random(0)
    fluent_text = generate_text(rng, 200)
    rows = [
        (-2, fluent_text),
        (-1, fluent_text[::-1]),
        *((doc_id, generate_text(rng, 300)) for doc_id in range(50)),
    ]
    scores = dict(
        rows_of(
            score_documents(docs_of(rows), model_path, "doc_id < 0"), "doc_id", "score"
        )
    )
    assert scores[-2] > 0.8 * scores[-1]

    extended_df = docs_of([*rows, (-3, generate_text(rng, 5_000, "bb"))])
    rescored_df = score_documents(
        extended_df, model_path, "doc_id < 0", common_words=5
    ).where("doc_id > -3")
    assert dict(rows_of(rescored_df, "doc_id", "score")) == pytest.approx(
        scores, rel=1e-10
    )
