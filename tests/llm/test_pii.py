"""PII detection and redaction tests. All names, addresses, numbers and keys are synthetic."""

import re
import time
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from hitloom.llm import queries
from hitloom.llm.crf import Graph, ConditionalRandomField
from hitloom.llm.pii import redact_pii, train_tagger
from hitloom.llm.pii_examples import generate_training_examples
from hitloom.llm.pii_patterns import Span, find_pattern_spans
from hitloom.llm.pii_tagger import PiiTagger
from hitloom.sources.datasets import load
from tests.comparing import rows_of
from tests.llm.corpus import sort_rows, read_rows

SECRET_KEY = "9f8e7d6c5b4a39281706aabb"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_expected_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(char) for char in reversed(candidate) if char in "0123456789"]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, small_site):
    return train_tagger(load(spark, small_site, "documents"))


def find_added_matches(tagger, text: str) -> list[tuple[str, str]]:
    [(_, spans)] = tagger.tag([text])
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_query_matches_reference_patterns(spark, any_corpus):
    expected = []
    for doc_id, text in read_rows(any_corpus, "documents", "doc_id", "text"):
        spans = find_expected_spans(text or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(formatted_spans).encode()).hexdigest(),
                formatted_spans,
            )
        )
    actual, expected = rows_of(queries.personal_data(spark, any_corpus)), sort_rows(
        expected
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        set(expected_row[-1]) <= set(actual_row[-1].split(","))
        for actual_row, expected_row in zip(actual, expected)
    )


def test_optimized_patterns_match_reference_patterns():
    rng = Random(0)
    fragments = [*"a@..-_ +(é01", "@b.c", "25", "256", "1.2.3", "4111 1111 1111 1111"]
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert find_pattern_spans(text) == find_expected_spans(text), text


def test_tags_long_repetitive_inputs_in_linear_time(tagger):
    start_time = time.process_time()
    tagger.tag(
        [fragment * 100_000 + "x" for fragment in ("1", "a@", "1 ", "a-", "+1(")]
        + ["1" * 9_000 + ".1.1.1"]
    )
    assert time.process_time() - start_time < 20


def test_skip_edges_propagate_name_labels_to_distant_mentions(tagger):
    suffix = (
        " wrote in. "
        + "and so on " * 500
        + "until Okonkwo left for Lisbon and stayed in Lisbon."
    )
    assert find_added_matches(tagger, "then Dr. Ada Okonkwo" + suffix) == [
        ("name", "Ada Okonkwo"),
        ("name", "Okonkwo"),
    ]
    assert find_added_matches(tagger, "then somebody" + suffix) == []


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (
            "try +1 (202) 555-0143 by day, or else 555-0143 but not 555-0199",
            [("phone", "555-0143")],
        ),
        (
            "paid with 4111 1111 1111 1111, yes the one ending in 1111, in 2024",
            [("card", "1111")],
        ),
        (
            "write to mira.voss@mail.example as soon as Mira Voss is back",
            [("name", "Mira Voss")],
        ),
        (f'token = "{SECRET_KEY}" so use {SECRET_KEY}', [("secret", SECRET_KEY)] * 2),
        ("The order 12345 left Lisbon on 2024-03-09 with commit 9f8e7d6c5b4a.", []),
        ("The mail of the.42@mail.example is the best. The end.", []),
    ],
)
def test_crf_adds_expected_spans_beyond_pattern_matches(tagger, text, spans):
    assert find_added_matches(tagger, text) == spans


def test_detects_held_out_mentions_without_flagging_clean_texts(tagger, medium_site):
    clean_texts = [
        text
        for [text] in read_rows(medium_site, "documents", "text")
        if not re.search("[0-9@]", text)
    ]
    assert not any(spans for _, spans in tagger.tag(clean_texts))

    texts, labelled_spans = zip(*generate_training_examples(clean_texts, 200, seed=7))
    predicted = {
        (doc_idx, span)
        for doc_idx, (matches, spans) in enumerate(tagger.tag(texts))
        for span in matches + spans
    }
    expected = {
        (doc_idx, span)
        for doc_idx, spans in enumerate(labelled_spans)
        for span in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_beliefs_on_a_tree_match_exact_marginals():
    rng = np.random.default_rng(0)
    crf = ConditionalRandomField(rng.normal(size=(3, 4)), rng.normal(size=(2, 3, 3)))
    graph = Graph(
        np.arange(4)[:, None], [np.array([[0, 1], [1, 2]]), np.array([[1], [3]])]
    )
    marginals = np.zeros((3, 4))
    for a, b, c, d in product(range(3), repeat=4):
        pairwise_score = (
            crf.pairwise[0, a, b] + crf.pairwise[0, b, c] + crf.pairwise[1, b, d]
        )
        marginals[[a, b, c, d], range(4)] += np.exp(
            crf.unary[[a, b, c, d], range(4)].sum() + pairwise_score
        )
    assert np.allclose(crf.beliefs(graph), marginals / marginals.sum(axis=0), atol=0.01)


def test_redaction(docs_of, tagger):
    texts = [
        "😀 Mr. Okonkwo is at a@10.0.0.1 or +44 20 7946 0000.",
        "Nothing here.",
        "",
        None,
    ]
    redacted_df = redact_pii(docs_of(enumerate(texts)), tagger)
    expected = ["😀 Mr. [NAME] is at [EMAIL] or [PHONE].", *texts[1:]]
    assert rows_of(redacted_df, "doc_id", "text") == list(enumerate(expected))


def test_tagger_fitted_on_labelled_spans_detects_names_without_cues(docs_of):
    training_examples = [
        (f"we met {name} there", [Span("name", 7, 7 + len(name))])
        for name in ("Ada", "Mira", "Voss") * 5
    ]
    redacted_df = redact_pii(
        docs_of([(1, "they saw Okonkwo leave"), (2, None)]),
        PiiTagger.fit(training_examples),
    )
    assert rows_of(redacted_df, "doc_id", "text") == [
        (1, "they saw [NAME] leave"),
        (2, None),
    ]
