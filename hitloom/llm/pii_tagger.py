"""A skip-chain conditional random field (CRF) for PII tagging (after Sutton and McCallum 2004).

The nodes are candidate PII tokens: pattern matches, numbers, and words containing an uppercase letter
or a digit. Chain edges connect adjacent tokens. Skip edges connect identical or similar tokens at any
distance, so a name that is introduced once, or a phone number that is written once in full, is detected
throughout the document. Each token is linked only to its first and previous occurrences rather than to
all of them, which keeps the graph size linear in the text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import regex

from hitloom.llm.crf import Graph, ConditionalRandomField
from hitloom.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    find_pattern_spans,
)

ENTITY_KINDS = (*PATTERN_KINDS, "name", "secret")
LABELS = ("outside", *ENTITY_KINDS)

# Cue words that precede each kind of PII. A period after an abbreviation is not a sentence boundary.
ABBREVIATIONS = ("mr", "mrs", "ms", "dr", "prof", "mme", "sr", "sra", "tel")
CUE_WORDS = {
    "name": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "dear",
        "name",
        "named",
        "signed",
        "herr",
        "frau",
        "monsieur",
        "madame",
        "mme",
        "señor",
        "señora",
        "sr",
        "sra",
    ),
    "secret": (
        "token",
        "key",
        "api_key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "bearer",
    ),
    "phone": ("phone", "telephone", "tel", "mobile", "fax", "call"),
    "card": ("card", "visa", "mastercard", "ending"),
}
_KIND_BY_CUE_WORD = {word: kind for kind, words in CUE_WORDS.items() for word in words}
_LINKING_WORDS = ("is", "in", "on", "at", "number", "")

# RE2 prefilter for texts that may contain a pattern match or a cue word.
PREFILTER_PATTERN = rf"(?i)[0-9@]|(?:^|[^a-z])(?:{'|'.join(_KIND_BY_CUE_WORD)})[^a-z]"

CHAIN, EQUAL, SIMILAR = range(3)

_TOKEN_PATTERN = regex.compile(
    r"(?<![\w-])(?:(?P<number>\(?[0-9](?:[ ().-]{0,2}[0-9]){0,24}(?![\w-]))|\p{Lu}[\w-]*+|[\p{L}_-]*+[0-9][\w-]*+)"
)
# Matched against the reversed text before a token: captures the separator and the two preceding words.
_CONTEXT_PATTERN = re.compile(r"(\W*)(\w*) ?(\w*)")
_CONTEXT_CHARS = 32
_SENTENCE_ENDS = frozenset(".!?\n")


class Token(NamedTuple):
    start: int
    end: int
    shape: str


@dataclass(frozen=True)
class PiiTagger:
    """A PII tagger backed by a trained CRF.

    Attributes:
        features: Maps each feature to its index in the CRF. Index 0 is reserved for unknown features.
        evidence: An RE2 prefilter that a text must match for the CRF to detect anything. The default matches any text.
    """

    field: ConditionalRandomField
    features: dict[tuple, int]
    evidence: str = ""

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> PiiTagger:
        """Train on texts annotated with PII spans. Pattern matches are labeled as PII even if not annotated."""
        builder, labels = _GraphBuilder(), []
        for text, spans in examples:
            matches = find_pattern_spans(text)
            for token in builder.add(text, matches):
                kinds = (
                    span.kind
                    for span in (*matches, *spans)
                    if span.start < token.end and token.start < span.end
                )
                labels.append(LABELS.index(next(kinds, "outside")))
        feature_ids = {
            feature: index
            for index, feature in enumerate(dict.fromkeys(builder.features), 1)
        }
        crf = ConditionalRandomField.fit(
            builder.graph(feature_ids),
            np.array(labels, int),
            len(LABELS),
            len(feature_ids) + 1,
        )
        return cls(crf, feature_ids)

    def tag(
        self, texts: Sequence[str], min_belief: float = 0.5
    ) -> list[tuple[list[Span], list[Span]]]:
        """Return each text's pattern matches and the additional spans that the CRF predicts outside them."""
        builder = _GraphBuilder()
        matches_by_text = [find_pattern_spans(text) for text in texts]
        tokens_by_text = [
            builder.add(text, matches) for text, matches in zip(texts, matches_by_text)
        ]
        beliefs = self.field.beliefs(builder.graph(self.features))
        labels = iter(
            np.where(
                beliefs.max(axis=0) >= min_belief, beliefs.argmax(axis=0), 0
            ).tolist()
        )
        return [
            (matches, _spans(text, zip(tokens, labels)))
            for text, matches, tokens in zip(texts, matches_by_text, tokens_by_text)
        ]


class _GraphBuilder:
    """Batches the tokens of multiple texts into one graph, with no edges between texts."""

    def __init__(self):
        self.features: list[tuple] = []
        self.edges: tuple[list, ...] = ([], [], [])
        self.size = 0

    def add(self, text: str, matches: Sequence[Span]) -> list[Token]:
        tokens = list(_tokenize(text, matches))
        words = set(text.split())
        first_nodes = {}
        latest_nodes = {}
        previous_end = None
        for node, (start, end, shape) in enumerate(tokens, self.size):
            form = text[start:end].lower()
            cue, is_sentence_start = _context_features(text, start)
            appears_lowercase = shape in ("title", "upper") and form in words
            self.features += [
                (shape,),
                (shape, "cue", cue),
                (shape, is_sentence_start, appears_lowercase),
            ]
            if previous_end == start - 1 and text[previous_end] == " ":
                self.edges[CHAIN].append((node - 1, node))
            if form in first_nodes:
                self.edges[EQUAL].extend(
                    (earlier, node)
                    for earlier in {first_nodes[form], latest_nodes[form]}
                )
            first_nodes.setdefault(form, node)
            latest_nodes[form], previous_end = node, end

        # Only a token's first occurrence gets SIMILAR edges; beliefs propagate to the rest through EQUAL edges.
        node_by_key = {}
        for form, node in first_nodes.items():
            for key in _similarity_keys(form, tokens[node - self.size].shape):
                if node_by_key.setdefault(key, node) != node:
                    self.edges[SIMILAR].append((node_by_key[key], node))
        self.size += len(tokens)
        return tokens

    def graph(self, feature_ids: dict[tuple, int]) -> Graph:
        features = np.array(
            [feature_ids.get(feature, 0) for feature in self.features], int
        ).reshape(-1, 3)
        return Graph(
            features, [np.array(pairs, int).reshape(-1, 2).T for pairs in self.edges]
        )


def _tokenize(text: str, matches: Sequence[Span]) -> Iterator[Token]:
    """Yield candidate tokens in order. A pattern match becomes a single token with its kind as the shape."""
    position = 0
    for kind, start, end in [
        *sorted(matches, key=lambda span: span.start),
        Span("", len(text), len(text)),
    ]:
        if start >= position:
            yield from (
                Token(*match.span(), _token_shape(match))
                for match in _TOKEN_PATTERN.finditer(text, position, start)
            )
            if kind:
                yield Token(start, end, kind)
        position = max(position, end)


def _token_shape(match: regex.Match) -> str:
    word = match[0]
    if match.lastgroup == "number":
        length_bucket = sum(
            len(extract_digits(word)) > limit for limit in (3, 4, 6, 12)
        )
        return f"{'plain' if word.isdigit() else 'grouped'} number {length_bucket}"
    if not word.isalpha() and extract_digits(word):
        return f"code {sum(len(word) > limit for limit in (7, 19))}"
    return "upper" if word.isupper() else "title"


def _context_features(text: str, start: int) -> tuple[str | None, bool]:
    """Return the PII kind indicated by a preceding cue word, and whether the token starts a sentence."""
    reversed_context = text[max(start - _CONTEXT_CHARS, 0) : start].lower()[::-1]
    separator, previous_word, earlier_word = _CONTEXT_PATTERN.match(
        reversed_context
    ).groups()
    previous_word = previous_word[::-1]
    if not previous_word or not (
        _SENTENCE_ENDS.isdisjoint(separator) or previous_word in ABBREVIATIONS
    ):
        return None, True
    return (
        _KIND_BY_CUE_WORD.get(
            earlier_word[::-1] if previous_word in _LINKING_WORDS else previous_word
        ),
        False,
    )


def _similarity_keys(form: str, shape: str) -> list[str]:
    """Return the keys that link similar tokens: names, also within an email's local part, or a number's last four digits."""
    if shape == "email":
        return re.findall("[a-z]{3,}", form.partition("@")[0])
    if shape in ("card", "phone") or "number" in shape:
        return re.findall("[0-9]{4}$", extract_digits(form))
    return [form] if shape == "title" else []


def _spans(text: str, labeled_tokens: Iterator[tuple[Token, int]]) -> list[Span]:
    """Return spans for the PII tokens that no pattern matched, merging adjacent tokens of the same kind."""
    spans = []
    for (start, end, shape), label in labeled_tokens:
        if label and shape not in PATTERN_KINDS:
            kind = LABELS[label]
            extends_previous = (
                spans
                and (spans[-1].kind, spans[-1].end) == (kind, start - 1)
                and text[start - 1] == " "
            )
            spans.append(
                Span(kind, spans.pop().start if extends_previous else start, end)
            )
    return spans
