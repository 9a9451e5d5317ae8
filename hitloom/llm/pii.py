"""Detect and redact personally identifiable information (PII) in one pass over a corpus, without a shuffle."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.pii_examples import generate_training_examples
from hitloom.llm.pii_patterns import Span
from hitloom.llm.pii_tagger import PREFILTER_PATTERN, ENTITY_KINDS, PiiTagger
from hitloom.llm.tasks import (
    TEXT_EXPR,
    Columns,
    add_text_columns,
    broadcast_model,
    sample_prefilter,
    unique_column_name,
)

_EXCERPT_CHARS = 400
_SPANS_SCHEMA = (
    "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
)


def train_tagger(docs: DataFrame, examples: int = 400, seed: int = 0) -> PiiTagger:
    """Train a tagger on synthetic PII mentions inserted into excerpts of at most `examples` documents.

    The excerpts provide non-PII background text from the corpus. They are sampled by hash, and any that might
    contain real PII are excluded. With an empty corpus, training uses only the synthetic mentions. To train on
    your own labelled spans, use `PiiTagger.fit` instead.
    """
    start_expr = f"1 + pmod(hash(text), greatest(length(text) - {_EXCERPT_CHARS}, 1))"
    hashed_docs = docs.selectExpr("text", f"xxhash64({seed:d}, doc_id, text) AS lot")
    sample = (
        hashed_docs.where(sample_prefilter(examples, docs.count()))
        .orderBy("lot")
        .limit(examples)
    )
    excerpts = (
        sample.selectExpr(f"substr({TEXT_EXPR}, {start_expr}, {_EXCERPT_CHARS})")
        .toArrow()
        .column(0)
    )
    background_texts = excerpts.filter(
        pc.invert(pc.match_substring_regex(excerpts, PREFILTER_PATTERN))
    ).to_pylist()
    tagger = PiiTagger.fit(
        generate_training_examples(sorted(set(background_texts)), examples, seed)
    )
    # Every synthetic PII mention traces back to a cue or a pattern match, so texts with neither can be skipped.
    return replace(tagger, evidence=PREFILTER_PATTERN)


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each PII span, and whether it was found `by_pattern`.

    Offsets are in code points, end exclusive. Spans are sorted by kind, in `ENTITY_KINDS` order, and then by
    start. Pattern matches of different kinds may overlap, but spans predicted by the tagger never overlap another.
    A null or empty text has no spans. Each row is tagged independently, so duplicate rows get identical spans.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> Columns:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, _, pattern_spans, predicted_spans in _tag_texts(
            broadcast_tagger.value, texts
        ):
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in predicted_spans
            ]
            spans_by_row[row] = sorted(
                spans, key=lambda span: (ENTITY_KINDS.index(span[0]), span[1])
            )
        return {"spans": spans_by_row}

    return add_text_columns(docs, detect_batch, _SPANS_SCHEMA)


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, are unchanged.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)
    redacted_col = unique_column_name(docs, "_redacted")

    def redact_batch(texts: pa.Array) -> Columns:
        redacted_texts = [None] * len(texts)
        for row, text, pattern_spans, predicted_spans in _tag_texts(
            broadcast_tagger.value, texts
        ):
            if pattern_spans or predicted_spans:
                redacted_texts[row] = _redact(text, pattern_spans + predicted_spans)
        return {redacted_col: redacted_texts}

    redacted_df = add_text_columns(docs, redact_batch, f"{redacted_col} STRING")
    return redacted_df.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _tag_texts(
    tagger: PiiTagger, texts: pa.Array
) -> list[tuple[int, str, list[Span], list[Span]]]:
    """Return (row index, text, pattern spans, predicted spans) for each text that passes the tagger's prefilter."""
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, tagger.evidence))
    candidates = texts.take(row_indices).to_pylist()
    return [
        (row, text, *spans)
        for row, text, spans in zip(row_indices, candidates, tagger.tag(candidates))
    ]


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
