"""Language identification by Ziv-Merhav cross-parsing entropy.

Each language has a suffix automaton built from labeled text. A document is parsed greedily into the longest
phrases that the automaton accepts. Encoding a phrase costs log2(reference length) bits, and the language
that needs the fewest bits is predicted. The score also includes a raw byte encoding as a baseline, so a text
that no language compresses scores low. Prediction is a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.sql import string_array_literal
from hitloom.llm.arrays import to_utf8_bytes, sizes_to_offsets
from hitloom.llm.suffix_automaton import PADDING, PhraseCounter, build_suffix_automaton
from hitloom.llm.tasks import (
    Columns,
    add_text_columns,
    broadcast_model,
    sample_prefilter,
)
from hitloom.operators.ranking import top_n_per_group

UNDETERMINED = "und"

_EXCERPT_CHARS = 512
# Texts are split into lanes of this length for vectorized parsing. Each lane starts a new phrase in every language.
_LANE_BYTES = 256
_EARLY_EXIT_MARGIN = 50
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's label, approximate document count, and the length and automaton of its reference text."""

    name: str
    documents: int
    reference_bytes: int
    transitions: np.ndarray


def train_language_profiles(
    labeled_df: DataFrame, sample_size: int = 512
) -> list[LanguageProfile]:
    """Build a suffix automaton for each `lang` from the `text` of a sample of the rows.

    `sample_size` is divided equally among the languages, with at least one row each. Each row contributes
    a 512-character excerpt, so the model size is independent of the corpus size. Rows and excerpts are
    sampled by hash, so training is deterministic. Rows with no label or no letters are skipped, and
    duplicate rows and excerpts count once.
    """
    valid_df = labeled_df.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "CAST(lang AS STRING) AS lang", "text", "xxhash64(doc_id, text) AS lot"
    )
    if not (
        doc_counts := dict(
            valid_df.groupBy("lang").agg(F.approx_count_distinct("lot")).collect()
        )
    ):
        return []
    rows_per_lang = max(sample_size // len(doc_counts), 1)
    doc_count_expr = f"map_from_arrays({string_array_literal(doc_counts)}, array({', '.join(map(str, doc_counts.values()))}))[lang]"

    random_excerpt = f"substr(text, 1 + pmod(hash(text), greatest(length(text) - {_EXCERPT_CHARS}, 1)), {_EXCERPT_CHARS})"
    first_letter_excerpt = (
        rf"substr(text, regexp_instr(text, '\\p{{L}}'), {_EXCERPT_CHARS})"
    )
    excerpt_expr = rf"make_valid_utf8(IF({random_excerpt} RLIKE '\\p{{L}}', {random_excerpt}, {first_letter_excerpt})) AS excerpt"
    excerpts_df = (
        valid_df.where(sample_prefilter(rows_per_lang, doc_count_expr))
        .selectExpr("lang", "lot", excerpt_expr)
        .distinct()
    )
    sample = top_n_per_group(excerpts_df, "lang", ["lot"], rows_per_lang)
    automata_df = sample.groupBy("lang").applyInArrow(
        _build_automaton, "lang STRING, size BIGINT, transitions BINARY"
    )
    return [
        LanguageProfile(
            name,
            doc_counts[name],
            size,
            np.frombuffer(transitions, np.int32).reshape(-1, 3),
        )
        for name, size, transitions in sorted(automata_df.collect())
    ]


def identify_language(
    docs: DataFrame, profiles: Sequence[LanguageProfile]
) -> DataFrame:
    """Add the predicted language `lang_pred` and a confidence `score` from 0 to 1. Only `text` is read.

    Case, digits and ASCII punctuation are ignored. A text that is null or has no letters gets `und` with
    score 0, as does every text if there are no profiles. Ties in encoding cost go to the more frequent
    language, then to the first by name. Duplicate rows get the same prediction. A text in a script not
    seen in training gets the closest language, with a score that approaches 0 as the text gets longer.
    """
    parser = broadcast_model(docs.sparkSession, _PhraseParser(profiles))
    return add_text_columns(
        docs,
        lambda texts: parser.value.predict(texts),
        "lang_pred STRING, score DOUBLE",
    )


def _build_automaton(sample: pa.Table) -> pa.Table:
    reference = b"".join(dict.fromkeys(_normalize(sample.sort_by("place")["excerpt"])))
    transitions = build_suffix_automaton(reference).tobytes()
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "size": [len(reference)],
            "transitions": [transitions],
        }
    )


def _normalize(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to lowercase words separated by single spaces, with a leading and a trailing space."""
    delimiter = bytes([PADDING])
    joined = b"".join(
        b" %b %b" % (text, delimiter) for text in to_utf8_bytes(pc.utf8_lower(texts))
    )
    data = np.frombuffer(joined.translate(_NON_LETTERS_TO_SPACE), np.uint8)
    is_non_space = data != 0x20
    return (
        data[np.append(True, is_non_space[1:] | is_non_space[:-1])]
        .tobytes()
        .split(delimiter)[:-1]
    )


class _PhraseParser:
    """Parses texts against every language. The dense transition tables are built once per Python worker."""

    def __init__(self, profiles: Sequence[LanguageProfile]):
        self._languages = profiles
        self._counters = []

    def predict(self, texts: pa.Array) -> Columns:
        if not self._languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        normalized = _normalize(texts)
        phrase_counts = self._count_phrases(normalized)
        bits_per_phrase = np.log2(
            [[profile.reference_bytes] for profile in self._languages]
        )
        bits = phrase_counts * bits_per_phrase - np.log2(
            [[profile.documents] for profile in self._languages]
        )

        # Scale margins by the standard deviation of a phrase count, estimated as half its square root.
        noise_scale = bits_per_phrase.mean() * np.sqrt(phrase_counts.min(axis=0)) / 2
        uncompressed_bits = [8 * len(text) for text in normalized]
        margins = (
            bits.min(axis=0) - np.vstack([bits, uncompressed_bits])
        ) / noise_scale
        scores = 1 / np.exp(np.minimum(margins, _EARLY_EXIT_MARGIN)).sum(axis=0)
        predictions = np.array([profile.name for profile in self._languages], object)[
            bits.argmin(axis=0)
        ]
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": scores * has_letter,
        }

    def _count_phrases(self, texts: list[bytes]) -> np.ndarray:
        """Return phrase counts with shape [language, text]."""
        self._counters = self._counters or [
            PhraseCounter(profile.transitions) for profile in self._languages
        ]
        lane_counts = [math.ceil(len(text) / _LANE_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * _LANE_BYTES, bytes([PADDING]))
            for text, count in zip(texts, lane_counts)
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        phrases_per_lane = np.array(
            [counter.count(lanes) for counter in self._counters]
        )
        return np.add.reduceat(
            phrases_per_lane, sizes_to_offsets(lane_counts)[:-1], axis=1
        )
