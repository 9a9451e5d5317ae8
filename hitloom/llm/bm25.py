"""A single shard of a BM25 inverted index over token ids."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hitloom.llm.arrays import sizes_to_offsets, sizes_to_slices

K1, B = 1.2, 0.75


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics shared by all shards, so that scores are comparable across shards."""

    idf: np.ndarray
    mean_length: float
    documents: int
    is_shared: np.ndarray

    @classmethod
    def of(
        cls, document_frequencies: np.ndarray, documents: int, num_tokens: int
    ) -> "CorpusStatistics":
        idf = np.log1p(
            (documents - document_frequencies + 0.5) / (document_frequencies + 0.5)
        )
        return cls(
            idf,
            num_tokens / max(documents, 1),
            int(documents),
            document_frequencies > 1,
        )

    def weights(
        self, terms: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute the BM25 weight of each term from its term frequency and document length."""
        saturation = K1 * (1 - B + B * lengths / self.mean_length)
        return self.idf[terms] * frequencies * (K1 + 1) / (frequencies + saturation)

    def bag_weights(self, bags: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated terms of all bags and their BM25 weights."""
        (terms, frequencies), sizes = np.concatenate(bags, axis=1, dtype=np.int64), [
            bag.shape[1] for bag in bags
        ]
        lengths = np.diff(
            sizes_to_offsets(frequencies)[sizes_to_offsets(sizes)]
        ).repeat(sizes)
        return terms, self.weights(terms, frequencies, lengths)

    def term_type(self) -> np.dtype:
        """Return the smallest dtype that fits every term id, including the query padding term."""
        return np.min_scalar_type(len(self.idf))

    def weight_limit(self) -> float:
        """Return a strict upper bound on any term weight."""
        return self.idf.max() * (K1 + 1)

    def query_for(self, document: np.ndarray, size: int) -> np.ndarray:
        """Return the document's top-weighted terms, padded to `size` with an out-of-vocabulary term.

        Terms that also occur in another document rank first.
        """
        return self.queries_for(build_term_bags([document]), size)[0]

    def queries_for(self, bags: Sequence[np.ndarray], size: int) -> np.ndarray:
        """Build one query per bag. This is the batch version of `query_for`."""
        terms, weights = self.bag_weights(bags)
        sort_keys = -weights * self.is_shared[terms]
        queries = np.full((len(bags), size), len(self.idf))
        for query, part in zip(
            queries, sizes_to_slices([bag.shape[1] for bag in bags])
        ):
            query[: part.stop - part.start] = terms[part][
                sort_keys[part].argsort(kind="stable")[:size]
            ]
        return queries


def build_term_bags(documents: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Build each document's bag of words: a two-row array of its sorted distinct terms and their frequencies.

    All bags share the smallest unsigned dtype that fits their values.
    """
    terms, frequencies, sizes = _count_terms(documents)
    stacked = np.array([terms, frequencies], np.uint32)
    stacked = stacked.astype(np.min_scalar_type(stacked.max(initial=0)))
    return [stacked[:, part] for part in sizes_to_slices(sizes)]


def _count_terms(
    documents: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms (concatenated), their frequencies, and the distinct count per document."""
    # Use uint32 because most CPUs have SIMD sorting for 32-bit integers but not for narrower types.
    tokens = np.concatenate(documents, dtype=np.uint32, casting="unsafe")
    lengths = list(map(len, documents))
    for part in sizes_to_slices(lengths):
        tokens[part].sort()
    is_boundary = np.ones(len(tokens) + 1, bool)
    offsets = sizes_to_offsets(lengths)
    np.not_equal(tokens[1:], tokens[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        tokens.take(boundaries[:-1]),
        np.diff(boundaries),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def build_postings(
    documents: Sequence[np.ndarray], vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and frequency of every posting, sorted by term and then document."""
    dtype = np.uint32 if vocab_size * len(documents) < 1 << 32 else np.int64
    pairs = np.concatenate(documents, dtype=dtype) * dtype(len(documents))
    pairs += np.repeat(
        np.arange(len(documents), dtype=dtype), list(map(len, documents))
    )
    pairs, frequencies = np.unique(pairs, return_counts=True)
    terms = pairs // dtype(len(documents))
    return terms, pairs - terms * dtype(len(documents)), frequencies


class InvertedIndex:
    """Precomputed BM25 weights, stored by term for scoring and by document for building queries."""

    def __init__(self, documents: Sequence[np.ndarray], statistics: CorpusStatistics):
        terms, frequencies, sizes = _count_terms(documents)
        self._terms = terms.astype(np.intp)
        self._of_document = list(sizes_to_slices(sizes))
        weights = statistics.weights(
            self._terms, frequencies, np.repeat(list(map(len, documents)), sizes)
        )
        document_frequencies = np.bincount(self._terms, minlength=len(statistics.idf))
        self._negated = -weights * (document_frequencies > 1).take(self._terms)

        term_order = terms.astype(statistics.term_type()).argsort(kind="stable")
        self._holders = np.arange(len(sizes)).repeat(sizes).take(term_order)
        self._weights = weights.take(term_order)
        self._starts = sizes_to_offsets(document_frequencies)

    def query_for(self, doc_index: int, size: int) -> np.ndarray:
        """Return the document's top-weighted terms. Terms shared with another document in the shard rank first."""
        part = self._of_document[doc_index]
        return self._terms[part][self._negated[part].argsort(kind="stable")[:size]]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Score every document against a query of distinct terms."""
        parts = [
            slice(0),
            *map(slice, self._starts[terms].tolist(), self._starts[1:][terms].tolist()),
        ]
        doc_indices = np.concatenate([self._holders[part] for part in parts])
        return np.bincount(
            doc_indices,
            np.concatenate([self._weights[part] for part in parts]),
            len(self._of_document),
        )
