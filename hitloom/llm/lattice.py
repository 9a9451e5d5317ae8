"""Word probabilities under a unigram model of subword pieces, marginalized over all segmentations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from hitloom.llm.arrays import sizes_to_offsets, ranges

# The end-of-document token and its piece. Neither can collide with a real word or a piece of one.
END, _END_PIECE = b"", b"\n"
_WORD_START = "▁"
MAX_WORD_BYTES = 1 << 16
# A finite stand-in for log(0), so that subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e300

# Maps positions and a column vector of piece lengths to the scores of the pieces that lead to those positions.
_PieceLookup = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Vocabulary:
    """The pieces of a SentencePiece model, stored as a byte trie. A piece's id is its node index.

    Words are prefixed with a space, and every single byte is a piece, so any word can be segmented.

    Attributes:
        prior: Each node's natural log probability under the model's scores, or -inf if the node is not a piece.
    """

    def __init__(self, piece_scores: dict[bytes, float]):
        min_score = min(piece_scores.values())
        piece_scores = {bytes([byte]): min_score for byte in range(256)} | piece_scores
        node_ids = {b"": 0}
        for piece in piece_scores:
            for length in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:length], len(node_ids))
        self._edges = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in list(node_ids)[1:]]
        )
        self._children = None
        self.prior = np.full(len(node_ids), -np.inf)
        self.prior[[node_ids[piece] for piece in piece_scores]] = list(
            piece_scores.values()
        )
        self.prior -= np.logaddexp.reduce(self.prior)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are merge ranks, which are converted using Zipf's law.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        )
        return cls(
            {
                piece: score
                for piece, score in zip(pieces, scores)
                if _fits_in_word(piece)
            }
        )

    def children(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0. The dense table is built once per Python worker."""
        if self._children is None:
            self._children = np.zeros(
                len(self.prior) << 8, np.min_scalar_type(len(self.prior))
            )
            self._children[self._edges] = np.arange(1, len(self.prior))
        return self._children.take(nodes << 8 | next_bytes).astype(np.int32)


def _fits_in_word(piece: bytes) -> bool:
    body = piece.removeprefix(b" ")
    return b"".join(body.split()) == body


class Lattice:
    """The segmentation lattice of a batch of words. The forward-backward recursions are vectorized across words.

    The words are concatenated into one array, each preceded by a separator that no piece covers. The forward
    value at a position sums over the segmentations up to the end of its byte, and the backward value over the rest.

    The recursions take one step per byte, so a word longer than MAX_WORD_BYTES is split into chunks of that length,
    processed in parallel. Each starts from the previous chunk's last values, so pieces that span chunks still count.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]):
        encoded_words = [b" " + word if word != END else _END_PIECE for word in words]
        self._size = len(vocabulary.prior)
        self._lengths = np.fromiter(map(len, encoded_words), np.int64)
        self._origins = sizes_to_offsets(self._lengths + 1)[:-1]
        data = np.frombuffer(b"\t".join([b"", *encoded_words, b""]), np.uint8)

        # Layer n holds, for each position, the trie node of the n + 1 bytes that end there.
        layers = []
        positions = np.flatnonzero(data != ord("\t"))
        nodes = np.zeros(len(positions), np.int32)
        while len(positions):
            nodes = vocabulary.children(nodes, data[positions])
            layers.append(np.zeros(len(data), np.int32))
            layers[-1][positions] = nodes
            positions = positions[nodes > 0] + 1
            nodes = nodes[nodes > 0]
        self._nodes = np.array(layers[:-1])
        self._spans = np.arange(1, len(self._nodes) + 1)[:, None]

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, given the log probability of each piece."""
        return self._forward(scores[self._nodes])[self._origins + self._lengths]

    def expected_counts(
        self, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under `scores`, weighting the words by `word_counts`."""
        edge_scores = scores[self._nodes]
        forward = self._forward(edge_scores)
        backward = self._backward(edge_scores)
        log_weights = np.log(word_counts) - forward[self._origins + self._lengths]
        backward[:-1] += log_weights.repeat(self._lengths + 1)
        layers, positions = np.nonzero(edge_scores > -np.inf)
        edge_counts = np.exp(
            forward[positions - layers - 1]
            + edge_scores[layers, positions]
            + backward[positions]
        )
        return np.bincount(self._nodes[layers, positions], edge_counts, self._size)

    def _forward(self, edge_scores: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._origins,
            1,
            lambda positions, spans: edge_scores[: len(spans)].take(positions, axis=1),
        )

    def _backward(self, edge_scores: np.ndarray) -> np.ndarray:
        # Use negative indices, so a span past the end wraps to the first positions, where no piece that long ends.
        ends = self._origins + self._lengths - edge_scores.shape[1]
        return self._sweep(
            ends, -1, lambda positions, spans: edge_scores[spans - 1, positions + spans]
        )

    def _sweep(
        self, starts: np.ndarray, direction: int, lookup_scores: _PieceLookup
    ) -> np.ndarray:
        """Compute the log probability at every position, moving in `direction` from each word's entry in `starts`."""
        log_probs = np.zeros(self._nodes.shape[1])
        chunk_counts = -(-self._lengths // MAX_WORD_BYTES)
        offsets = ranges(0, chunk_counts) * MAX_WORD_BYTES
        starts = starts.repeat(chunk_counts) + direction * offsets
        remaining = self._lengths.repeat(chunk_counts) - offsets
        if len(non_final_starts := starts[remaining > MAX_WORD_BYTES]):
            self._carry(log_probs, non_final_starts, direction, lookup_scores)
        for step, active_starts in _iter_active_positions(
            starts, np.minimum(remaining, MAX_WORD_BYTES)
        ):
            positions = active_starts + direction * step
            spans = self._spans if len(non_final_starts) else self._spans[:step]
            log_probs[positions] = _logsumexp(
                log_probs[positions - direction * spans]
                + lookup_scores(positions, spans)
            )
        return log_probs

    def _carry(
        self,
        log_probs: np.ndarray,
        starts: np.ndarray,
        direction: int,
        lookup_scores: _PieceLookup,
    ) -> None:
        """Fill in the last k values of the full chunks at `starts`, where k is the length of the longest piece.

        They are weighted sums of the k values before the chunk. The transfer matrices, with shape [to position,
        from position, chunk] and the nearest position first, are computed for all chunks at once, then applied in order.
        """
        transfer = np.where(self._spans == self._spans.T, 0, _LOG_ZERO)[
            :, :, None
        ].repeat(len(starts), axis=2)
        for step in range(1, MAX_WORD_BYTES + 1):
            next_row = _logsumexp(
                transfer
                + lookup_scores(starts + direction * step, self._spans)[:, None]
            )
            transfer = np.concatenate([next_row[None], transfer[:-1]])
        for chunk, prev_positions in enumerate(
            starts[:, None] - direction * (self._spans.T - 1)
        ):
            log_probs[prev_positions + direction * MAX_WORD_BYTES] = _logsumexp(
                (transfer[:, :, chunk] + log_probs[prev_positions]).T
            )


def _iter_active_positions(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each step, counting from 1, with the start positions of the chunks that are at least that long."""
    order = np.argsort(lengths)
    starts, lengths = starts[order], lengths[order]
    for step, first_active in enumerate(
        np.searchsorted(lengths, np.arange(lengths[-1]), "right"), 1
    ):
        yield step, starts[first_active:]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp over each column. Every single byte is a piece, so at least one term is finite."""
    column_max = terms.max(axis=0)
    return column_max + np.log(np.exp(np.maximum(terms - column_max, -100)).sum(axis=0))
