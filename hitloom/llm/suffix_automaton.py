"""Cross-parsing: greedily split a text into the longest phrases that occur in a reference text."""

import numpy as np

PADDING = 0xFF  # This byte never occurs in valid UTF-8.


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the suffix automaton of `reference` as (state, byte, next state) rows. State 0 is the initial state."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last_state = 0
    for byte in reference:
        state, new_state = last_state, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[last_state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = new_state
            state = suffix_links[state]
        if state >= 0:
            suffix_links[new_state] = next_state = edges[state][byte]
            if lengths[next_state] > lengths[state] + 1:
                # The shorter substrings of `next_state` gain an end position, so split them off into a clone.
                clone = len(edges)
                edges.append(dict(edges[next_state]))
                suffix_links.append(suffix_links[next_state])
                lengths.append(lengths[state] + 1)
                suffix_links[new_state] = suffix_links[next_state] = clone
                while state >= 0 and edges[state][byte] == next_state:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        last_state = new_state
    transitions = [
        (state, byte, target)
        for state, row in enumerate(edges)
        for byte, target in row.items()
    ]
    return np.array(transitions, np.int32).reshape(-1, 3)


class PhraseCounter:
    """A suffix automaton stored as a dense transition table, where a mismatch immediately starts the next phrase.

    The table begins with one extra state per symbol, marking that a phrase has just started with that symbol.
    Counting phrases reduces to counting visits to those states, so parsing can be vectorized across many texts.
    """

    def __init__(self, transitions: np.ndarray):
        states, input_bytes, targets = transitions.T
        alphabet = np.unique(input_bytes)
        self._width = width = len(alphabet) + 2
        self._symbols = np.zeros(
            256, np.uint8
        )  # Bytes that do not occur in the reference map to symbol 0.
        self._symbols[[*alphabet, PADDING]] = np.arange(1, width)
        symbols = self._symbols[input_bytes]

        table = np.tile(
            np.arange(width, dtype=np.int32), (width + targets.max(initial=0) + 1, 1)
        )
        table[:, -1] = width
        table[width + states, symbols] = width + targets
        table[symbols[states == 0]] = table[width + targets[states == 0]]
        table *= width
        self._table = table.ravel()

    def count(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `byte_matrix`. Shorter columns must be padded at the end with PADDING."""
        states, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for row in byte_matrix:
            states = self._table.take(states + self._symbols.take(row))
            phrase_counts += states < self._width**2
        return phrase_counts
