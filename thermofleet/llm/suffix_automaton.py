"""Cross-parsing (Ziv and Merhav, 1993): split a text into its longest matches in a sample."""

import numpy as np

# Pads the end of a lane (a column of input bytes). It never occurs in a text or starts a phrase.
PADDING = 0


class SuffixAutomaton:
    """The minimal automaton that accepts the substrings of a sample (Blumer et al., 1985)."""

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample) | {PADDING})
        num_symbols = len(alphabet) + 1
        self._symbols = np.full(256, num_symbols - 1, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet))

        transitions = _build_transitions(sample)
        table = np.zeros((len(transitions), num_symbols), np.int32)
        sources = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        symbols = self._symbols[[byte for edges in transitions for byte in edges]]
        table[sources, symbols] = [
            target * num_symbols for edges in transitions for target in edges.values()
        ]
        # A match that cannot be extended restarts from the root. That transition is stored as the
        # equivalent negative index, so its sign marks the start of a new phrase.
        table = np.where(table > 0, table, table[0] - table.size)
        table[:, self._symbols[PADDING]] = 0
        table[0, 1:] = table[0, 1:] % table.size - table.size
        self._steps = table.ravel()

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of bytes. An unseen byte counts as one."""
        states = np.zeros(lanes.shape[1], np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for row in lanes:
            states = self._steps.take(states + self._symbols.take(row))
            phrase_counts += states < 0
        return phrase_counts


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_length[target] == max_length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_link[state]
    return transitions
