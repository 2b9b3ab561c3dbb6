"""Generalised suffix automaton that accepts every substring of several sequences.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from collections.abc import Iterable, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents substrings with the same end positions.

    `ends[state]` lists those positions as (sequence index, exclusive end offset). `wholes[state]`
    lists the sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.wholes: list[list[int]] = [[]]
        for sequence_idx, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                self.ends[state].append((sequence_idx, end))
            self.wholes[state].append(sequence_idx)
        states_by_length = sorted(
            range(1, len(self._links)), key=self._lengths.__getitem__
        )
        for state in states_by_length:
            self.wholes[state] += self.wholes[self._links[state]]
        for state in reversed(states_by_length):
            self.ends[self._links[state]] += self.ends[state]

    def matching_statistics(self, tokens: Iterable[int]) -> tuple[list[int], list[int]]:
        """Return the state and length of the longest matching substring ending at each token."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._lengths
        states, lengths, state, length = [], [], _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            states.append(state)
            lengths.append(length)
        return states, lengths

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, _ROOT, self._lengths[last] + 1)
        state = last
        while state >= _ROOT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= _ROOT:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning if needed."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= _ROOT and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        self.ends.append([])
        self.wholes.append([])
        return len(self._moves) - 1
