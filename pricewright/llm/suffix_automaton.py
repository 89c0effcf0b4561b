"""Generalised suffix automaton for finding windows (n-grams) of indexed word sequences in a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field

_ROOT = 0


@dataclass
class SuffixAutomaton:
    """Suffix automaton with one state per equivalence class of substrings that share the same end positions.

    `windows[state]` lists `(length, owners)` for each window that is a suffix of the state's longest string.
    """

    moves: list[dict[Hashable, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    windows: list[tuple[tuple[int, frozenset], ...]] = field(default_factory=list)

    @classmethod
    def of(
        cls, sequences: Sequence[tuple[Hashable, Sequence[Hashable], int]]
    ) -> SuffixAutomaton:
        """Build an automaton from `(owner, words, window length)` tuples in time and space linear in the word count."""
        automaton = cls()
        for _, words, _ in sequences:
            state = _ROOT
            for word in words:
                state = automaton._extend(state, word)
        automaton._mark_windows(sequences)
        return automaton

    def find(
        self, words: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Scan `words` and yield `(start, end, longest match length at end, owners)` for each matching window."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        windows = self.windows
        state = match_length = _ROOT
        for end, word in enumerate(words, 1):
            next_state = transitions[state].get(word)
            while next_state is None and state:
                state = links[state]
                match_length, next_state = lengths[state], transitions[state].get(word)
            if next_state is not None:
                state, match_length = next_state, match_length + 1
                if windows[state]:
                    yield from (
                        (end - n, end, match_length, owners)
                        for n, owners in windows[state]
                        if n <= match_length
                    )

    def _extend(self, last_state: int, word: Hashable) -> int:
        """Append `word` to the sequence ending at `last_state` and return the resulting state."""
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, _ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest string is that of `state` plus `word`, cloning the successor if needed."""
        successor = self.moves[state][word]
        if self.lengths[successor] == self.lengths[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.moves[successor]), self.links[successor], self.lengths[state] + 1
        )
        self.links[successor] = clone
        while state >= 0 and self.moves[state].get(word) == successor:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _mark_windows(
        self, sequences: Sequence[tuple[Hashable, Sequence[Hashable], int]]
    ) -> None:
        owners_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for owner, words, window_length in sequences:
            state = _ROOT
            for n_read, word in enumerate(words, 1):
                state = self.moves[state][word]
                while self.lengths[self.links[state]] >= window_length:
                    state = self.links[state]
                if n_read >= window_length:
                    owners_by_state[state][window_length].add(owner)
        self.windows = [()] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            state_windows = tuple(
                (length, frozenset(owners))
                for length, owners in owners_by_state.pop(state, {}).items()
            )
            self.windows[state] = state_windows + self.windows[self.links[state]]
