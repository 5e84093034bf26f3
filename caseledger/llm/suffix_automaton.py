"""Generalised suffix automaton for substring matching over many sequences (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """An automaton that accepts every substring of the sequences added to it.

    State 0 is the empty string; every other state represents the substrings that share a set of
    end positions. ``moves`` holds each state's transitions and ``longest`` the length of its
    longest substring. ``link`` is the suffix link, which points to the state of the longest suffix
    that also ends at other positions.
    """

    def __init__(self) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def add(self, sequence: Iterable[Hashable]) -> list[int]:
        """Add a sequence to the automaton and return the state of each of its prefixes."""
        state = 0
        return [state := self._extend(state, symbol) for symbol in sequence]

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state on its suffix-link path, ending with the root."""
        while state >= 0:
            yield state
            state = self.link[state]

    def matching_statistics(
        self, sequence: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.moves[state]:
                state = self.moves[state][symbol]
                length = length + 1
            yield state, length

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.moves[last]:
            return self._split(last, symbol)
        new_state = self._new_state({}, 0, self.longest[last] + 1)
        for state in self.suffixes(last):
            if symbol in self.moves[state]:
                self.link[new_state] = self._split(state, symbol)
                break
            self.moves[state][symbol] = new_state
        return new_state

    def _split(self, source: int, symbol: Hashable) -> int:
        """Return the state whose longest string is that of ``source`` plus ``symbol``.

        The transition's target is cloned if it also represents longer strings.
        """
        target = self.moves[source][symbol]
        length = self.longest[source] + 1
        if self.longest[target] == length:
            return target
        clone = self._new_state(dict(self.moves[target]), self.link[target], length)
        for state in self.suffixes(source):
            if self.moves[state].get(symbol) != target:
                break
            self.moves[state][symbol] = clone
        self.link[target] = clone
        return clone

    def _new_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
