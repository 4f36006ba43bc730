"""A generalised suffix automaton (Blumer et al., 1987) over several token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Pattern(NamedTuple):
    """A token sequence in which any `window` consecutive tokens count as a match for `name`."""

    name: Hashable
    tokens: Sequence[int]
    window: int


class Match(NamedTuple):
    """A window `[start, end)` of the input that occurs in the patterns listed in `names`.

    `matched` is the length of the longest match ending at `end`, and is at least the window size.
    """

    start: int
    end: int
    matched: int
    names: set[Hashable]


class SuffixAutomaton:
    """Recognises every substring of the patterns, with at most two states per token."""

    def __init__(self, patterns: Sequence[Pattern]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._longest = [0]
        self._suffix = [-1]
        for pattern in patterns:
            state = _ROOT
            for token in pattern.tokens:
                state = self._extend(state, token)

        # Maps state -> window size -> names of the patterns that contain that window.
        self._windows: dict[int, dict[int, set[Hashable]]] = {}
        for pattern in patterns:
            self._mark_windows(pattern)
        # Output links: the nearest state with a window on each suffix-link path, itself included.
        self._marked = [_ROOT] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            suffix_output = self._marked[self._suffix[state]]
            self._marked[state] = state if state in self._windows else suffix_output

    def scan(self, tokens: Iterable[int]) -> Iterator[Match]:
        """Yield every matching window, tracking the longest match that ends at each token."""
        transitions = self._moves
        suffix_links = self._suffix
        output_links = self._marked
        state, match_length = _ROOT, 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = self._longest[state]
            state = transitions[state].get(token, _ROOT)
            match_length = match_length + 1 if state else 0
            output_state = output_links[state]
            while output_state:
                for size, names in self._windows[output_state].items():
                    if size <= match_length:
                        yield Match(end - size, end, match_length, names)
                output_state = output_links[suffix_links[output_state]]

    def _extend(self, state: int, token: int) -> int:
        """Get or create the state for the longest string of `state` followed by `token`."""
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, self._longest[state] + 1, _ROOT)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._suffix[state]
        if state >= 0:
            self._suffix[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Follow a transition, cloning the target state if it also represents longer strings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), length, self._suffix[target])
        self._suffix[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._suffix[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(max_length)
        self._suffix.append(suffix_link)
        return len(self._moves) - 1

    def _mark_windows(self, pattern: Pattern) -> None:
        state = _ROOT
        for end, token in enumerate(pattern.tokens, 1):
            state = self._moves[state][token]
            while self._longest[self._suffix[state]] >= pattern.window:
                state = self._suffix[state]
            if end >= pattern.window:
                names_by_size = self._windows.setdefault(state, {})
                names_by_size.setdefault(pattern.window, set()).add(pattern.name)
