"""A generalised suffix automaton that recognises every substring of several token sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A run of ``length`` tokens found at ``start`` in a text and at ``offset`` in a template."""

    template: int
    start: int
    offset: int
    length: int


class SuffixAutomaton:
    """Suffix automaton (Blumer et al., 1985), built incrementally over all templates."""

    def __init__(self, templates: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        prefixes = []
        for template_idx, template in enumerate(templates):
            state = 0
            for end, token in enumerate(template, 1):
                state = self._extend(state, token)
                prefixes.append((state, template_idx, end))

        # The endpos set of each state: (template index, position) pairs where its substrings end.
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for state, template_idx, end in prefixes:
            while state:
                self._ends[state].add((template_idx, end))
                state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int, start_index: int = 0
    ) -> list[Match]:
        """Return all maximal matches of at least ``min_length`` tokens.

        Tokens are numbered from ``start_index``. Suffix links are followed to find shorter matches
        with other templates, which a longer match would otherwise hide.
        """
        lengths = {}
        for text_end, (state, length) in enumerate(
            self.matching_statistics(tokens), start_index + 1
        ):
            seen_ends = frozenset()
            while length >= min_length:
                for template_idx, template_end in self._ends[state] - seen_ends:
                    lengths[template_idx, text_end - length, template_end - length] = (
                        length
                    )
                seen_ends = self._ends[state]
                state = self._links[state]
                length = self._lengths[state]
        return [Match(*location, length) for location, length in lengths.items()]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        state = self._add(self._lengths[last] + 1, {}, 0)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, token)
        return state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state after ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add(length, dict(self._moves[target]), self._links[target])
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(self, length: int, transitions: dict[int, int], suffix_link: int) -> int:
        self._lengths.append(length)
        self._moves.append(transitions)
        self._links.append(suffix_link)
        return len(self._moves) - 1
