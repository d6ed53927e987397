"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A run of ``length`` tokens that is identical in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by the earliest position in the pattern, then in the text. ``None`` represents a
    token that is already marked.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(min_match, _INITIAL_SEARCH_LENGTH)
    while True:
        heap = [
            (-match.length, match)
            for match in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            fragments = list(_split_unmarked_tiles(pattern, text, match))
            if fragments == [match]:
                tiles.append(match)
                for tokens, start in (
                    (pattern, match.pattern_start),
                    (text, match.text_start),
                ):
                    tokens[start : start + match.length] = [None] * match.length
                continue
            for fragment in fragments:
                if fragment.length >= search_length:
                    heapq.heappush(heap, (-fragment.length, fragment))
        if search_length == min_match:
            return tiles
        search_length = max(min_match, search_length // 2)


def _iter_rolling_hashes(
    tokens: list[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = run_length = 0
    for end, token in enumerate(tokens, 1):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[end - width - 1] * outgoing_weight if run_length > width else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= width:
            yield end - width, window_hash


def _find_maximal_matches(
    pattern: list, text: list, search_length: int
) -> Iterator[Tile]:
    starts_by_hash = defaultdict(list)
    for start, window_hash in _iter_rolling_hashes(pattern, search_length):
        starts_by_hash[window_hash].append(start)
    for text_start, window_hash in (
        _iter_rolling_hashes(text, search_length) if starts_by_hash else ()
    ):
        for pattern_start in starts_by_hash.get(window_hash, ()):
            if (
                pattern_start
                and text_start
                and _tokens_match(pattern[pattern_start - 1], text[text_start - 1])
            ):
                continue
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while length < max_length and _tokens_match(
                pattern[pattern_start + length], text[text_start + length]
            ):
                length += 1
            if length >= search_length:
                yield Tile(pattern_start, text_start, length)


def _split_unmarked_tiles(pattern: list, text: list, match: Tile) -> Iterator[Tile]:
    pattern_start, text_start, length = match
    for is_unmarked, offsets in groupby(
        range(length),
        lambda i: _tokens_match(pattern[pattern_start + i], text[text_start + i]),
    ):
        if is_unmarked:
            first, *rest = offsets
            yield Tile(pattern_start + first, text_start + first, 1 + len(rest))


def _tokens_match(token: int | None, other: int | None) -> bool:
    return token is not None and token == other
