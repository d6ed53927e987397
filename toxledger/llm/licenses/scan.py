"""Scan documents with the suffix automaton and chain its matches into licence notices."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from toxledger.llm.licenses.automaton import Match, SuffixAutomaton
from toxledger.llm.licenses.templates import TEMPLATES, Template
from toxledger.llm.words import ALPHANUMERIC, Words
from toxledger.llm.workers import with_computed_columns, encode_utf8

# Limits the size of the broadcast automaton, which has at most two states per template word.
MAX_TEMPLATE_WORDS = 200_000

# Templates with at most this many words require full coverage, since every word is significant.
_SHORT_TEMPLATE_WORDS = 10

_SCHEMA = """n_words long, notices array<struct<label: string, is_phrase: boolean, start: long,
    end: long, coverage: double, template_spans: array<struct<start: int, end: int>>>>"""


class Notice(NamedTuple):
    """A template match at words ``[start, end)`` of a text, with its coverage and matched spans."""

    label: str
    is_phrase: bool
    start: int
    end: int
    coverage: float
    template_spans: list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and its licence ``notices``, sorted by position.

    Matches of at least ``min_match`` words are chained if they appear in the same order in the text
    and the template, at most ``max_gap`` words apart. This tolerates inserted names and changed
    words, provided at least ``min_coverage`` of the template matches. Templates of up to ten words
    require full coverage, since every word is significant. Overlapping notices are resolved by
    highest coverage, then greatest length, then label order.

    Null and empty texts have no words and no notices, and empty input gives empty output. Rows are
    scanned independently, regardless of id, with no shuffle. Existing columns are preserved unless
    an output column has the same name.
    """
    scanner = LicenseScanner(templates, min_match, max_gap, min_coverage)
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(scanner)
    return with_computed_columns(
        docs,
        [encode_utf8("text")],
        lambda texts: broadcast_scanner.value.scan(texts),
        _SCHEMA,
    )


class LicenseScanner:
    """Matches texts against licence templates compiled into a suffix automaton."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = Words(
            [template.text.encode() for template in templates], ALPHANUMERIC, lower=True
        )
        if (
            not templates
            or not words.counts.all()
            or words.bounds[-1] > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Templates need words, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        encoded = words.strings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in pairwise(words.bounds)]
        )
        self._templates = templates
        self._sizes = words.counts.tolist()
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, texts: list[bytes]) -> dict:
        """Return the word count and notices for each text."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        tokens = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        min_length = min(self._min_match, *self._sizes)
        matches = defaultdict(list)
        for text_idx, run_start, run in _iter_known_token_runs(
            tokens, words.bounds, min_length
        ):
            matches[text_idx] += self._automaton.maximal_matches(
                run, min_length, run_start
            )
        notices = [self._notices(matches[text_idx]) for text_idx in range(len(texts))]
        return {"n_words": words.counts, "notices": notices}

    def _notices(self, matches: list[Match]) -> list[Notice]:
        valid_matches = sorted(
            m for m in matches if m.length >= self._needed_length(m.template)
        )
        candidates = []
        for template_idx, template_matches in groupby(
            valid_matches, key=lambda match: match.template
        ):
            (label, _, is_phrase), size = (
                self._templates[template_idx],
                self._sizes[template_idx],
            )
            for chain in chain_matches(list(template_matches), self._max_gap):
                spans = [(match.offset, match.offset + match.length) for match in chain]
                coverage = sum(match.length for match in chain) / size
                if coverage >= (
                    self._min_coverage if size > _SHORT_TEMPLATE_WORDS else 1
                ):
                    text_span = chain[0].start, chain[-1].start + chain[-1].length
                    candidates.append(
                        Notice(label, is_phrase, *text_span, coverage, spans)
                    )
        return sorted(
            _drop_overlapping_notices(candidates),
            key=lambda notice: (notice.start, notice),
        )

    def _needed_length(self, template_idx: int) -> int:
        size = self._sizes[template_idx]
        return (
            size
            if self._templates[template_idx].is_phrase
            else min(size, self._min_match)
        )


def chain_matches(matches: list[Match], max_gap: int) -> Iterator[list[Match]]:
    """Group one template's matches into chains, yielding the highest-coverage chain first.

    ``matches`` must be sorted by start. If a match overlaps its predecessor in the text or the
    template, the overlap is trimmed from its start.
    """
    max_lookback = max(match.length for match in matches) + max_gap
    best: list[tuple[int, int, Match]] = []
    for match in matches:
        best_entry = (match.length, -1, match)
        for index in reversed(range(len(best))):
            previous = matches[index]
            if match.start - previous.start > max_lookback:
                break
            deltas = match.start - previous.start, match.offset - previous.offset
            overlap = max(0, previous.length - min(deltas))
            if (
                min(deltas) > 0
                and max(deltas) - previous.length <= max_gap
                and overlap < match.length
            ):
                template, start, offset, length = match
                trimmed = Match(
                    template, start + overlap, offset + overlap, length - overlap
                )
                best_entry = max(
                    best_entry, (best[index][0] + trimmed.length, index, trimmed)
                )
        best.append(best_entry)

    visited = {-1}
    for index in sorted(range(len(best)), key=lambda index: -best[index][0]):
        chain = []
        while index not in visited:
            visited.add(index)
            _, index, match = best[index]
            chain.append(match)
        if chain:
            yield chain[::-1]


def _iter_known_token_runs(
    tokens: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple]:
    """Yield the text index, start position and tokens of each run of in-vocabulary words.

    Out-of-vocabulary words reset the automaton, so each run can be matched independently.
    """
    oov_indices = np.flatnonzero(tokens < 0)
    starts = np.sort(np.concatenate([offsets[:-1], oov_indices + 1]))
    ends = np.sort(np.concatenate([oov_indices, offsets[1:]]))
    is_long_enough = ends - starts >= min_length
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    runs = np.stack(
        [text_indices, starts - offsets[text_indices], starts, ends], axis=1
    )
    for text_idx, start_in_text, start, end in runs.tolist():
        yield text_idx, start_in_text, tokens[start:end].tolist()


def _drop_overlapping_notices(notices: list[Notice]) -> Iterator[Notice]:
    covered_positions: set[int] = set()
    for notice in sorted(
        notices, key=lambda n: (-n.coverage, n.start - n.end, n.label)
    ):
        if notice.is_phrase:
            yield notice
        elif covered_positions.isdisjoint(span := range(notice.start, notice.end)):
            covered_positions.update(span)
            yield notice
