"""Test the suffix automaton against brute force, and license detection on hand-written texts."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, documents, prose, utf8, write_corpus
from tests.support import rows
from toxledger.llm.licenses.automaton import SuffixAutomaton
from toxledger.llm.licenses.scan import LicenseScanner, scan_licenses
from toxledger.llm.licenses.templates import NOTICES, TEMPLATES, Template
from toxledger.llm.queries import license_labels

sequences = st.lists(st.integers(0, 2), max_size=14)


@given(st.lists(sequences, max_size=4), sequences, st.integers(1, 3))
def test_automaton_finds_all_maximal_matches(templates, text, min_length):
    expected = []
    for template_index, template in enumerate(templates):
        for start in range(len(text)):
            for offset in range(len(template)):
                token_matches = [
                    a == b for a, b in zip(text[start:], template[offset:])
                ]
                length = [*token_matches, False].index(False)
                extends_left = (
                    start and offset and text[start - 1] == template[offset - 1]
                )
                if length >= min_length and not extends_left:
                    expected.append((template_index, start, offset, length))
    assert (
        sorted(SuffixAutomaton(templates).maximal_matches(text, min_length)) == expected
    )


def notices(text: str, templates=TEMPLATES) -> list:
    return LicenseScanner(templates, 3, 12, 0.7).scan([text.encode()])["notices"][0]


@pytest.mark.parametrize("template", NOTICES, ids=lambda template: template.label)
def test_each_notice_matches_only_its_own_label(template):
    actual = [n for n in notices(f"Before. {template.text} After.") if not n.is_phrase]
    assert [(notice.label, notice.start, notice.coverage) for notice in actual] == [
        (template.label, 1, 1.0)
    ]


def test_matches_chain_across_edits_but_not_large_gaps_or_reordering():
    words = [f"w{i}" for i in range(20)]
    templates = [Template("own", " ".join(words))]
    (actual,) = notices(" ".join([*words[:8], "Acme", "Ltd", *words[10:]]), templates)
    assert actual == ("own", False, 0, 20, 0.9, [(0, 8), (10, 20)])
    assert not notices(" ".join([*words[:10], *["far"] * 13, *words[10:]]), templates)
    assert not notices(" ".join([*words[10:], *words[:10]]), templates)
    assert len(notices(" ".join(words * 3), templates)) == 3


def test_notices_do_not_cross_document_boundaries(spark):
    long_text = prose(random.Random(0), 100_000)
    texts = {1: "all rights", 2: "reserved cc", 3: "by", 4: None}
    texts |= {5: f"{long_text} CC-BY_cc by", 6: "accc by"}
    actual = collect_by_id(
        scan_licenses(
            documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    starts = {
        doc_id: [notice.start for notice in row.notices]
        for doc_id, row in actual.items()
    }
    assert starts == {1: [], 2: [], 3: [], 4: [], 5: [100_000, 100_002], 6: []}


def test_key_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    parts = [
        *phrases,
        *" ".join(phrases).upper().split(),
        "CC-BY",
        "ccé",
        "by_2",
        "GNU Lesser",
    ]
    texts = [
        None,
        *(" ".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(300)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = [
            word.decode()
            for word in re.findall(rb"[a-z0-9\x80-\xff]+", utf8(text).lower())
        ]
        matches = {
            start: label
            for start in range(len(words))
            for phrase, label in phrases.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_range, labels))
    actual_df = license_labels(
        spark, write_corpus(tmp_path, list(enumerate(texts)), [])
    )
    assert rows(actual_df.drop("labels", "score")) == expected
