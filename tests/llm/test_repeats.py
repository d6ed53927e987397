"""Tests for byte- and passage-level deduplication against brute force, and for their components."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    assign_random_ids,
    utf8,
)
from toxledger.llm import arrays, workers
from toxledger.llm.repeats import exchange
from toxledger.llm.repeats.loser_tree import merge_runs
from toxledger.llm.repeats.partitioning import plan_partitioning
from toxledger.llm.repeats.suffix_array import remove_repeated_bytes
from toxledger.llm.repeats.suffix_tree import (
    SuffixTree,
    iter_internal_nodes,
    remove_repeated_passages,
)

# The second config creates enough groups to force a multi-level shuffle of the sorted runs.
INDEX_CONFIGS = [{}, {"group_bytes": 8_000, "fan_out": 4}]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    rng = random.Random(5)
    passage = prose(rng, 70)
    original = prose(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.replace(" ", " \t"),
    ]
    texts += [replace_random_words(rng, original, rng.randint(1, 8)) for _ in range(12)]
    texts += [f"{prose(rng, 45)} {passage} {prose(rng, 45)}" for _ in range(120)]
    texts += [
        f"{(repeated := prose(rng, 60))} between {repeated}",
        "ab " * 200,
        "ab " * 90 + "end",
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(6)]
    texts += [f"{prose(rng, 12_000)} {original}"]
    return assign_random_ids(rng, texts)


def find_repeated_positions(
    sequences: dict, window: int, within_documents: bool
) -> dict[int, set]:
    first_seen, removed = {}, {}
    for doc_id, symbols in sorted(sequences.items()):
        removed[doc_id] = set()
        for start in range(len(symbols) - window + 1):
            location = (doc_id, start if within_documents else 0)
            if (
                first_seen.setdefault(symbols[start : start + window], location)
                < location
            ):
                removed[doc_id].update(range(start, start + window))
    return removed


def expand_spans(spans: list) -> set[int]:
    assert all(left.end < right.start for left, right in zip(spans, spans[1:]))
    return {position for span in spans for position in range(*span)}


@pytest.mark.parametrize(
    "window, layout", [(100, INDEX_CONFIGS[0]), (100, INDEX_CONFIGS[1]), (19, {})]
)
def test_repeated_bytes_match_brute_force(spark, corpus, window, layout):
    texts = {doc_id: utf8(text) for doc_id, text in corpus.items()}
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, corpus), window, **layout)
    )
    for doc_id, removed in find_repeated_positions(texts, window, True).items():
        expected_text = bytes(
            byte for i, byte in enumerate(texts[doc_id]) if i not in removed
        )
        assert expand_spans(actual[doc_id].removed) == removed
        assert (actual[doc_id].n_bytes, actual[doc_id].kept) == (
            len(texts[doc_id]),
            expected_text,
        )


@pytest.mark.parametrize(
    "window, layout", [(50, INDEX_CONFIGS[0]), (50, INDEX_CONFIGS[1]), (5, {})]
)
def test_repeated_passages_match_brute_force(spark, corpus, window, layout):
    words = {doc_id: tuple(utf8(text).split()) for doc_id, text in corpus.items()}
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, corpus), window, **layout)
    )
    for doc_id, removed in find_repeated_positions(words, window, False).items():
        expected_text = b" ".join(
            word for i, word in enumerate(words[doc_id]) if i not in removed
        )
        assert expand_spans(actual[doc_id].removed) == removed
        assert (actual[doc_id].n_words, actual[doc_id].kept) == (
            len(words[doc_id]),
            expected_text.decode(),
        )


def test_groups_share_shuffle_partitions_without_changing_session_conf(
    spark, corpus, monkeypatch, capsys
):
    def materialize_spy(spans_df):
        conf_snapshots.append(spark.conf.getAll)
        spans_df.explain()
        return original_materialize(spans_df)

    workers.prepare_workers(spark)
    conf_snapshots = []
    initial_conf = spark.conf.getAll
    original_materialize = exchange.materialize
    monkeypatch.setattr(exchange, "materialize", materialize_spy)
    assert sum(len(utf8(text)) for text in corpus.values()) > 100 * 500
    remove_repeated_passages(documents(spark, corpus), group_bytes=500)
    assert re.findall(r"Exchange .*group#\d+\), (\d+)\)", capsys.readouterr().out) == [
        "8"
    ]
    assert conf_snapshots == [initial_conf]


def test_repeat_requires_full_window_within_one_document(spark):
    shared = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = {1: f"<{shared}>", 2: f"[{shared}]", 3: f"({shared[:99]})"}
    texts |= {4: shared[:50], 5: shared[50:]}
    actual = collect_by_id(remove_repeated_bytes(documents(spark, texts)))
    assert {doc_id: row.kept.decode() for doc_id, row in actual.items()} == texts | {
        2: "[]"
    }


@pytest.mark.parametrize("max_listed", [1_000, 3])
def test_skewed_prefixes_are_extended_until_groups_are_balanced(spark, max_listed):
    rng = random.Random(2)
    texts = [b"the the the " + prose(rng, 9).encode() for _ in range(600)]
    index = SuffixTree(window=12, anchor=12)
    workers.prepare_workers(spark)
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    plan = plan_partitioning(docs_df, index, group_bytes=1 << 20, max_listed=max_listed)
    ((_, prefixes),) = index.fragments(np.arange(len(texts)), texts)
    routes = plan.routes(prefixes)
    assert 0 < len(plan.overfull) <= max_listed
    assert routes.null_count == 0
    assert np.unique(routes, return_counts=True)[1].max() <= len(texts) / plan.groups


@pytest.mark.parametrize(
    "remove, symbols, window, within",
    [
        (remove_repeated_bytes, utf8, 40, True),
        (remove_repeated_passages, lambda text: tuple(text.split()), 12, False),
    ],
)
def test_finds_all_repeats_with_skewed_anchor(spark, remove, symbols, window, within):
    rng = random.Random(3)
    shared_line = "a b c d e f g h i j k"
    contexts = [
        " ".join(rng.choices(["uu", "vv", "ww", "xx"], k=4)) for _ in range(1_600)
    ]
    texts = assign_random_ids(
        rng, [f"{x} {shared_line} {y}" for x, y in zip(contexts[::2], contexts[1::2])]
    )
    actual = collect_by_id(remove(documents(spark, texts), window, group_bytes=1_000))
    sequences = {doc_id: symbols(text) for doc_id, text in texts.items()}
    for doc_id, removed in find_repeated_positions(sequences, window, within).items():
        assert expand_spans(actual[doc_id].removed) == removed


def merged(runs: list[list[bytes]]) -> tuple[list[bytes], list[int]]:
    strings = [string for run in runs for string in run]
    run_lcps = [length for run in runs for length in common_prefix_lengths(run)]
    order, merged_lcps = merge_runs(
        strings, run_lcps, arrays.lengths_to_offsets(list(map(len, runs))).tolist()
    )
    return [strings[index] for index in order], merged_lcps


def common_prefix_lengths(strings: list[bytes]) -> list[int]:
    raw_strings = [bytes(string) for string in strings]
    return [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *raw_strings], raw_strings)
    ]


short_strings = st.text("\0ab", max_size=6).map(str.encode)


@given(st.lists(st.lists(short_strings, min_size=1).map(sorted), min_size=1))
def test_loser_tree_sorts_and_returns_common_prefix_lengths(runs):
    expected = sorted(string for run in runs for string in run)
    assert merged(runs) == (expected, common_prefix_lengths(expected))


def test_loser_tree_reads_shared_prefix_once_per_run():
    reads = []

    class ReadTrackingBytes(bytes):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    merged(
        [
            [ReadTrackingBytes(b"p" * 500 + bytes([n, run])) for n in range(50)]
            for run in range(8)
        ]
    )
    assert sum(index < 500 for index in reads) == 2 * 500 * 7


def test_internal_nodes_are_branching_points_across_documents():
    suffixes = [b"a b c ", b"a b cd ", b"a b c e ", b"a x ", b"q r ", b"q s "]
    nodes = sorted(iter_internal_nodes(suffixes, [1, 2, 3, 4, 5, 5]))
    assert nodes == [
        (0, [0, 1, 2, 3, 4, 5]),
        (1, [0, 1, 2, 3]),
        (2, [0, 1, 2]),
        (3, [0, 2]),
    ]
