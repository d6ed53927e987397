"""Test chunked BPE encoding against unchunked tiktoken output, and round-trip decoding."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose, utf8
from tests.support import make_df
from toxledger.llm import bpe
from toxledger.llm.queries import get_multilingual_ranks_path


@pytest.fixture(scope="module")
def codec() -> bpe.Codec:
    return bpe.Codec(get_multilingual_ranks_path().read_bytes())


@given(st.text("aaest'1é漢🙂.!   \n\t\r \x1c\x85", max_size=80), st.integers(1, 6))
def test_chunking_does_not_change_token_ids(codec, text, chunk_size):
    assert codec.encode(text, chunk_size).tolist() == codec.encoding.encode_ordinary(
        text
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        prose(random.Random(0), 90_000),
        "ab" * 10_000,
    ]
    ranks_path = get_multilingual_ranks_path()
    actual = collect_by_id(
        bpe.decode(
            bpe.encode(documents(spark, dict(enumerate(texts))), ranks_path), ranks_path
        )
    )
    for doc_id, text in enumerate(texts):
        expected_ids = codec.encoding.encode_ordinary(text or "")
        assert actual[doc_id][2:] == (expected_ids, len(expected_ids), utf8(text))


@pytest.mark.parametrize("unit", [" ", "x"])
def test_long_repeated_character_run_round_trips(codec, unit):
    text = unit * 300_000 + " end"
    assert (
        codec.encoding.decode_bytes(codec.encode(text, 8_192).tolist()) == text.encode()
    )


def test_partial_utf8_character_decodes_to_raw_bytes(spark, codec):
    records = [(1, [codec.ranks[b"\xc3"]]), (2, None)]
    encoded_df = make_df(spark, "doc_id long, token_ids array<int>", records)
    actual = collect_by_id(bpe.decode(encoded_df, get_multilingual_ranks_path()))
    assert (actual[1].decoded, actual[2].decoded) == (b"\xc3", b"")
