"""Byte-level byte-pair encoding and decoding with tiktoken and a local rank file."""

import base64
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from toxledger.llm import arrays
from toxledger.llm.workers import with_computed_columns, encode_utf8

# The pre-tokenization pattern the rank files were built with. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A match always ends where whitespace follows a non-whitespace character, regardless of context.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

_MAX_RANK_FILE_BYTES = 64 << 20


def encode(
    docs: DataFrame, rank_file: str | Path, chunk_chars: int = 8_192
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and their count ``n_tokens``.

    ``rank_file`` is a ``.tiktoken`` file on the driver. No special tokens are used. Long texts are
    encoded in chunks of about ``chunk_chars`` characters, which does not affect the token IDs.

    Null or empty text yields no tokens, and an empty input yields an empty DataFrame. Rows are
    encoded independently, so null and duplicate document IDs are preserved. Other columns are kept
    unless their name collides with an output column.
    """
    broadcast_ranks = _broadcast_rank_file(docs, rank_file)

    def encode_batch(texts: list[bytes]) -> dict:
        codec = _load_codec(broadcast_ranks.value)
        id_arrays = [
            codec.encode(text.decode(errors="replace"), chunk_chars) for text in texts
        ]
        counts = [len(ids) for ids in id_arrays]
        token_ids = arrays.to_list_array(
            np.concatenate(id_arrays).view(np.int32), arrays.lengths_to_offsets(counts)
        )
        return {"token_ids": token_ids, "n_tokens": counts}

    return with_computed_columns(
        docs, [encode_utf8("text")], encode_batch, "token_ids array<int>, n_tokens long"
    )


def decode(encoded: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``. A null array yields empty bytes.

    The result is binary because a slice of token IDs may end in the middle of a UTF-8 character.
    """
    broadcast_ranks = _broadcast_rank_file(encoded, rank_file)

    def decode_batch(id_arrays: list[np.ndarray]) -> dict:
        encoding = _load_codec(broadcast_ranks.value).encoding
        return {"decoded": [encoding.decode_bytes(ids.tolist()) for ids in id_arrays]}

    token_ids = coalesce("token_ids", array().cast("array<int>"))
    return with_computed_columns(encoded, [token_ids], decode_batch, "decoded binary")


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """A tiktoken encoding wrapper that also handles very long runs of letters or whitespace."""

    def __init__(self, rank_file_content: bytes):
        lines = (line.split() for line in rank_file_content.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding(
            "local",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str, chunk_chars: int) -> np.ndarray:
        """Return the token IDs of ``text``."""
        id_arrays = []
        for chunk in split_at_safe_boundaries(text, chunk_chars):
            for part in (
                _SPLIT_REGEX.findall(chunk) if len(chunk) > 2 * chunk_chars else [chunk]
            ):
                if len(part) > 2 * chunk_chars:
                    id_arrays.append(self._merge_long_match(part.encode()))
                else:
                    id_arrays.append(
                        self.encoding.encode_to_numpy(part, disallowed_special=())
                    )
        return np.concatenate(id_arrays)

    def _merge_long_match(self, match: bytes) -> np.ndarray:
        """Apply BPE merges with a min-heap where tiktoken would take quadratic time or overflow."""
        if match in self.ranks:
            return np.array([self.ranks[match]], np.uint32)
        end_by_start = {start: start + 1 for start in range(len(match))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(middle: int) -> None:
            if middle in start_by_end and middle in end_by_start:
                start = start_by_end[middle]
                end = end_by_start[middle]
                if (rank := self.ranks.get(match[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, middle, end))

        for middle in range(1, len(match)):
            push_candidate(middle)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [self.ranks[match[start:end]] for start, end in end_by_start.items()],
            np.uint32,
        )


@lru_cache(maxsize=1)
def _load_codec(rank_file_content: bytes) -> Codec:
    return Codec(rank_file_content)


def _broadcast_rank_file(df: DataFrame, rank_file: str | Path) -> Broadcast:
    if Path(rank_file).stat().st_size > _MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be a rank file")
    return df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
