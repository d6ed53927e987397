"""Vectorized word tokenization for batches of UTF-8 texts."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from toxledger.llm import arrays

# Lookup tables marking which bytes are part of a word. NON_SPACE accepts everything except ASCII
# whitespace; ALPHANUMERIC accepts ASCII letters, ASCII digits and all non-ASCII bytes.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts. Text ``i`` has the words in ``bounds[i]:bounds[i + 1]``.

    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: Sequence[bytes], alphabet: bytes = NON_SPACE, lower: bool = False
    ):
        joined = b"\n".join([b"", *texts, b""])
        self._data = joined.lower() if lower else joined
        self._inside = np.frombuffer(joined.translate(alphabet), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self._starts = boundaries[0::2] + 1
        self.lengths = boundaries[1::2] - boundaries[0::2]
        text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._inside]
        return arrays.to_binary_array(
            word_bytes, arrays.lengths_to_offsets(self.lengths)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets."""
        mask = self._inside.copy()
        mask[self._starts + self.lengths] = True
        buffer = np.frombuffer(self._data, np.uint8)[mask]
        offsets = arrays.lengths_to_offsets(self.lengths + 1)
        buffer[offsets[1:] - 1] = ord(" ")
        return buffer.tobytes(), offsets

    def first_bytes(self) -> np.ndarray:
        """Return the first byte of each word."""
        return np.frombuffer(self._data, np.uint8)[self._starts]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering its full length."""
        uint64_view = arrays.sliding_uint64_view(self._data)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return arrays.mix64(
                chunks + remaining.view(np.uint64) * arrays.GOLDEN_GAMMA
            )

        hashes = hash_chunks(self._starts, self.lengths)
        long_idx = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        offsets = 8 * arrays.ranges(np.ones_like(long_idx), extra_chunks)
        tail_hashes = hash_chunks(
            self._starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_idx] += arrays.segment_sums(
            tail_hashes, arrays.lengths_to_offsets(extra_chunks)
        )
        return hashes
