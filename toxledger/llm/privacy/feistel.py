"""Keyed pseudorandom permutations over an integer range (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

_ROUNDS = 10


class FeistelNetwork:
    """A permutation of ``range(size)`` determined by a key and a public tweak.

    The network permutes a rectangular domain slightly larger than the range. Out-of-range results
    are permuted again until they fall within the range (cycle walking).
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        rows = math.isqrt(size - 1) + 1
        self._sides = (rows, -(-size // rows))
        self._width = rows.bit_length() // 8 + 17
        seed = (
            hashlib.sha256(key).digest()
            + hashlib.sha256(f"{size:x} {tweak}".encode()).digest()
        )
        self._keyed = hashlib.shake_256(seed)

    def encrypt(self, value: int) -> int:
        """Apply the permutation to ``value``."""
        return self._walk(value, range(_ROUNDS), 1)

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to ``value``."""
        return self._walk(value, range(_ROUNDS)[::-1], -1)

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(value, self._sides[1]))
            for round_index in rounds:
                side = round_index % 2
                round_output = self._round_function(round_index, halves[1 - side])
                halves[side] = (halves[side] + sign * round_output) % self._sides[side]
            value = halves[0] * self._sides[1] + halves[1]
            if value < self._size:
                return value

    def _round_function(self, round_index: int, half: int) -> int:
        state = self._keyed.copy()
        state.update(bytes([round_index]) + half.to_bytes(self._width))
        return int.from_bytes(state.digest(self._width))


@dataclass(frozen=True, repr=False)
class Cipher:
    """Maps each value to its successor in a keyed ordering, so no value is its own pseudonym.

    Use ``step=-1`` to invert the mapping.
    """

    key: bytes
    step: int = 1

    def number(self, tweak: str, value: int, size: int) -> int:
        """Return the pseudonym of an integer in ``range(size)``."""
        permutation = FeistelNetwork(self.key, tweak, size)
        return permutation.decrypt((permutation.encrypt(value) + self.step) % size)

    def symbols(
        self, tweak: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Return the pseudonym of a sequence, given one alphabet per position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(tweak, value, math.prod(map(len, alphabets)))
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]
