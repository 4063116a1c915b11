"""Keyed permutations of small domains, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

ROUNDS = 10


def permute(key: bytes, value: int, size: int, inverse: bool = False) -> int:
    """Apply the keyed permutation of `range(size)`, or its inverse, to `value`."""
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    half_bytes = (half_bits + 7) // 8
    mask = (1 << half_bits) - 1
    while True:
        left, right = value >> half_bits, value & mask
        for round_index in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            round_output = hashlib.shake_256(
                key + bytes([round_index]) + right.to_bytes(half_bytes)
            ).digest(half_bytes)
            left, right = right, left ^ int.from_bytes(round_output) & mask
        value = right << half_bits | left
        if value < size:
            return value


@dataclass(frozen=True)
class FormatPreservingCipher:
    """Encrypts a value to another value of the same format. Set `step` to -1 to decrypt.

    The keyed permutation arranges all values of a format in a single cycle, and each value maps to its successor.
    The mapping is therefore one-to-one and has no fixed points.
    """

    key: bytes
    step: int = 1

    def replace[T](
        self,
        kind: str,
        symbols: Sequence[T],
        alphabets: Sequence[Sequence[T]],
        is_valid: Callable[[list], bool] = bool,
    ) -> list[T]:
        """Return replacement symbols, each drawn from the corresponding alphabet.

        `is_valid` further restricts the format and must be true for the input `symbols`.
        """
        size, value = math.prod(map(len, alphabets)), 0
        for symbol, alphabet in zip(reversed(symbols), reversed(alphabets)):
            value = value * len(alphabet) + alphabet.index(symbol)
        derived_key = hmac.digest(self.key, f"{kind}:{size:x}".encode(), "sha256")
        position = permute(derived_key, value, size)
        while True:
            position = (position + self.step) % size
            value = permute(derived_key, position, size, inverse=True)
            candidate = []
            for alphabet in alphabets:
                value, index = divmod(value, len(alphabet))
                candidate.append(alphabet[index])
            if is_valid(candidate):
                return candidate
