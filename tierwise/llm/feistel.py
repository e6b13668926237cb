"""Keyed permutation of an integer range of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib

ROUNDS = 10


class FeistelPermutation:
    """A permutation of ``range(size)``, independent for each combination of key, tweak and size."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._half_bits = max(1, -(-(size - 1).bit_length() // 2))
        domain = f"{tweak}:{size:x}:".encode()
        self._keyed = hashlib.shake_256(hashlib.sha256(key).digest() + domain)

    def step(self, value: int, steps: int = 1) -> int:
        """Advance ``value`` along a single keyed cycle over all values, avoiding fixed points."""
        position = self._walk(value, range(ROUNDS))
        return self._walk((position + steps) % self._size, range(ROUNDS)[::-1])

    def _walk(self, value: int, rounds: range) -> int:
        """Apply the network until the value is back in range. Reverse ``rounds`` to invert."""
        half_bits = self._half_bits
        mask = (1 << half_bits) - 1
        half_bytes = -(-half_bits // 8)
        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in rounds:
                hasher = self._keyed.copy()
                hasher.update(bytes([round_idx]) + right.to_bytes(half_bytes))
                left, right = right, left ^ (
                    int.from_bytes(hasher.digest(half_bytes)) & mask
                )
            value = right << half_bits | left
            if value < self._size:
                return value
