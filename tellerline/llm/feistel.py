"""A keyed permutation of the non-negative integers below an arbitrary bound."""

import hashlib
import math

_ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom cyclic ordering of the integers 0 to ``size - 1``, determined by ``key`` and ``tweak``.

    A Feistel network maps each integer to its position in the cycle. Its domain is a rectangle slightly larger than
    ``size``, so it uses cycle walking to stay in range (Black and Rogaway, "Ciphers with arbitrary finite domains").
    Unlike the network alone, stepping to the adjacent position in the cycle has no fixed points.
    """

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        num_rows = math.isqrt(size - 1) + 1
        self._sides = (num_rows, -(-size // num_rows))
        self._half_bytes = num_rows.bit_length() // 8 + 1
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + f"{tweak}/{size:x}/".encode()
        )

    def moved(self, value: int, steps: int) -> int:
        """Return the integer ``steps`` positions after ``value`` in the cycle."""
        return self._walk((self._walk(value, 1) + steps) % self._size, -1)

    def _walk(self, value: int, direction: int) -> int:
        while True:
            halves = list(divmod(value, self._sides[1]))
            for round_number in range(_ROUNDS)[::direction]:
                side = round_number % 2
                mask = self._round_function(round_number, halves[1 - side])
                halves[side] = (halves[side] + direction * mask) % self._sides[side]
            value = halves[0] * self._sides[1] + halves[1]
            if value < self._size:
                return value

    def _round_function(self, round_number: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_number]) + half.to_bytes(self._half_bytes))
        return int.from_bytes(hasher.digest(self._half_bytes + 8))
