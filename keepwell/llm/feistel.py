"""Keyed permutations of arbitrary integer ranges: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math

ROUNDS = 10


class FeistelCipher:
    """Pseudorandom permutations of ``range(size)``, determined by the key, size and ``tweak``."""

    def __init__(self, key: bytes):
        self._key = hashlib.sha256(key).digest()

    def step(self, value: int, size: int, tweak: str, direction: int = 1) -> int:
        """Return the successor of ``value`` (predecessor for direction -1) in a keyed cycle over ``range(size)``.

        Unlike plain encryption, this has no fixed points unless ``size`` is 1.
        """
        position = self._walk(value, size, tweak, forwards=True)
        return self._walk((position + direction) % size, size, tweak, forwards=False)

    def _walk(self, value: int, size: int, tweak: str, forwards: bool) -> int:
        """Encrypt or decrypt over the smallest enclosing square domain, cycle walking until below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}|{size:x}|".encode())

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%d|%x" % (round_index, half))
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(value, modulus)
            if forwards:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            else:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            if (value := left * modulus + right) < size:
                return value
