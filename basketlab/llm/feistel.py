"""Keyed pseudorandom permutations over integer domains of arbitrary size.

Implements the Feistel network with cycle walking of Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002), using keyed BLAKE2b as the round function.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

ROUNDS = 10
_HALF_BYTES = 32


class KeyedPermutation:
    """A permutation of ``range(domain_size)``.

    Different keys, tweaks or domain sizes produce independent permutations.
    """

    def __init__(self, key: bytes, tweak: str, domain_size: int) -> None:
        num_bits = max((domain_size - 1).bit_length(), 2)
        if domain_size < 1 or num_bits > 16 * _HALF_BYTES:
            raise ValueError(f"the size must be between 1 and 2^{16 * _HALF_BYTES}")
        self._size = domain_size
        self._widths = (num_bits // 2, num_bits - num_bits // 2)
        derived_key = blake2b(
            f"{domain_size}:{tweak}".encode(), key=blake2b(key).digest()
        ).digest()
        self._round_function = blake2b(key=derived_key, digest_size=_HALF_BYTES)

    def encrypt(self, value: int) -> int:
        return self._walk(value, range(ROUNDS))

    def decrypt(self, value: int) -> int:
        return self._walk(value, range(ROUNDS - 1, -1, -1))

    def shift(self, value: int, steps: int) -> int:
        """Advance ``value`` by ``steps`` positions along a keyed cycle over the whole domain.

        Unlike plain encryption, a one-step shift has no fixed points unless the domain size is 1.
        """
        return self.decrypt((self.encrypt(value) + steps) % self._size)

    def _walk(self, value: int, rounds: Sequence[int]) -> int:
        halves = list(divmod(value, 1 << self._widths[1]))
        while True:
            for round_idx in rounds:
                side = round_idx % 2
                hasher = self._round_function.copy()
                hasher.update(
                    bytes([round_idx]) + halves[1 - side].to_bytes(_HALF_BYTES)
                )
                halves[side] ^= int.from_bytes(hasher.digest()) % (
                    1 << self._widths[side]
                )
            value = halves[0] << self._widths[1] | halves[1]
            if value < self._size:
                return value
