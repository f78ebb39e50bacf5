"""Keyed permutations of small domains, built from a Feistel network."""

from collections.abc import Callable, Sequence
from hashlib import sha256, shake_256
from math import isqrt, prod

_ROUNDS = 10


class FeistelPermutation:
    """A keyed permutation per domain and ``tweak`` that can only be inverted with ``secret``.

    Each value is encrypted, incremented modulo the domain size and decrypted. This forms a single
    cycle over the whole domain, so no value is ever its own pseudonym.
    """

    def __init__(self, secret: bytes, inverse: bool = False):
        if not secret:
            raise ValueError("the secret must not be empty")
        self._key = sha256(secret).digest()
        self._step = -1 if inverse else 1

    def _network(self, value: int, domain_size: int, tweak: str, direction: int) -> int:
        """Apply modular Feistel rounds, cycle-walking until the result is within the domain."""
        moduli = (
            left_modulus := isqrt(domain_size - 1) + 1,
            -(-domain_size // left_modulus),
        )
        num_bytes = (left_modulus.bit_length() + 7) // 8
        keyed_hasher = shake_256(self._key + f"{tweak}/{domain_size:x}/".encode())
        while True:
            halves = list(divmod(value, moduli[1]))
            for round_idx in range(_ROUNDS)[::direction]:
                side, hasher = round_idx % 2, keyed_hasher.copy()
                hasher.update(bytes([round_idx]) + halves[1 - side].to_bytes(num_bytes))
                round_output = int.from_bytes(hasher.digest(num_bytes + 16))
                halves[side] = (halves[side] + direction * round_output) % moduli[side]
            value = halves[0] * moduli[1] + halves[1]
            if value < domain_size:
                return value

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within the integers from 0 to ``domain_size - 1``."""
        encrypted = self._network(value, domain_size, tweak, 1)
        return self._network(
            (encrypted + self._step) % domain_size, domain_size, tweak, -1
        )

    def symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_valid: Callable[[list], bool] | None = None,
    ) -> list:
        """Map ``symbols`` to a sequence with one symbol per alphabet that passes ``is_valid``."""
        rank, domain_size = 0, prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        while True:
            quotient = rank = self.number(rank, domain_size, tweak)
            permuted = []
            for alphabet in reversed(alphabets):
                quotient, symbol_idx = divmod(quotient, len(alphabet))
                permuted.append(alphabet[symbol_idx])
            permuted.reverse()
            if is_valid is None or is_valid(permuted):
                return permuted
