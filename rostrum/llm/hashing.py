"""Polynomial prefix hashes for computing the hash of any substring in constant time."""

import numpy as np

from rostrum.functions.draws import INCREMENT, MULTIPLIERS
from rostrum.session import register_module_by_value

register_module_by_value(__name__)

# An odd constant whose multiples and powers are well distributed over 64 bits.
GOLDEN_GAMMA = INCREMENT


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(MULTIPLIERS[1])
    values ^= values >> 31
    return values


class PolynomialHash:
    """Hashes ``s`` as the sum of ``s[i] * base ** (i + 1)`` modulo 2 ** 64, for an odd ``base``.

    An instance can be reused across sequences and caches the powers of the base.
    """

    def __init__(self, base: int = GOLDEN_GAMMA):
        self.base = base
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def prefixes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix of ``symbols``, starting with the empty prefix."""
        if len(symbols) >= len(self._powers):
            capacity = len(symbols) * 9 // 8 + 1
            base = np.uint64(self.base)
            self._powers = np.cumprod(np.full(capacity, base))
            inverse = np.uint64(pow(self.base, -1, 2**64))
            self._inverse_powers = np.cumprod(np.full(capacity, inverse)) * base
        prefix_hashes = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, self._powers[: len(symbols)], out=prefix_hashes[1:])
        return np.cumsum(prefix_hashes, out=prefix_hashes)

    def between(
        self,
        prefix_hashes: np.ndarray,
        starts: np.ndarray | slice,
        ends: np.ndarray | slice,
    ) -> np.ndarray:
        """Return the hash of each substring ``[start, end)``."""
        hashes = prefix_hashes[ends] - prefix_hashes[starts]
        hashes *= self._inverse_powers[starts]
        return hashes
