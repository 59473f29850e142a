"""Deterministic per-key random draws, stable across task retries and repartitioning."""

import numpy as np

from rostrum.session import register_module_by_value

register_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
INCREMENT = 0x9E3779B97F4A7C15
MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def uniform_draws(keys: np.ndarray, draw_index: int) -> np.ndarray:
    """Return the uniform [0, 1) value at ``draw_index`` in each 64-bit key's random sequence."""
    state = keys.astype(np.uint64) + np.uint64((draw_index + 1) * INCREMENT % 2**64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(MULTIPLIERS[0])
    state = (state ^ (state >> np.uint64(27))) * np.uint64(MULTIPLIERS[1])
    return (state >> np.uint64(11)) / 2.0**53
