"""Random numbers fixed by a row's own seed, so that reruns and lost executors repeat them."""

from __future__ import annotations

import numpy as np


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def normal_draws(seeds: np.ndarray, step: int, copies: int) -> np.ndarray:
    """Standard normal numbers, ``(copies, rows)``, fixed by each row's seed, the step and the copy."""
    numbers = 2 * (step * copies + np.arange(copies, dtype=np.uint64)[:, None])
    a, b = (mixed(mixed(numbers + np.uint64(k)) ^ seeds[None, :]) for k in (0, 1))
    u, v = (((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53 for x in (a, b))
    return np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * v)


def sign_draws(seeds: np.ndarray, draws: int) -> np.ndarray:
    """Signs -1.0 and 1.0 with equal chance, ``(seeds, draws)``, fixed by each seed."""
    words = mixed(mixed(np.arange(1, draws // 64 + 2, dtype=np.uint64))[None, :] ^ seeds[:, None])
    bits = np.unpackbits(words.view(np.uint8).reshape(len(seeds), -1), axis=1, count=draws)
    return 2.0 * bits - 1.0
