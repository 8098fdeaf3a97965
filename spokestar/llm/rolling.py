"""Hash all byte windows of many texts at once."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on.

    The last ``length - 1`` values cover fewer bytes.  Hashes of windows twice
    as long come from two halves, so the work grows with the logarithm of the
    length.
    """
    def joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
        out = left * MULTIPLIER
        out[: max(0, len(out) - gap)] += right[gap:]
        return out ^ (out >> np.uint64(29))

    power, covered = BYTE_VALUES[data], 1
    result, done = None, 0
    while True:
        if length & covered:
            result = power if result is None else joined(result, power, done)
            done += covered
        if done == length:
            return mixed(result)
        power = joined(power, power, covered)
        covered *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on, fewer at the end."""
    covered, least = 1, values.copy()
    while covered < width:
        step = min(covered, width - covered)
        longer = least.copy()
        np.minimum(least[: len(least) - step], least[step:], out=longer[: len(least) - step])
        least, covered = longer, covered + step
    return least
