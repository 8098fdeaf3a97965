"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from spokestar.llm.rolling import BYTE_VALUES, MULTIPLIER, mixed

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: An odd number and its inverse modulo 2 ** 64; their powers weigh the bytes of a word.
STEP = 0x2545F4914F6CDD1D
UNSTEP = pow(STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2 ** 64."""
    if len(_powers.get(base, ())) < count:
        size = 1 << max(16, count.bit_length())
        _powers[base] = np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)), dtype=np.uint64)
    return _powers[base][:count]


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word, A-Z in lower case; words are split by ASCII white space."""
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[data], [True]])))
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    total = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(STEP, len(data)), dtype=np.uint64))
    return mixed((total[stop] - total[start]) * powers(UNSTEP, len(data))[start] + (stop - start).astype(np.uint64))


def shingle_set(text: bytes | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs * MULTIPLIER + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(runs)


def set_number(shingles: np.ndarray) -> int:
    """One number for a whole set, the same for equal sets."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
