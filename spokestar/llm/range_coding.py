"""Static range asymmetric numeral system for whole numbers with known frequencies.

Numbers are dealt in turn to several states, the lanes, which share one stream
of 32-bit words.  Coding a step of all lanes is one array operation.  Every few
steps the states are kept as a checkpoint, from which a decoder can start; the
stretches between checkpoints are sections, each with its own checksum.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies add up to two to this power.
SCALE_BITS = 20
#: States are kept from two to this power on, and below its 32-bit multiple.
STATE_BITS = 31
LANES, SECTION_STEPS = 512, 512
WORD = np.uint64(32)


class Frequencies:
    """How often each number occurs, scaled to a power of two."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has one entry for each number from 0 on; those that occur keep a share."""
        seen = np.flatnonzero(counts)
        spare = (1 << SCALE_BITS) - len(seen)
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE_BITS} different numbers")
        share = np.zeros(len(counts), np.int64)
        share[seen] = 1 + np.floor(counts[seen] / max(1, counts.sum()) * spare).astype(np.int64)
        if len(seen):
            share[np.argmax(share)] += (1 << SCALE_BITS) - share.sum()
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.number = np.repeat(np.arange(len(counts), dtype=np.uint32), share)


@dataclass
class Block:
    """Encoded numbers with their checkpoints, one row of ``states`` for each section."""

    count: int
    states: np.ndarray
    offsets: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def checksum(numbers: np.ndarray) -> int:
    """CRC-32 of numbers as little-endian unsigned 32-bit integers."""
    return zlib.crc32(numbers.astype("<u4", copy=False).tobytes())


def encode(numbers: np.ndarray, table: Frequencies) -> Block:
    """Encode numbers that all occur in ``table``."""
    lanes = int(np.clip(len(numbers) // 256, 1, LANES))
    steps = -(-len(numbers) // lanes)
    padded = np.concatenate([numbers, np.repeat(numbers[-1:], steps * lanes - len(numbers))]).reshape(steps, lanes)
    share, start = table.share[padded], table.start[padded]
    limit = share << np.uint64(STATE_BITS + 32 - SCALE_BITS)
    gap = np.uint64(1 << SCALE_BITS) - share
    low, sent = np.empty(padded.shape, np.uint32), np.empty(padded.shape, bool)
    state = np.full(lanes, 1 << STATE_BITS, np.uint64)
    states = np.empty((-(-steps // SECTION_STEPS), lanes), np.uint64)
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        low[step], sent[step] = state, full  # keeps the lower half
        state >>= full * WORD
        # Each whole share of the state grows to the full scale.
        grown = state // share[step]
        grown *= gap[step]
        state += grown
        state += start[step]
        if step % SECTION_STEPS == 0:
            states[step // SECTION_STEPS] = state
    before = np.append(0, np.cumsum(sent.sum(axis=1)))[:-1]
    sections = range(0, len(numbers), SECTION_STEPS * lanes)
    return Block(len(numbers), states, before[::SECTION_STEPS].astype(np.int64),
                 np.array([checksum(numbers[i:i + SECTION_STEPS * lanes]) for i in sections], np.int64), low[sent])


def decode(block: Block, table: Frequencies, first: int = 0, last: int | None = None) -> tuple[int, np.ndarray]:
    """Decode the sections that hold numbers ``first`` to ``last``, the latter excluded.

    Returns the place of the first decoded number and the numbers.  Sections
    are decoded side by side.  A wrong checksum raises ``ValueError``.
    """
    lanes = block.states.shape[1] if block.count else 1
    size = SECTION_STEPS * lanes
    last = block.count if last is None else min(last, block.count)
    chosen = slice(first // size, -(-last // size))
    state, at = block.states[chosen].copy(), block.offsets[chosen].copy()
    begin, end = chosen.start * size, min(block.count, chosen.stop * size)
    if end <= begin:
        return begin, np.empty(0, np.uint32)
    steps = -(-(end - begin) // lanes)
    out = np.empty((len(state), SECTION_STEPS, lanes), np.uint32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    words = block.words.astype(np.uint64)
    for step in range(min(steps, SECTION_STEPS)):
        # Only the last section may be shorter.
        if step == steps - (len(out) - 1) * SECTION_STEPS:
            state, at = state[:-1], at[:-1]
        slot = state & mask
        number = table.number.take(slot.view(np.int64)).astype(np.int64)
        out[:len(state), step] = number
        state >>= np.uint64(SCALE_BITS)
        state *= table.share.take(number)
        state += slot
        state -= table.start.take(number)
        # Lanes that run low take the next words of their section.
        low = state < np.uint64(1 << STATE_BITS)
        ends = at + [np.count_nonzero(section) for section in low]
        lanes_low, every = np.flatnonzero(low), state.reshape(-1)
        every[lanes_low] = every.take(lanes_low) << WORD | np.concatenate([words[i:j] for i, j in zip(at.tolist(), ends.tolist())])
        at = ends
    numbers = out.reshape(-1)[:end - begin]
    for i, expected in enumerate(block.checksums[chosen].tolist()):
        if checksum(numbers[i * size:(i + 1) * size]) != expected:
            raise ValueError(f"wrong checksum of section {chosen.start + i}")
    return begin, numbers
