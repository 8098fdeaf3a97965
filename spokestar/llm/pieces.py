"""Find the pieces of a SentencePiece vocabulary in many words at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from sentencepiece import SentencePieceProcessor

from spokestar.llm.rolling import MULTIPLIER, mixed

#: Stands for a space, and starts each word.
SPACE = "▁"
SLOT_BITS = 18


def code_points(words: list[str]) -> np.ndarray:
    """Characters of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of the words of each length that occurs."""
    lengths = np.array([len(word) for word in words], np.int64)
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(group):
            yield group


def part_hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all parts of each word: for each length from 1 on, one column for each start."""
    rows, length = codes.shape
    prefix = np.zeros((rows, length + 1), np.uint64)
    for k in range(length):
        prefix[:, k + 1] = prefix[:, k] * MULTIPLIER + codes[:, k] + np.uint64(1)
    power, hashes = np.uint64(1), []
    for size in range(1, min(length, longest) + 1):
        power = np.multiply(power, MULTIPLIER, dtype=np.uint64)
        hashes.append(mixed(prefix[:, size:] - prefix[:, :-size] * power))
    return hashes


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 byte pieces."""

    pieces: tuple[str, ...]
    ids: np.ndarray
    scores: np.ndarray
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file.

        Runs of spaces are left out, so no piece spans two words.  Files made
        by merging pairs only tell the order of pieces.  By Zipf's law a
        piece is about as likely as one over its rank, which makes the scores
        log probabilities for any file.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or SPACE in model.id_to_piece(i)[1:])]
        rank = np.argsort(np.argsort([-model.get_score(i) for i in ids], kind="stable"), kind="stable")
        return cls(tuple(model.id_to_piece(i) for i in ids), np.array(ids), -np.log(rank + 2.0),
                   tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)))

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.pieces))

    @cached_property
    def _slots(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hash of each piece, and tables that lead from hashes to pieces.

        Pieces whose slot in one table is taken are in the next.
        """
        hashes = np.zeros(len(self.pieces) + 1, np.uint64)
        for group in by_length(list(self.pieces)):
            hashes[group] = part_hashes(code_points([self.pieces[i] for i in group]), self.longest)[-1][:, 0]
        waiting, tables = np.arange(len(self.pieces)), []
        while len(waiting):
            table = np.full(1 << SLOT_BITS, len(self.pieces), np.int32)
            slot = self._slot(hashes[waiting], len(tables))
            table[slot] = waiting
            waiting = waiting[table[slot] != waiting]
            tables.append(table)
        return hashes, tables

    @staticmethod
    def _slot(hashes: np.ndarray, level: int) -> np.ndarray:
        return ((hashes >> np.uint64(12 * level)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)

    def find(self, codes: np.ndarray) -> list[np.ndarray]:
        """Which piece each part of each word is, in the layout of :func:`part_hashes`.

        The number of pieces stands for none.
        """
        known, tables = self._slots
        found = []
        for hashes in part_hashes(codes, self.longest):
            piece = np.full(hashes.shape, len(self.pieces), np.int32)
            for level, table in enumerate(tables):
                candidate = table[self._slot(hashes, level)]
                piece = np.where(known[candidate] == hashes, candidate, piece)
            found.append(piece)
        return found
