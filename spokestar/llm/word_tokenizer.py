"""Encode texts with a byte-level BPE tokenizer, each different word once.

Such a tokenizer cuts a text into words before it merges bytes, so the ids of a
text are those of its words, one after another.  Texts are cut only where every
tokenizer of this kind cuts: around white space that stands alone between
visible characters, and before punctuation that follows a letter or digit.
"""

from __future__ import annotations

import sys
from itertools import compress
from types import ModuleType

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Words remembered from recent texts, and again as many from those before.
REMEMBERED = 150_000
#: Words encoded in one call.  They can't merge, as white space precedes each.
TOGETHER = 50
SPACE_BYTE = 0x20
#: Bytes of words that are encoded together, apart from a space in front.
PLAIN = np.zeros(256, bool)
PLAIN[0x21:0x7F] = PLAIN[0x80:0xC0] = PLAIN[0xC3:0xE0] = True

# What each byte is, one bit for each property.
SPACE, NEWLINE, STOP, ALNUM, VISIBLE, REST, SHORT_LEAD, LONG_LEAD = (1 << k for k in range(8))
KINDS = np.zeros(256, np.uint8)
KINDS[0x20], KINDS[0x0A] = SPACE, NEWLINE
KINDS[0x21:0x7F] = VISIBLE
KINDS[[b for b in range(0x80) if chr(b).isalnum()]] |= ALNUM
KINDS[[ord(c) for c in ",.;:!?"]] |= STOP
KINDS[0x80:0xC0] = REST
# First bytes of characters of two bytes, and of more, among which there is no white space.
KINDS[0xC3:0xE0], KINDS[0xE4:] = SHORT_LEAD, LONG_LEAD


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether texts, given as one run of bytes, can be cut before each byte."""
    padded = np.concatenate([np.zeros(4, np.uint8), KINDS[data], np.zeros(1, np.uint8)])
    four, three, two, one, here, after = (padded[k:k + len(data)] for k in range(6))
    # The character before ends in a letter or sign, not in white space.
    wide = (one & REST != 0) & ((two & SHORT_LEAD) | (three & LONG_LEAD) | (four & LONG_LEAD) != 0)
    alone = (here & (SPACE | NEWLINE) != 0) & (wide | (one & VISIBLE != 0)) & (after & (VISIBLE | SHORT_LEAD | LONG_LEAD) != 0)
    cuts = alone | (here & STOP != 0) & (one & ALNUM != 0)
    cuts[1:] |= alone[:-1] & (one[1:] & NEWLINE != 0)
    return cuts


class WordTokenizer:
    """The ids that a ``tokenizers`` file gives to texts.

    Strings of special tokens within a text are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # The vocabulary writes each byte as one character.
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        #: Little-endian 32-bit ids of each word.
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    @classmethod
    def of_process(cls, path: str) -> WordTokenizer:
        """One tokenizer for all tasks that a worker process runs, with the words it knows."""
        # Where tasks find it again even if each one brings its own copy of this module.
        loaded = vars(sys.modules.setdefault(f"{__name__}.loaded", ModuleType("loaded")))
        if path not in loaded:
            loaded[path] = cls(path)
        return loaded[path]

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """The ids of different words that aren't known yet."""
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        other = np.append(0, np.cumsum(~PLAIN[data]))
        spaced = data[ends - sizes] == SPACE_BYTE
        plain = (other[ends] - other[ends - sizes] == spaced) & (sizes > spaced)
        if plain.all():
            pieces = self._encode_together(words, sizes, spaced)
        else:
            pieces = np.empty(len(words), object)
            pieces[plain] = self._encode_together(list(compress(words, plain.tolist())), sizes[plain], spaced[plain])
            rest = [word.decode() for word in compress(words, (~plain).tolist())]
            pieces[~plain] = [np.array(one.ids, "<u4").tobytes() for one in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
            pieces = pieces.tolist()
        self.known.update(zip(words, pieces))
        return pieces

    def _encode_together(self, words: list[bytes], sizes: np.ndarray, spaced: np.ndarray) -> list[bytes]:
        """The ids of words of plain bytes; a line break, which has an id of its own, precedes those without a space."""
        if not words:
            return []
        apart = [word if space else b"\n" + word for word, space in zip(words, spaced.tolist())]
        texts = [b"".join(apart[i:i + TOGETHER]).decode() for i in range(0, len(apart), TOGETHER)]
        ids = np.concatenate([np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes + ~spaced)) + 1
        begins = np.append(0, ends[:-1]) + ~spaced
        stored = ids.tobytes()
        return [stored[begin:end] for begin, end in zip((begins * 4).tolist(), (ends * 4).tolist())]

    def _pieces(self, words: list[bytes]) -> list[bytes]:
        """The ids of different words."""
        if len(self.known) > REMEMBERED:
            self.known, self.earlier = {}, self.known
        pieces = list(map(self.known.get, words))
        unknown = []
        for place in [place for place, piece in enumerate(pieces) if piece is None]:
            piece = self.earlier.get(words[place])
            if piece is None:
                unknown.append(place)
            else:
                pieces[place] = self.known[words[place]] = piece
        if unknown:
            for place, piece in zip(unknown, self._learn([words[place] for place in unknown])):
                pieces[place] = piece
        return pieces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts together, and how many each text has; NULL has none."""
        raw = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
        stops = np.cumsum([len(text) for text in raw], dtype=np.int64)
        joined = b"".join(raw)
        if not joined:
            return np.empty(0, np.uint32), np.zeros(len(raw), np.int64)
        cuts = np.append(word_starts(np.frombuffer(joined, np.uint8)), True)
        cuts[0] = cuts[stops] = True
        edges = np.flatnonzero(cuts)
        words = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(joined)]).dictionary_encode()
        pieces = self._pieces(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        stored = b"".join(pieces)
        # Half as wide where this is enough, as it takes half the time.
        kind = np.int32 if len(joined) < 2 ** 31 else np.int64
        sizes = np.fromiter(map(len, pieces), kind, len(pieces)) // 4
        codes = words.indices.to_numpy()
        counts = sizes[codes]
        ends = np.cumsum(counts, dtype=kind)
        source = np.repeat((np.cumsum(sizes, dtype=kind) - sizes)[codes] - (ends - counts), counts) + np.arange(ends[-1], dtype=kind)
        until = np.append(0, ends)[np.searchsorted(edges, stops)]
        return np.frombuffer(stored, "<u4")[source], np.diff(until, prepend=0)
