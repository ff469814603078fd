"""Token ids of whole texts by a lower-casing word-level BPE vocabulary, fast.

The vocabulary's own library encodes each distinct word once per task; finding the
words and putting their ids in place is array work over whole batches of texts.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tieout.llm import blocks as B
from tieout.llm import hashing

SPACE, LETTER, DIGIT, OTHER = range(4)
KNOWN_WORDS = 250_000  # about 10 MB with their ids
END = "</w>"
#: Endings that the vocabulary splits off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its class, and its lower case where text below U+0300 needs it."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    first = np.array([unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)])
    kinds[first == "L"], kinds[first == "N"], kinds[_SPACES] = LETTER, DIGIT, SPACE
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    lower[:0x300] = [ord(chr(c).lower()[0]) for c in range(0x300)]
    return kinds, lower


class WordBpe:
    """An encoder; ``file`` is the text of a ``tokenizers`` vocabulary."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True
        ends = np.array([i for word, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if word.endswith(END)])
        self.last = np.isin(np.arange(self.tokenizer.get_vocab_size()), ends)
        self._forget()

    def _forget(self) -> None:
        """No known words: their sorted hashes, and where the ids of each stand in ``codes``."""
        self.keys, self.starts, self.sizes, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words, many at a time; a word's last id tells where the next begins."""
        lines = [" ".join(words[k: k + 256]) for k in range(0, len(words), 256)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the vocabulary doesn't mark where words end")
        starts = np.concatenate([[0], ends[:-1]])
        every = np.concatenate([self.keys, keys])
        order = np.argsort(every, kind="stable")
        self.keys = every[order]
        self.starts = np.concatenate([self.starts, starts + len(self.codes)])[order]
        self.sizes = np.concatenate([self.sizes, ends - starts])[order]
        self.codes = np.concatenate([self.codes, ids])

    def _plain(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Code points of all texts in lower case, end to end, and where each text begins."""
        data, at = B.text_bytes(column)
        # text below U+0300 is in normal form; its only letter that grows in lower case is U+0130
        odd = np.flatnonzero(data >= 0xCC)
        dotted = np.flatnonzero((data[:-1] == 0xC4) & (data[1:] == 0xB0)) if len(data) else odd
        if len(odd) or len(dotted):
            texts = column.to_pylist()
            for k in np.unique(np.searchsorted(at, np.concatenate([odd, dotted]), "right") - 1):
                texts[k] = self.tokenizer.normalizer.normalize_str(texts[k])
            data, at = B.text_bytes(pa.chunked_array([pa.array(texts, pa.large_string())]))
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        return _tables()[1][points], np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]

    def _words(self, points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word: a run of letters, one digit, or a run of other signs."""
        kinds = _tables()[0][points]
        cut = np.ones(len(points) + 1, bool)
        cut[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        cut[at] = True
        quote = np.flatnonzero((points == 39) & cut[:-1] & cut[1:])
        text_end = at[np.searchsorted(at, quote, "right")] if len(quote) else quote
        padded = np.append(points, np.zeros(3, np.uint32))
        free = np.ones(len(quote), bool)
        for ending in ENDINGS:
            n = len(ending)
            here = free & (quote + n < text_end)
            for k, letter in enumerate(ending, 1):
                here &= padded[quote + k] == ord(letter)
            free &= ~here
            cut[quote[here] + 1], cut[quote[here] + 1 + n] = False, True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        solid = kinds[starts] != SPACE
        return starts[solid], ends[solid]

    def encode(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin."""
        points, at = self._plain(column)
        if not len(points):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        starts, ends = self._words(points, at)
        hashes = hashing.spans(hashing.mix(points.astype(np.uint64) + np.uint64(1)), starts, ends)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[place] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            lines = points.tobytes()
            self._learn(keys[new], [lines[4 * a: 4 * b].decode("utf-32-le") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            place = np.searchsorted(self.keys, keys)
        which = place[which]
        ids, after = B.gather(self.codes, self.starts[which], self.sizes[which])
        return ids, after[np.searchsorted(starts, at)]


@lru_cache(maxsize=1)
def encoder(file: str) -> WordBpe:
    """The encoder of a Python worker, which keeps it from task to task."""
    return WordBpe(file)
